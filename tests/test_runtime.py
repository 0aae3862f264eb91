from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest

from pricelake import runtime
from tests.support import explain_plan


def get_input_dir(df) -> Path:
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def make_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_path(spark, "rows").startswith(
        "hdfs:///shared/pricelake-rows-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_session(master, None))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope(spark):
        scoped_dfs = runtime.run_concurrently(
            spark, lambda: runtime.materialize(unscoped_df)
        )
        scoped_dfs.append(runtime.materialize(unscoped_df))
        assert [df.count() for df in scoped_dfs] == [3, 3]
    assert [get_input_dir(df).exists() for df in (unscoped_df, *scoped_dfs)] == [
        True,
        False,
        False,
    ]


def test_broadcasts_only_dataframes_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 1000)
    for text_length, expected_join in [
        (10, "BroadcastHashJoin"),
        (500, "SortMergeJoin"),
    ]:
        lookup_df = spark.range(3).selectExpr(
            "id", f"repeat('x', {text_length}) as text"
        )
        assert expected_join in explain_plan(
            spark.range(9).join(runtime.broadcast_if_small(lookup_df), "id")
        )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    session = runtime.configure(spark.newSession())
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 100 = 0, id, 1) as key", "id"
    )
    joined_df = skewed_df.join(
        runtime.key_lookup(skewed_df, ["key"]), "key", "left_semi"
    )
    assert len(joined_df.collect()) == 50_000
    assert "SortMergeJoin(skew=true)" in explain_plan(joined_df)
