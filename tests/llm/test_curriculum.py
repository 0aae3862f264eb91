from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import curriculum, queries, recipes
from pricelake.llm.words import word_count
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from tests.support import collect_dicts, setting, values

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(spark, data_dir):
    documents = read_rows(data_dir, "documents")
    expected = [
        (row["doc_id"], row["source"], len(split_words(row["text"])))
        for row in documents
    ]
    rows = collect_dicts(queries.source_mix(spark, data_dir))
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in rows
    ) == Counter(expected)
    assert all(
        row["taken"] in [row["size"] * epochs for epochs in range(4)] for row in rows
    )

    sizes = {
        name: sum(size for _, source, size in expected if source == name)
        for _, name, _ in expected
    }
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        [reported] = {(row["source_size"], row["target"]) for row in source_rows}
        assert reported == (sizes[source], pytest.approx(target))
        deviation = abs(sum(row["taken"] for row in source_rows) - target)
        assert deviation <= max(row["size"] for row in source_rows) / 2 + 1e-6


def test_source_mix_approximates_target_sizes(spark, sample_dir):
    assert_mix_matches_targets(spark, sample_dir)


def test_source_mix_caps_small_sources_at_three_epochs_and_counts_edge_cases(
    spark, tmp_path
):
    hot = [(doc_id, "word " * (doc_id % 9), None, "hot") for doc_id in range(100, 700)]
    small = [(70, "a b", None, "🪙"), (71, "c " * 2500, None, "￮"), (72, "", None, "")]
    assert_mix_matches_targets(
        spark, write_tables(tmp_path, documents=EDGE_CASE_DOCUMENTS + hot + small)
    )


def test_mixing_plan_meets_targets_with_skewed_document_sizes(spark):
    # In each source, one document accounts for 20% of the tokens.
    rows = [(i, f"s{i % 6}", 1000 if i < 6 else 10) for i in range(6 * 401)]
    docs = table(spark, "doc_id long, source string, tokens long", rows)
    plan = recipes.build_mixing_plan(docs, F.col("tokens"))
    totals = values(
        plan.groupBy("source", "target").agg(F.expr("sum(size * size(positions))"))
    )
    assert [target for _, target, _ in totals] == [2500, 5000, 7500] * 2
    assert all(abs(size - target) <= 5 for _, target, size in totals)


def test_cumulative_source_counts_match_schedule_integral(spark):
    schedules = {
        "fading": [2, 0],
        "late": [0, 0, 1, 4],
        "paused": [3, 0, 0, 3],
        "flat": [1],
    }
    unused = [("zero", [None, -1]), ("empty", []), ("null", None), ("absent", [9])]
    sources = [*schedules, "zero", "empty", "null", "unlisted"]
    docs = table(spark, "doc_id long, source string", enumerate(sources * 250))
    schedules_df = table(spark, SCHEDULE_SCHEMA, [*schedules.items(), *unused])
    plan = curriculum.plan_curriculum(docs, schedules_df, F.lit(1))
    order = curriculum.build_training_order(plan).collect()

    assert [row.position for row in order] == sorted(row.position for row in order)
    assert Counter(row.source for row in order) == dict.fromkeys(schedules, 500)
    progress = (np.arange(6000) + 0.5) / 6000
    for source, schedule in schedules.items():
        weights = np.interp(progress, np.linspace(0, 1, len(schedule)), schedule)
        source_rows = [row for row in order if row.source == source]
        cumulative_counts = np.searchsorted(
            [row.position for row in source_rows], progress
        )
        assert (
            np.abs(cumulative_counts - 500 * weights.cumsum() / weights.sum()).max() < 1
        )
        assert [row.epoch for row in source_rows] == [0] * 250 + [1] * 250
        assert len({row.doc_id for row in source_rows[:250]}) == 250


def test_mixing_plan_is_independent_of_partitioning_and_preserves_columns(
    spark, odd_docs
):
    docs = with_conflicting_columns(odd_docs, "target", "positions", "schedule")
    plan = recipes.build_mixing_plan(docs, word_count())
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert values(
            recipes.build_mixing_plan(docs.repartition(5), word_count())
        ) == values(plan)
    assert_conflicting_columns_preserved(
        collect_dicts(curriculum.build_training_order(plan))
    )


def test_restores_training_order_from_out_of_order_file_splits(spark, tmp_path):
    df = spark.range(0, 5000, 1, 12).selectExpr(
        "id", "repeat(sha(string(id)), id div 900) text"
    )
    df.write.option("parquet.block.size", 1000).parquet(str(tmp_path / "order"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "10k"):
        restored_df = curriculum.restore_training_order(
            spark.read.parquet(str(tmp_path / "order"))
        )
        assert values(restored_df, "id", "position") == [(n, n) for n in range(5000)]
