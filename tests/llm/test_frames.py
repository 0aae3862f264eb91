import pyarrow as pa
from pyspark.sql import functions as F

from pricelake.llm import batches, frames
from tests.support import values


def test_unpack_columns_replaces_same_named_columns_in_place(spark):
    df = spark.sql("select 1 as Score, 2 as row, 3 as `a.b`")
    result = frames.unpack_columns(
        frames.pack_columns(df, score=F.lit(7), new=F.col("row")), "score", "new"
    )
    assert result.first().asDict() == {"score": 7, "row": 2, "a.b": 3, "new": 2}
    assert result.columns == ["score", "row", "a.b", "new"]


def test_hot_key_copy_numbers_are_contiguous_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(frames, "_LOT_BITS", 3)
    df = spark.range(0, 90, 1, 3).selectExpr(
        "struct(if(id % 3 = 0, null, id) as id) as key"
    )
    numbered = values(frames.with_copy_number(df, "key"), "key.id", "copy")
    assert numbered[:30] == [(None, copy_number) for copy_number in range(30)]
    assert {copy_number for _, copy_number in numbered[30:]} == {0}


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batch_keys = [[1, 1], [], [1, 2], [2, 2], [3, 4]]
    input_batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    rebatched = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(input_batches, "key")
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 2, 3], [4]]
