"""Range-partition records into shards of near-equal size using sampled split keys.

Keys are sampled with probability proportional to record size. Quantiles of the sample split the
key space into many small ranges, whose exact sizes are then computed. Oversized ranges are
resampled and split again. Each shard consists of consecutive ranges, so no task ever has to
sort more than one range. Everything runs in the JVM.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.frames import (
    compute_once,
    pack_columns,
    unpack_columns,
    with_copy_number,
)
from pricelake.runtime import checkpoint

_SAMPLING_RESOLUTION = 2**53


def assign_shards(
    records: DataFrame,
    key_cols: Sequence[Column | str],
    size: Column,
    shards: int,
    ranges_per_shard: int = 100,
    samples_per_range: int = 16,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous 0-based index in the shard by key.

    A shard's size differs from the mean by at most ``2 / ranges_per_shard`` of the mean plus the
    largest record. The sample size and number of split keys depend only on the last three
    arguments, and the result does not depend on how ``records`` are partitioned.

    Null keys sort first. A size that is null or below 1 is treated as 1. Records with equal keys,
    including duplicate rows, each get a slot in arbitrary order and may span shard boundaries.
    With too few records, or none, some shards stay empty.
    """
    if min(shards, ranges_per_shard, samples_per_range) < 1:
        raise ValueError(
            "shards, ranges_per_shard and samples_per_range must be at least 1"
        )
    packed = pack_columns(
        records, key=F.struct(*key_cols), size=F.greatest(size.cast("long"), F.lit(1))
    )
    keyed = with_copy_number(packed, "key").withColumn("key", F.struct("key", "copy"))
    total_size = keyed.agg(F.sum("size")).first()[0] or 1
    partitioned, range_stats = _partition_into_ranges(
        keyed, total_size / (shards * ranges_per_shard), samples_per_range
    )

    # Assign each range to the shard that contains its midpoint.
    midpoint = F.sum("bytes").over(Window.orderBy("range")) - F.col("bytes") / 2
    shard = F.least(F.floor(midpoint / total_size * shards), F.lit(shards - 1)).cast(
        "int"
    )
    running_count = F.sum("records").over(Window.partitionBy("shard").orderBy("range"))
    first_slot = (running_count - F.col("records")).alias("first_slot")
    shard_lookup = range_stats.withColumn("shard", shard).select(
        "range", "shard", first_slot
    )

    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded = partitioned.withColumn("slot", index_in_range).join(
        F.broadcast(shard_lookup), "range"
    )
    return unpack_columns(
        sharded.withColumn("slot", F.expr("first_slot + slot")), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _partition_into_ranges(
    keyed: DataFrame, target_size: float, samples_per_range: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records with their ``range``, and range stats, splitting until none is oversized."""
    split_keys = keyed.select("key").limit(0)
    to_split = keyed.withColumn("range", F.lit(0))
    for attempt in count():
        sample = _sample_keys_by_size(
            to_split, target_size / samples_per_range, attempt
        )
        split_keys = checkpoint(split_keys.union(_find_split_keys(sample, target_size)))
        partitioned = _with_range(keyed, split_keys)
        range_stats = checkpoint(
            partitioned.groupBy("range").agg(
                F.sum("size").alias("bytes"),
                F.count("*").alias("records"),
                F.max("size").alias("largest"),
            )
        )
        # Exclude the largest record from the size check, since a single record cannot be split.
        oversized = range_stats.filter(
            F.col("bytes") - F.col("largest") > 2 * target_size
        )
        if oversized.isEmpty():
            return partitioned, range_stats
        to_split = partitioned.join(F.broadcast(oversized), "range", "left_semi")


def _sample_keys_by_size(
    partitioned: DataFrame, interval: float, seed: int
) -> DataFrame:
    """Sample about one key per ``interval`` bytes; ``weight`` is the bytes each key represents."""
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), "key"), _SAMPLING_RESOLUTION)
        / _SAMPLING_RESOLUTION
    )
    sample = partitioned.filter(uniform * interval < F.col("size"))
    return sample.select(
        "range", "key", F.greatest("size", F.lit(interval)).alias("weight")
    )


def _find_split_keys(sample: DataFrame, target_size: float) -> DataFrame:
    """Return the keys where a range's cumulative weight crosses a multiple of ``target_size``."""
    cum_weight = F.sum("weight").over(Window.partitionBy("range").orderBy("key"))
    is_split = F.floor(cum_weight / target_size) > F.floor(
        (cum_weight - F.col("weight")) / target_size
    )
    return sample.withColumn("passes", is_split).filter("passes").select("key")


def _with_range(keyed: DataFrame, split_keys: DataFrame) -> DataFrame:
    """Add ``range``, the count of split keys <= each key, by binary search (a projection per step)."""
    sorted_keys = split_keys.agg(F.sort_array(F.collect_list("key"))).scalar()
    df = keyed.withColumn("range", F.lit(0))
    for power in reversed(range(split_keys.count().bit_length())):
        candidate = F.col("range") + 2**power
        should_advance = F.get(sorted_keys, candidate - 1) <= F.col("key")
        df = df.withColumn(
            "range", F.when(should_advance, candidate).otherwise(F.col("range"))
        )
    return df.withColumn("range", compute_once(F.col("range")))
