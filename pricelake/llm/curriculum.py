"""Mix sources into a single training order using time-varying weights.

A source's *schedule* is a piecewise linear function, given as weights at evenly spaced knots from
time 0 to time 1 of a training run. Its integral determines the source's share of all tokens, and
its cumulative integral how many of them should be consumed by a given time. Each source's documents
are shuffled and concatenated, for multiple epochs if its share requires it. A document's *position*
is the time at which the cumulative demand for its source reaches the document's midpoint.

Documents are never split, so a long one could make its source far exceed its share. Long and short
documents therefore form two *strata* that follow the same schedule. Long documents are sampled
first, proportionally, and short documents fill the remainder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.frames import pack_columns, unpack_columns, with_copy_number
from pricelake.operators.groups import SlicedGroups
from pricelake.runtime import broadcast_if_small, checkpoint, materialize

_SLICES_PER_TASK = 4


def assign_schedules_round_robin(
    docs: DataFrame, schedules: list[list[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, in code point order with null last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("*", "isnull(source) as last", "1 as one")
    )
    ranked = SlicedGroups(["one"]).with_preceding(
        sources, ["last", "source"], sums={"rank": "one"}
    )
    choices = F.lit([[float(weight) for weight in schedule] for schedule in schedules])
    schedule = F.get(choices, (F.col("rank") % len(schedules)).cast("int"))
    return ranked.select("source", schedule.alias("schedule"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``ordinal`` and ``positions`` to each document.

    ``schedules`` holds a ``schedule`` per ``source``. The budget is ``budget_share`` of the total
    size. Each ``target`` is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources by weight. Documents are sampled whole, once per position. A
    source deviates from its target by at most the fraction ``tolerance``, or by half its largest
    document if it has too few short ones. ``ordinal`` is the index in the source's shuffled order,
    long documents last. Sources are split into slices to spread a skewed source across all tasks.

    Null is a valid source. A source with a missing or empty schedule is not sampled, and one with
    several schedules uses the maximum. Null or negative weights and sizes are treated as 0, and
    documents of size 0 get no position. Rows with null ids and duplicate rows count as separate
    documents. Empty input gives empty output. The plan is independent of input partitioning.
    """
    packed = pack_columns(
        docs, origin=F.struct("source"), size=F.greatest(size.cast("long"), F.lit(0))
    )
    packed = with_copy_number(
        packed.withColumn("key", F.struct("row.doc_id", "origin", "size")), "key"
    )
    hashed = packed.withColumn("draw", F.xxhash64(F.lit(seed), "key", "copy"))
    # Slices are hash ranges, so the number of slices does not affect the order.
    num_slices = _SLICES_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced = hashed.withColumn(
        "slice", F.shiftright("draw", 64 - num_slices.bit_length())
    )

    sources = _with_targets(
        _summarize_sources(packed, schedules), budget_share, max_epochs
    )
    sources = sources.withColumn("longest_short", F.col("target") * 2 * tolerance)
    offsets = _with_quota(_compute_slice_offsets(sliced, sources), sliced, max_epochs)
    planned = _with_positions(sliced, offsets)
    return unpack_columns(
        planned, "size", "source_size", "target", "ordinal", "positions"
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per ``position`` with its ``epoch``, sorted across partitions."""
    exploded = plan.drop("epoch", "position").select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    sort_keys = ["position", "source", "epoch", "ordinal"]
    return (
        exploded.drop("positions")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def restore_training_order(df: DataFrame) -> DataFrame:
    """Set ``position`` to each row's 0-based index in a training order read back from files.

    Spark does not guarantee file read order. This restores the order by file name and row within
    each file, without re-sorting the rows. ``df`` must come directly from the reader.
    """
    split_fields = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    split_key = F.format_string("%s %019d %010d", *split_fields)
    packed = pack_columns(df, split=split_key, read_as=F.monotonically_increasing_id())
    splits = packed.groupBy("split").agg(
        F.min("read_as").alias("first"), F.count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("split")) - F.col("rows")
    offsets = checkpoint(
        splits.select("split", (preceding_rows - F.col("first")).alias("shift"))
    )
    with_offsets = packed.join(broadcast_if_small(offsets), "split", "left")
    return unpack_columns(
        with_offsets.withColumn("position", F.expr("read_as + shift")), "position"
    )


def _summarize_sources(docs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, schedule, cumulative integral per knot (``due``) and weight."""
    source_key = F.struct("source").alias("origin")
    source_schedules = schedules.groupBy(source_key).agg(
        F.max("schedule").alias("given")
    )
    sizes = docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    constant_schedule = F.array_repeat(F.get("given", 0), 2)
    weights = F.when(F.size("given") > 1, F.col("given")).otherwise(constant_schedule)

    def integrate_up_to(_: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice("schedule", 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        trapezoid_sum = total - (F.get("schedule", 0) + F.get("schedule", index)) / 2
        return trapezoid_sum / (F.size("schedule") - 1)

    return checkpoint(
        sizes.join(source_schedules, "origin", "left")
        .withColumn(
            "schedule",
            F.transform(weights, lambda weight: F.greatest(weight, F.lit(0.0))),
        )
        .withColumn("due", F.transform("schedule", integrate_up_to))
        .withColumn("weight", F.element_at("due", -1))
        .drop("given")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until no new source is capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = size * max_epochs <= weight * scale
        total_size, capped_size, uncapped_weight, num_capped = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            # Sum as decimal because a floating-point sum depends on row order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38,20)"))).cast("double"),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped <= prev_num_capped:
            return sources.withColumn(
                "target", F.least(size * float(max_epochs), weight * scale)
            )
        scale = (total_size * budget_share - capped_size * max_epochs) / uncapped_weight
        prev_num_capped = num_capped


def _is_long() -> Column:
    return F.col("size") > F.col("longest_short")


def _compute_slice_offsets(sliced: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute row and size offsets for each slice of a stratum, joined with its source's columns."""
    thresholds = broadcast_if_small(sources.select("origin.source", "longest_short"))
    totals = materialize(
        sliced.join(thresholds, F.expr("origin.source <=> source"))
        .groupBy("origin", _is_long().alias("is_long"), "slice")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    stratum_window = Window.partitionBy("origin", "is_long")
    source_window = Window.partitionBy("origin").orderBy("is_long", "slice")
    offsets = totals.withColumns(
        {
            "rows_before": F.sum("rows").over(source_window) - F.col("rows"),
            "size_before": F.sum("size").over(stratum_window.orderBy("slice"))
            - F.col("size"),
            "stratum_size": F.sum("size").over(stratum_window),
        }
    )
    return offsets.drop("size", "rows").join(sources, "origin")


def _with_quota(offsets: DataFrame, sliced: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``quota``, the portion of the source's target allocated to each stratum."""
    target = F.col("target")
    stratum_size = F.col("stratum_size")
    proportional_quota = F.try_divide(target * stratum_size, "source_size")
    long_docs = _with_positions(
        sliced, offsets.filter("is_long").withColumn("quota", proportional_quota)
    )
    long_totals = long_docs.groupBy("origin").agg(
        F.expr("sum(size * size(positions)) as supplied")
    )
    remaining_quota = F.least(
        target - F.zeroifnull("supplied"), stratum_size * float(max_epochs)
    )
    quota = F.when(F.col("is_long"), proportional_quota).otherwise(remaining_quota)
    return materialize(
        offsets.join(long_totals, "origin", "left").withColumn("quota", quota)
    )


def _with_positions(sliced: DataFrame, offsets: DataFrame) -> DataFrame:
    """Order the documents of each slice in ``offsets`` and assign positions up to the quota."""
    joined = sliced.join(offsets, ["origin", "slice"]).filter(
        F.col("is_long") == _is_long()
    )
    slice_window = Window.partitionBy("origin", "slice", "is_long").orderBy(
        "draw", "key", "copy"
    )
    ordered = joined.withColumns(
        {
            "middle": F.col("size_before")
            + F.sum("size").over(slice_window)
            - F.col("size") / 2,
            "ordinal": F.col("rows_before") + F.row_number().over(slice_window) - 1,
        }
    )
    return ordered.withColumn("positions", _compute_positions())


def _compute_positions() -> Column:
    midpoint = F.col("middle")
    quota = F.col("quota")
    stratum_size = F.col("stratum_size")
    epochs = F.sequence(F.lit(0), F.floor((quota - midpoint) / stratum_size))
    shares = F.transform(
        epochs, lambda epoch: (midpoint + epoch * stratum_size) / quota
    )
    positions = F.transform(
        shares, lambda share: _invert_schedule_integral(share * F.col("weight"))
    )
    is_sampled = (F.col("size") > 0) & (midpoint <= quota)
    return F.when(is_sampled, positions).otherwise(F.array())


def _invert_schedule_integral(demand: Column) -> Column:
    """Invert the schedule's cumulative integral, which is quadratic between adjacent knots."""
    num_segments = F.size("schedule") - 1
    segment = (
        F.least(
            F.size(F.filter("due", lambda integral: integral < demand)), num_segments
        )
        - 1
    )
    weight = F.get("schedule", segment)
    slope = F.get("schedule", segment + 1) - weight
    area = (demand - F.get("due", segment)) * num_segments
    interpolated_weight = F.sqrt(
        F.greatest(weight * weight + 2 * slope * area, F.lit(0.0))
    )
    return (
        segment
        + F.least(F.try_divide(2 * area, weight + interpolated_weight), F.lit(1.0))
    ) / num_segments
