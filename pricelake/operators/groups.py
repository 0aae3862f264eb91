"""Skew-tolerant exact medians, running totals and lagged values per group.

A window or an exact percentile processes a whole group in one task, which fails when one coin or
source holds a third of the data. ``per_group`` computes group sizes first. Small groups use
plain windows. Skewed groups are range-partitioned into slices, processed in parallel and combined
using one summary row per slice. Both strategies give the same results.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.runtime import broadcast_if_small, checkpoint, materialize, total_bytes

MAX_GROUP_ROWS_SETTING = "spark.pricelake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Maps each output column name to its input column name.
DerivedColumns = Mapping[str, str]
_EMPTY_MAPPING: DerivedColumns = MappingProxyType({})

# The quantile sketch's relative rank error is at most 1 / accuracy. Bounds allow five times that.
_SKETCH_ACCURACY = 1_000
_QUANTILE_MARGIN = 5 / _SKETCH_ACCURACY

ValueAt = Callable[[Column], Column]


class Statistic(NamedTuple):
    """An order statistic, defined by its quantile (``share``, from 0 to 1) and a ``find`` function.

    ``find`` takes the group size and a function that looks up the value at a given rank.
    """

    share: float
    find: Callable[[Column, ValueAt], Column]


def percentile(percent: int) -> Statistic:
    """Define a nearest-rank percentile: the value at 1-based rank ``ceil(percent / 100 * size)``."""

    def find(size: Column, value_at: ValueAt) -> Column:
        return value_at(F.call_function("div", size * percent + 99, F.lit(100)))

    return Statistic(percent / 100, find)


def _median(size: Column, value_at: ValueAt) -> Column:
    lower = value_at(F.shiftright(size + 1, 1))
    upper = value_at(F.shiftright(size, 1) + 1)
    return (lower + upper) * F.lit(Decimal("0.5"))


# The middle value, or the unrounded mean of the two middle values.
MEDIAN = Statistic(0.5, _median)
ROW_COUNT = Statistic(0.5, lambda size, _: F.max(size))


class Groups(ABC):
    """Base class for operations on rows grouped by ``keys``."""

    fit_in_a_task: bool

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""

    @abstractmethod
    def with_preceding(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        sums: DerivedColumns = _EMPTY_MAPPING,
        latest: DerivedColumns = _EMPTY_MAPPING,
    ) -> DataFrame:
        """Add aggregates over the preceding rows in each group. ``order_by`` must have no ties.

        ``sums`` adds running totals that exclude the current row and start at 0. ``latest`` adds
        the last preceding non-null value.
        """

    @abstractmethod
    def with_median(
        self, rows: DataFrame, value: str, output_col: str, min_rows: int = 1
    ) -> DataFrame:
        """Keep groups with at least ``min_rows`` rows and add their exact median to each row."""

    @abstractmethod
    def _ranked(self, rows: DataFrame, value: str, quantiles: set[float]) -> DataFrame:
        """Add the group size (``_size``) and the number of lower-ranked rows (``_below``).

        Values only need to be exact near the given quantiles.
        """

    def statistics(self, rows: DataFrame, value: str, **stats: Statistic) -> DataFrame:
        """Aggregate each group to exact order statistics of ``value``, which must not be null."""

        def value_at(rank: Column) -> Column:
            return F.max(F.when(F.col("_below") < rank, F.col(value)))

        quantiles = {statistic.share for statistic in stats.values()}
        ranked = self._ranked(rows.select(*self.keys, value), value, quantiles)
        columns = [
            find(F.col("_size"), value_at).alias(name)
            for name, (_, find) in stats.items()
        ]
        return ranked.groupBy(*self.keys).agg(*columns)

    def with_run_number(
        self, rows: DataFrame, order_by: Sequence[str], value: str
    ) -> DataFrame:
        """Add ``run``, a 1-based index for each run of consecutive equal values in a group."""
        lagged = self.with_preceding(rows, order_by, latest={"_previous": value})
        flagged = lagged.withColumn(
            "_starts", F.expr(f"int({value} is distinct from _previous)")
        )
        numbered = self.with_preceding(
            flagged.drop("_previous"), order_by, sums={"run": "_starts"}
        )
        return numbered.withColumn("run", F.expr("run + _starts")).drop("_starts")


class SmallGroups(Groups):
    """Window-based implementation for groups that are known to fit in a single task."""

    fit_in_a_task = True

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def with_preceding(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        sums: DerivedColumns = _EMPTY_MAPPING,
        latest: DerivedColumns = _EMPTY_MAPPING,
    ) -> DataFrame:
        return rows.withColumns(
            _preceding_aggregates(self.keys, order_by, sums, latest)
        )

    def with_median(
        self, rows: DataFrame, value: str, output_col: str, min_rows: int = 1
    ) -> DataFrame:
        window = _unbounded_frame(Window.partitionBy(*self.keys).orderBy(value))

        def value_at(rank: Column) -> Column:
            return F.max(F.when(F.col("_below") == rank - 1, F.col(value))).over(window)

        median = MEDIAN.find(F.col("_size"), value_at)
        ranked = self._ranked(rows, value, {MEDIAN.share}).filter(
            F.col("_size") >= min_rows
        )
        return ranked.withColumn(output_col, median).drop("_below", "_size")

    def _ranked(self, rows: DataFrame, value: str, quantiles: set[float]) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(value)
        return rows.withColumns(
            {
                "_below": F.row_number().over(window) - 1,
                "_size": F.count("*").over(_unbounded_frame(window)),
            }
        )


class SlicedGroups(Groups):
    """Implementation for skewed groups that must be distributed across multiple tasks."""

    fit_in_a_task = False

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        columns = [agg.alias(name) for name, agg in aggregates.items()]
        return _join_summary(rows, rows.groupBy(*self.keys).agg(*columns), self.keys)

    def with_preceding(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        sums: DerivedColumns = _EMPTY_MAPPING,
        latest: DerivedColumns = _EMPTY_MAPPING,
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        # Range boundaries are nondeterministic, so materialize the slices before reusing them.
        partitioned = rows.repartitionByRange(*self.keys, *order_by)
        sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

        def last_non_null(column: str) -> Column:
            return F.max_by(
                column, F.when(F.col(column).isNotNull(), F.struct(*order_by))
            )

        summaries = sliced.groupBy(*slice_keys).agg(
            *[F.sum(column).alias(name) for name, column in sums.items()],
            *[last_non_null(column).alias(name) for name, column in latest.items()],
        )
        prefix_columns = _preceding_aggregates(
            self.keys,
            ["_slice"],
            {f"_carried_{name}": name for name in sums},
            {f"_carried_{name}": name for name in latest},
        )
        slice_prefixes = summaries.withColumns(prefix_columns).drop(*sums, *latest)
        return (
            sliced.withColumns(
                _preceding_aggregates(slice_keys, order_by, sums, latest)
            )
            .join(slice_prefixes, slice_keys)
            .withColumns(
                {name: F.col(name) + F.col(f"_carried_{name}") for name in sums}
            )
            .withColumns(
                {name: F.coalesce(name, f"_carried_{name}") for name in latest}
            )
            .drop("_slice", *prefix_columns)
        )

    def with_median(
        self, rows: DataFrame, value: str, output_col: str, min_rows: int = 1
    ) -> DataFrame:
        medians = self.statistics(rows, value, _rows=ROW_COUNT, **{output_col: MEDIAN})
        return _join_summary(
            rows, medians.filter(F.col("_rows") >= min_rows).drop("_rows"), self.keys
        )

    def _ranked(self, rows: DataFrame, value: str, quantiles: set[float]) -> DataFrame:
        """Rank only the values within narrow bounds around each quantile, about 1% of the rows.

        Other values are clamped to a bound. This preserves the ranks within the bounds and lets
        the clamped values be counted map-side instead of being shuffled.
        """
        with_bounds = self.with_totals(
            rows,
            _size=F.count("*"),
            _brackets=_quantile_bounds(value, dict(rows.dtypes)[value], quantiles),
        )
        candidates = [
            f"if({value} < _brackets[{i}].low, null, least({value}, _brackets[{i}].high))"
            for i in range(len(quantiles))
        ]
        clamp_expr = f"greatest(_brackets[0].low, {', '.join(candidates)})"
        # Skip clamping in small groups, where the bounds can span less than one rank.
        clamped = F.expr(
            f"if(_size > {_SKETCH_ACCURACY}, {clamp_expr}, {value}) as {value}"
        )
        value_counts = materialize(
            with_bounds.groupBy(*self.keys, "_size", clamped).count()
        )
        return self.with_preceding(value_counts, [value], sums={"_below": "count"})


def split_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    weight_col: str | None = None,
) -> list[tuple[DataFrame, Groups]]:
    """Split rows into small groups and any skewed groups, each with its ``Groups`` implementation.

    Keys must not be null. ``sized_by`` is an optional cheaper DataFrame to count instead of
    ``rows``; it must not underestimate any group's size. If it holds precomputed counts,
    ``weight_col`` names the column to sum.
    """
    keys = list(keys)
    max_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    size = F.sum(weight_col) if weight_col else F.count("*")
    group_sizes = (
        (rows if sized_by is None else sized_by).groupBy(*keys).agg(size.alias("count"))
    )
    hot_keys = checkpoint(group_sizes.filter(f"count > {max_rows}").drop("count"))
    hot_key_bytes = hot_keys.agg(total_bytes(hot_keys, keys)).first()[0]
    if not hot_key_bytes:
        return [(rows, SmallGroups(keys))]

    hot_keys = broadcast_if_small(hot_keys, hot_key_bytes)
    return [
        (rows.join(hot_keys, keys, "left_anti"), SmallGroups(keys)),
        (materialize(rows.join(hot_keys, keys, "left_semi")), SlicedGroups(keys)),
    ]


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    sized_by: DataFrame | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to each split from ``split_by_size`` and union the results."""
    splits = split_by_size(rows, keys, sized_by, weight_col)
    return reduce(
        DataFrame.unionByName, [transform(df, groups) for df, groups in splits]
    )


def group_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    sized_by: DataFrame | None = None,
    **stats: Statistic,
) -> DataFrame:
    """Compute exact order statistics of a non-null column, returning one row per group."""
    return per_group(
        rows, keys, lambda df, groups: groups.statistics(df, value, **stats), sized_by
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_aggregates(
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: DerivedColumns,
    latest: DerivedColumns,
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: F.zeroifnull(F.sum(column).over(window))
            for name, column in sums.items()
        },
        **{
            name: F.last(column, ignorenulls=True).over(window)
            for name, column in latest.items()
        },
    }


def _quantile_bounds(value: str, value_type: str, quantiles: set[float]) -> Column:
    """Build an aggregate of ``low`` and ``high`` bounds around each quantile; null is unbounded."""
    endpoints = [
        q + sign * _QUANTILE_MARGIN for q in sorted(quantiles) for sign in (-1, 1)
    ]
    probabilities = [min(max(endpoint, 0.0), 1.0) for endpoint in endpoints]
    sketch = F.percentile_approx(
        F.col(value).cast("double"), probabilities, _SKETCH_ACCURACY
    )

    def bound(index: int, sign: int) -> Column:
        # The sketch uses doubles, so widen the bound slightly to allow for rounding error.
        return (sketch[index] + F.abs(sketch[index]) * (sign * 1e-12)).try_cast(
            value_type
        )

    return F.array(
        *[
            F.struct(bound(index, -1).alias("low"), bound(index + 1, 1).alias("high"))
            for index in range(0, len(probabilities), 2)
        ]
    )


def _join_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(broadcast_if_small(checkpoint(summary)), keys)
