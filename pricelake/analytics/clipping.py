"""Daily average prices with outliers removed by iterative sigma clipping.

Prices are scaled to integers, and ``_compute_clip_bounds`` uses exact integer arithmetic. There is
no rounding error, so the result does not depend on how a group is partitioned across tasks.
"""

from fractions import Fraction
from functools import reduce
from itertools import count
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.daily_metrics import with_metric_date
from pricelake.operators.groups import Groups, per_group
from pricelake.runtime import broadcast_if_small, checkpoint
from pricelake.schemas import SERIES_DAY_KEY

# 99% of a normal distribution lies within this many standard deviations of its mean.
MAX_DEVIATIONS = 2.576

_PRICE_SCALE_FACTOR = 10**10


def clipped_daily_average(
    quotes: DataFrame, max_deviations: float = MAX_DEVIATIONS
) -> DataFrame:
    """Compute the sigma-clipped average of positive prices per series and day.

    Each iteration removes prices more than ``max_deviations`` population standard deviations from
    the mean of the remaining prices, until convergence. ``rounds`` counts the iterations that
    removed at least one price.
    """
    if max_deviations < 1:
        raise ValueError(
            "within less than one standard deviation, no price might be left"
        )
    sigma_limit = Fraction(str(max_deviations))
    scaled_price = (
        F.col("price") * F.lit(_PRICE_SCALE_FACTOR).cast("decimal(11,0)")
    ).cast("decimal(20,0)")
    prices = with_metric_date(quotes.filter("price > 0")).select(
        *SERIES_DAY_KEY, scaled_price.alias("units")
    )

    def clip_outliers(subset: DataFrame, groups: Groups) -> DataFrame:
        return (_clip_within_tasks if groups.fit_in_a_task else _clip_across_tasks)(
            subset, sigma_limit
        )

    return per_group(
        prices, SERIES_DAY_KEY, clip_outliers, sized_by=with_metric_date(quotes)
    )


def _compute_clip_bounds(
    size: int, total: int, sum_squares: int, reach: Fraction
) -> tuple[int, int]:
    """Return the smallest and largest integers within ``reach`` standard deviations of the mean."""
    scaled_margin = isqrt(
        (size * sum_squares - total**2) * reach.numerator**2 // reach.denominator**2
    )
    return -((scaled_margin - total) // size), (total + scaled_margin) // size


def _clip_within_tasks(prices: DataFrame, reach: Fraction) -> DataFrame:
    """Run all clipping iterations in one stage, for groups known to fit in a single task."""

    def clip_group(price_strings: list[str]) -> tuple[int, int, float]:
        inliers = list(map(int, price_strings))
        for iteration in count():
            size, total = len(inliers), sum(inliers)
            low, high = _compute_clip_bounds(
                size, total, sum(price * price for price in inliers), reach
            )
            inliers = [price for price in inliers if low <= price <= high]
            if len(inliers) == size:
                return size, iteration, total / (size * _PRICE_SCALE_FACTOR)

    @F.arrow_udf("kept_count bigint, rounds int, clipped_avg double")
    def clip_batch(groups: pa.Array) -> pa.Array:
        fields = {
            "kept_count": pa.int64(),
            "rounds": pa.int32(),
            "clipped_avg": pa.float64(),
        }
        return pa.array(
            [clip_group(group) for group in groups.to_numpy(False)], pa.struct(fields)
        )

    return (
        prices.groupBy(*SERIES_DAY_KEY)
        .agg(
            F.count("*").alias("quote_count"),
            F.expr("collect_list(string(units)) as spelled"),
        )
        .withColumn("clipped", clip_batch("spelled"))
        .select(*SERIES_DAY_KEY, "quote_count", "clipped.*")
    )


def _clip_across_tasks(prices: DataFrame, reach: Fraction) -> DataFrame:
    """Run one aggregation per iteration, tracking each group's inliers as a price range."""

    def compute_group_stats(sums: list[str]) -> tuple[str, str, float]:
        size, total, high_squares, cross_products, low_squares = map(int, sums)
        sum_squares = (
            high_squares * _PRICE_SCALE_FACTOR**2
            + 2 * cross_products * _PRICE_SCALE_FACTOR
            + low_squares
        )
        return *map(
            str, _compute_clip_bounds(size, total, sum_squares, reach)
        ), total / (size * _PRICE_SCALE_FACTOR)

    @F.arrow_udf("low string, high string, clipped_avg double")
    def compute_batch_stats(groups: pa.Array) -> pa.Array:
        fields = {"low": pa.string(), "high": pa.string(), "clipped_avg": pa.float64()}
        return pa.array(
            [compute_group_stats(sums) for sums in groups.to_pylist()],
            pa.struct(fields),
        )

    # Squaring a price can overflow a decimal, so sum the products of its high and low digits.
    high_digits = F.expr(f"cast(units div {_PRICE_SCALE_FACTOR} as decimal(14,0))")
    low_digits = F.expr(f"cast(units % {_PRICE_SCALE_FACTOR} as decimal(14,0))")
    scaled_price = F.col("units").cast("decimal(28,0)")
    terms = [
        F.lit(1),
        scaled_price,
        high_digits * high_digits,
        high_digits * low_digits,
        low_digits * low_digits,
    ]
    sums = F.array(*[F.sum(term).cast("string") for term in terms]).alias("sums")

    keys = list(SERIES_DAY_KEY)
    remaining, converged = prices, []
    for iteration in count():
        state = checkpoint(
            remaining.groupBy(*keys)
            .agg(sums, F.min("units").alias("lowest"), F.max("units").alias("highest"))
            .withColumn("judged", compute_batch_stats("sums"))
            .selectExpr(
                *keys,
                "bigint(sums[0]) as kept_count",
                "judged.clipped_avg",
                "greatest(lowest, cast(judged.low as decimal(38,0))) as low",
                "least(highest, cast(judged.high as decimal(38,0))) as high",
                "low > lowest or high < highest as removes",
            )
        )
        converged.append(
            state.filter("not removes").withColumn("rounds", F.lit(iteration))
        )
        active_bounds = state.filter("removes").select(*keys, "low", "high")
        if active_bounds.isEmpty():
            break
        with_bounds = prices.join(broadcast_if_small(active_bounds), keys)
        remaining = with_bounds.filter("units between low and high")

    quote_counts = prices.groupBy(*keys).agg(F.count("*").alias("quote_count"))
    clipped = quote_counts.join(reduce(DataFrame.union, converged), keys)
    return clipped.select(*keys, "quote_count", "kept_count", "rounds", "clipped_avg")
