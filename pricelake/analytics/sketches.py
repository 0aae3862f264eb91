"""Mergeable sketches of silver that use bounded memory regardless of group size."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.daily_metrics import with_metric_date
from pricelake.operators.groups import ROW_COUNT, group_statistics, percentile
from pricelake.schemas import CURRENCY_DAY_KEY, SERIES_DAY_KEY, TableSpec

COIN_SUMMARIES = TableSpec(
    "coin_summaries",
    {
        "metric_date": "date",
        "vs_currency": "string",
        "quote_count": "bigint",
        "coins": "binary",
    },
    key=CURRENCY_DAY_KEY,
    partition="metric_date",
)

_PERCENTILES = {"p05": 5, "p50": 50, "p95": 95}
# 2**14 registers take 8 KB and have a standard error of 0.8%.
_LOG2_REGISTERS = 14
# Merge per-task sketches in this many groups first, so that no single task merges them all.
_FIRST_LEVEL_MERGES = 256


def approx_price_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th price percentiles per day and series, without interpolation.

    Uses the nearest rank, ``ceil(fraction * size)``, regardless of group size. For hot groups, a
    sketch narrows the candidate range so that few of their rows are shuffled.
    """
    percentiles = {name: percentile(percent) for name, percent in _PERCENTILES.items()}
    prices = with_metric_date(quotes).select(*SERIES_DAY_KEY, "price")
    return group_statistics(
        prices, SERIES_DAY_KEY, "price", quote_count=ROW_COUNT, **percentiles
    )


def summarize_coins(quotes: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of quoted coins per day and currency for ``COIN_SUMMARIES``."""
    # Hash the IDs because the sketch ignores empty strings.
    coin_sketch = F.hll_sketch_agg(F.xxhash64("coin_id"), _LOG2_REGISTERS)
    return (
        with_metric_date(quotes)
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(F.count("*").alias("quote_count"), coin_sketch.alias("coins"))
    )


def approx_active_coins(summaries: DataFrame) -> DataFrame:
    """Estimate distinct coins quoted per day and trailing week using only the daily summaries."""
    return (
        summaries.withColumn("age", F.expr("explode(sequence(0, 6))"))
        .groupBy(F.expr("date_add(metric_date, age) as metric_date"), "vs_currency")
        .agg(
            F.expr("max(quote_count) filter (where age = 0) as quote_count"),
            F.expr(
                "max(hll_sketch_estimate(coins)) filter (where age = 0) as coins_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("coins")).alias("coins_7d"),
        )
        .filter("quote_count is not null")
    )


def approx_most_quoted_series(quotes: DataFrame, share: float = 0.005) -> DataFrame:
    """Return the series that account for at least ``share`` of all quotes, with estimated counts.

    Frequent-item sketches are built in one pass, so shuffle size does not grow with the number of
    series. Counts are never underestimated; the error is at most ``share / 10`` of all quotes.
    """
    # The sketch's maximum error is 3.5 * row count / number of counters.
    num_counters = math.ceil(35 / share)
    # Length-prefix the coin ID so that it can be split from the currency later.
    item_sql = "concat(length(coin_id), ':', coin_id, vs_currency)"
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(2 / share)})"
    )
    id_length_sql = "int(substring_index(item, ':', 1))"
    return (
        quotes.groupBy(F.spark_partition_id() % _FIRST_LEVEL_MERGES)
        .agg(
            F.expr(f"approx_top_k_accumulate({item_sql}, {num_counters}) sketch"),
            F.expr("count(*) seen"),
        )
        # Without a grouping key, the merge fails on an empty partition.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("leaders"), F.sum("seen").alias("total_quotes"))
        .selectExpr("inline(leaders) as (item, estimated_count)", "total_quotes")
        .filter(F.col("estimated_count") >= F.col("total_quotes") * Decimal(str(share)))
        .withColumn("ids", F.expr("substr(item, instr(item, ':') + 1)"))
        .selectExpr(
            f"left(ids, {id_length_sql}) as coin_id",
            f"substr(ids, {id_length_sql} + 1) as vs_currency",
            "estimated_count",
            "total_quotes",
        )
    )
