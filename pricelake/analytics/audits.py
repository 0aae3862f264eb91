"""Completeness and reconciliation checks for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.days import collect_distinct_days, get_time_bounds
from pricelake.operators.daily_metrics import daily_price_stats, with_metric_date
from pricelake.operators.payloads import read_prices
from pricelake.operators.ranking import keep_latest_version
from pricelake.schemas import (
    CURRENCY_DAY_KEY,
    PAYLOAD_COLUMNS,
    PAYLOAD_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
)


def audit_gold_against_silver(quotes: DataFrame, gold: DataFrame) -> DataFrame:
    """Find missing, stale and orphaned gold rows on the days that silver covers."""
    gold_metrics = gold.filter(
        F.col("metric_date").isin(collect_distinct_days(quotes, "source_timestamp"))
    ).select(
        *SERIES_DAY_KEY, F.struct("avg_price", "min_price", "max_price").alias("stored")
    )
    finding_expr = """case
        when stored is null then 'missing'
        when quote_count is null then 'orphan'
        when stored is distinct from struct(avg_price, min_price, max_price) then 'stale'
    end as finding"""
    return (
        daily_price_stats(quotes)
        .join(gold_metrics, list(SERIES_DAY_KEY), "full")
        .selectExpr(
            *SERIES_DAY_KEY,
            finding_expr,
            "stored.avg_price as stored_avg",
            "avg_price as silver_avg",
            "coalesce(quote_count, 0) as quote_count",
        )
        .filter("finding is not null")
    )


def reconcile_bronze_silver(
    payloads: DataFrame, catalog: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Count each payload's quotes that match, differ from or are missing from silver.

    ``silver_only`` counts the other silver rows with the payload's source and extraction time.
    """
    extraction_key = ["source_name", "extracted_at"]
    valid_prices = read_prices(payloads.select(*PAYLOAD_COLUMNS), catalog).filter(
        "reason is null"
    )
    in_time_range = F.col("source_timestamp").between(
        *get_time_bounds(payloads, "extracted_at")
    )
    silver_prices = quotes.filter(in_time_range).selectExpr(
        *SERIES_KEY,
        "source_name",
        "source_timestamp as extracted_at",
        "price as stored_price",
    )
    match_counts = (
        keep_latest_version(valid_prices, [*PAYLOAD_KEY, *SERIES_KEY], ["position"])
        .join(silver_prices, [*SERIES_KEY, *extraction_key], "left")
        .groupBy(*PAYLOAD_KEY)
        .agg(
            F.expr("count_if(stored_price = price) as matching"),
            F.expr("count_if(stored_price != price) as differing"),
            F.expr("count_if(stored_price is null) as unloaded"),
        )
    )
    count_cols = ["matching", "differing", "unloaded"]
    return (
        payloads.join(match_counts, list(PAYLOAD_KEY), "left")
        .join(silver_prices.groupBy(*extraction_key).count(), extraction_key, "left")
        .fillna(0, [*count_cols, "count"])
        .selectExpr(
            *PAYLOAD_KEY, *count_cols, "count - matching - differing as silver_only"
        )
    )


def profile_silver_days(quotes: DataFrame) -> DataFrame:
    """Count quotes, coins, sources and data quality issues per day and currency."""
    count_conditions = {
        "quote_count": "true",
        "zero_count": "price = 0",
        "negative_count": "price < 0",
        "late_count": "date(processed_timestamp) > metric_date",
        "undated_count": "processed_timestamp is null",
    }
    dated_quotes = with_metric_date(quotes)
    # Two distinct counts in one aggregate would triple the rows before partial aggregation.
    quote_stats = (
        dated_quotes.groupBy(*CURRENCY_DAY_KEY, "coin_id")
        .agg(
            *[
                F.expr(f"count_if({condition}) as {name}")
                for name, condition in count_conditions.items()
            ]
        )
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(
            F.count("*").alias("coin_count"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
    )
    source_counts = dated_quotes.groupBy(*CURRENCY_DAY_KEY).agg(
        F.count_distinct("source_name").alias("source_count")
    )
    quote_count_col, *issue_count_cols = count_conditions
    return quote_stats.join(source_counts, list(CURRENCY_DAY_KEY)).select(
        *CURRENCY_DAY_KEY,
        quote_count_col,
        "coin_count",
        "source_count",
        *issue_count_cols,
    )
