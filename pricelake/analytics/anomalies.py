"""Detect anomalous quotes in silver and sample quotes for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.times import MICROS_PER_DAY, micros_between
from pricelake.operators.daily_metrics import with_metric_date
from pricelake.operators.groups import Groups, per_group
from pricelake.operators.ranking import top_n_per_group
from pricelake.schemas import FEED_KEY, QUOTE_KEY, SERIES_DAY_KEY


def frozen_quotes(quotes: DataFrame, min_quotes: int = 3) -> DataFrame:
    """Find runs of at least a day in which a source's price for a series did not change."""

    def find_runs(subset: DataFrame, groups: Groups) -> DataFrame:
        runs = (
            groups.with_run_number(subset, ["source_timestamp"], "price")
            .groupBy(*FEED_KEY, "run", "price")
            .agg(
                F.min("source_timestamp").alias("first_at"),
                F.max("source_timestamp").alias("last_at"),
                F.count("*").alias("quote_count"),
            )
        )
        return groups.with_totals(runs, last_run=F.max("run"))

    spans_full_day = (
        micros_between(F.col("first_at"), F.col("last_at")) >= MICROS_PER_DAY
    )
    return (
        per_group(quotes.select(*QUOTE_KEY, "price"), FEED_KEY, find_runs)
        .filter((F.col("quote_count") >= min_quotes) & spans_full_day)
        .withColumn("ongoing", F.col("run") == F.col("last_run"))
        .select(*FEED_KEY, "first_at", "last_at", "price", "quote_count", "ongoing")
    )


def outlier_quotes(
    quotes: DataFrame, min_quotes: int = 5, max_mads: int = 10
) -> DataFrame:
    """Find quotes more than ``max_mads`` median absolute deviations (MADs) from their daily median.

    Medians and the comparison use exact decimals, so a quote exactly at the limit is not flagged.
    """

    def with_mad(subset: DataFrame, groups: Groups) -> DataFrame:
        with_medians = groups.with_median(
            subset, "price", "median_price", min_rows=min_quotes
        )
        deviations = with_medians.withColumn(
            "distance", F.expr("abs(price - median_price)")
        )
        return groups.with_median(deviations, "distance", "mad")

    return (
        per_group(
            with_metric_date(quotes.select(*QUOTE_KEY, "price")),
            SERIES_DAY_KEY,
            with_mad,
        )
        .filter(f"mad > 0 and distance > {max_mads:d} * mad")
        .selectExpr(*QUOTE_KEY, "price", "double(median_price)", "double(mad)")
    )


def sample_quotes_for_review(
    quotes: DataFrame, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of ``sample_size`` quotes per source and day.

    Quotes are ranked by a hash of their key and the seed, so the sample is independent of row order.
    """
    stratum_key = ["source_name", "metric_date"]
    dated_quotes = with_metric_date(quotes)
    sampled = top_n_per_group(
        dated_quotes,
        stratum_key,
        [F.xxhash64(F.lit(seed), *QUOTE_KEY), *QUOTE_KEY],
        sample_size,
    )
    stratum_sizes = dated_quotes.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_key).select(
        *QUOTE_KEY, "price", "stratum_size"
    )
