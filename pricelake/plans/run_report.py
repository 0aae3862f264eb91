"""Summarize a run date's output across bronze, silver and gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.days import Days, normalize_days
from pricelake.operators.daily_metrics import with_metric_date
from pricelake.schemas import PAYLOAD_COLUMNS, SERIES_DAY_KEY
from pricelake.sources.lake import Lake


def report_run_date(lake: Lake, run_date: Days) -> DataFrame:
    """Report each source's bronze payload, quote count and number of series missing from gold.

    Payloads are matched by logical date and quotes by extraction date, so a source can have either
    without the other. Only ``run_date`` is read from each layer and nothing is written.
    Dates without data return no rows; multiple dates are reported separately.
    """
    days = normalize_days(run_date)
    payloads = lake.bronze.read(days).select(*PAYLOAD_COLUMNS)
    quote_stats = _quotes_by_source(lake.silver.read(days), lake.gold.read(days))
    return (
        payloads.withColumnRenamed("logical_date", "run_date")
        .join(quote_stats, ["run_date", "source_name"], "full")
        .fillna(0, ["quote_count", "series_count", "series_without_gold"])
    )


def _quotes_by_source(quotes: DataFrame, gold: DataFrame) -> DataFrame:
    # Pre-aggregate to one row per series, day and source so hot keys do not skew the join.
    series_stats = (
        with_metric_date(quotes)
        .groupBy(*SERIES_DAY_KEY, "source_name")
        .agg(
            F.count("*").alias("quotes"),
            F.min("source_timestamp").alias("first"),
            F.max("source_timestamp").alias("last"),
        )
    )
    return (
        series_stats.join(
            gold.selectExpr(*SERIES_DAY_KEY, "true as in_gold"),
            list(SERIES_DAY_KEY),
            "left",
        )
        .groupBy(F.col("metric_date").alias("run_date"), "source_name")
        .agg(
            F.sum("quotes").alias("quote_count"),
            F.count("*").alias("series_count"),
            F.count_if(F.isnull("in_gold")).alias("series_without_gold"),
            F.min("first").alias("first_quote_at"),
            F.max("last").alias("last_quote_at"),
        )
    )
