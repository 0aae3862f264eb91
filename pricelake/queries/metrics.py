"""Queries for each step of aggregating silver quotes into daily metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.analytics import revisions
from pricelake.functions import metrics
from pricelake.operators import daily_metrics as steps
from pricelake.schemas import METRIC_COLUMNS, QUOTE_KEY, SERIES_DAY_KEY
from pricelake.sources.dataset import read_table


def calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's metric date and the previous date used for comparison."""
    quotes = steps.with_metric_date(read_table(spark, data_dir, "silver_prices"))
    return quotes.selectExpr(
        *QUOTE_KEY, "metric_date", "date_sub(metric_date, 1) as previous_date"
    )


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quote count and average, min and max price per day and series across sources."""
    stats = _silver_daily_stats(spark, data_dir)
    return stats.select(
        *SERIES_DAY_KEY, "quote_count", "avg_price", "min_price", "max_price"
    )


def join_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily average to the average stored in gold for the previous calendar day."""
    return _stats_with_previous_day(spark, data_dir).select(
        *SERIES_DAY_KEY, "avg_price", "stored_previous"
    )


def volatility_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's price range as a percentage of its minimum price."""
    volatility = metrics.volatility_pct(F.col("min_price"), F.col("max_price"))
    return _silver_daily_stats(spark, data_dir).select(
        *SERIES_DAY_KEY, volatility.alias("volatility_pct")
    )


def daily_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change from the previous day's average stored in gold."""
    change = steps.change_from(F.col("stored_previous"))
    return _stats_with_previous_day(spark, data_dir).select(
        *SERIES_DAY_KEY, change.alias("daily_change_pct")
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average, min and max price, volatility and change per day and series in silver."""
    gold = read_table(spark, data_dir, "gold_metrics")
    return steps.daily_metrics(_silver_daily_stats(spark, data_dir), gold).select(
        *METRIC_COLUMNS
    )


def daily_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of the daily average, min and max price as late quotes arrived."""
    return revisions.daily_price_revisions(read_table(spark, data_dir, "silver_prices"))


def _silver_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.daily_price_stats(read_table(spark, data_dir, "silver_prices"))


def _stats_with_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = read_table(spark, data_dir, "gold_metrics")
    return steps.join_previous_day(_silver_daily_stats(spark, data_dir), gold)
