"""Aggregate quotes into daily metrics for the gold layer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.days import day_of
from pricelake.functions import metrics
from pricelake.schemas import SERIES_KEY, SERIES_DAY_KEY


def with_metric_date(quotes: DataFrame) -> DataFrame:
    """Add ``metric_date``, derived from the quote's extraction time rather than its run date."""
    return quotes.withColumn("metric_date", day_of("source_timestamp"))


def previous_day_value(column: str) -> Column:
    """Return a column's value on the previous calendar day in the same series; null after a gap.

    Expects one row per series and day, so the window size is bounded by the number of days.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("metric_date")
    is_adjacent = F.datediff("metric_date", F.lag("metric_date").over(window)) == 1
    return F.when(is_adjacent, F.lag(column).over(window))


def daily_price_stats(quotes: DataFrame) -> DataFrame:
    """Aggregate prices from all sources, unweighted, into one row per series and day."""
    return (
        with_metric_date(quotes)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.count("*").alias("quote_count"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn(
            "avg_price", metrics.mean_price(F.col("price_sum"), F.col("quote_count"))
        )
    )


def join_previous_day(stats: DataFrame, gold: DataFrame) -> DataFrame:
    """Add ``stored_previous``, the previous calendar day's average price from the gold table."""
    previous_day = gold.selectExpr(
        "date_add(metric_date, 1) as metric_date",
        *SERIES_KEY,
        "avg_price as stored_previous"
    )
    return stats.join(previous_day, list(SERIES_DAY_KEY), "left")


def change_from(previous_avg: Column) -> Column:
    """Return the percentage change from ``previous_avg`` for a row of ``daily_price_stats``."""
    return metrics.daily_change_pct(
        F.col("price_sum"), F.col("quote_count"), previous_avg
    )


def daily_metrics(
    stats: DataFrame, gold: DataFrame, has_adjacent_days: bool = True
) -> DataFrame:
    """Add ``volatility_pct`` and ``daily_change_pct`` for any number of days; null on overflow.

    The previous day's average comes from ``stats`` if present, otherwise from ``gold``, which is
    equivalent to processing the days sequentially. If ``stats`` has no consecutive days, as in a
    daily run, set ``has_adjacent_days`` to False to avoid a shuffle.
    """
    previous_avg = F.col("stored_previous")
    if has_adjacent_days:
        previous_avg = F.coalesce(previous_day_value("avg_price"), previous_avg)
    return (
        join_previous_day(stats, gold)
        .withColumn("previous", previous_avg)
        .withColumns(
            {
                "volatility_pct": metrics.volatility_pct(
                    F.col("min_price"), F.col("max_price")
                ),
                "daily_change_pct": change_from(F.col("previous")),
            }
        )
        .drop("previous")
    )


def affected_series_days(quotes: DataFrame) -> DataFrame:
    """Return the affected gold keys: each quote's series on its date (``own_day``) and the next."""
    day = day_of("source_timestamp")
    affected_dates = F.posexplode(F.array(day, F.date_add(day, 1))).alias(
        "days_later", "metric_date"
    )
    is_quote_date = F.bool_or(F.col("days_later") == 0).alias("own_day")
    return (
        quotes.select(affected_dates, *SERIES_KEY)
        .groupBy(*SERIES_DAY_KEY)
        .agg(is_quote_date)
    )


def find_inconsistent_changes(gold: DataFrame) -> DataFrame:
    """Return gold rows whose daily change contradicts the stored averages, with the correction."""
    new_change = metrics.daily_change_pct(
        F.col("avg_price"), F.lit(1), F.col("previous")
    )
    return (
        gold.filter("avg_price is not null")
        .withColumn("previous", previous_day_value("avg_price"))
        .withColumn("new_change_pct", new_change)
        .withColumnRenamed("daily_change_pct", "old_change_pct")
        .filter("old_change_pct is distinct from new_change_pct")
        .drop("previous")
    )
