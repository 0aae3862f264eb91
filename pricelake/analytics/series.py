"""Time-series reports over the daily metrics in gold.

Gold has one row per series and day, so window sizes are bounded by the number of days.
"""

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.metrics import mean_price
from pricelake.functions.prices import percent_change, ratio_sort_key
from pricelake.operators.returns import (
    calendar_frame,
    positive_averages,
    with_log_returns,
)
from pricelake.schemas import SERIES_KEY, SERIES_DAY_KEY

TRADING_DAYS_PER_YEAR = 365


def period_rollups(gold: DataFrame) -> DataFrame:
    """Roll up days with a non-null average by week (starting Monday) and calendar month."""
    periods_sql = """stack(2, 'week', trunc(metric_date, 'week'), 'month', trunc(metric_date, 'month'))
        as (grain, period_start)"""
    return (
        gold.filter("avg_price is not null")
        .selectExpr("*", periods_sql)
        .groupBy("grain", "period_start", *SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("day_count"),
            mean_price(F.sum("avg_price"), F.count("*")).alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.min_by("avg_price", "metric_date").alias("first_price"),
            F.max_by("avg_price", "metric_date").alias("last_price"),
        )
    )


def moving_averages(gold: DataFrame) -> DataFrame:
    """Compute 7- and 30-calendar-day moving averages and the exact sign of their difference."""
    totals = {}
    for days in (7, 30):
        frame = calendar_frame(1 - days, 0)
        totals[f"sum_{days}d"] = F.sum("avg_price").over(frame)
        totals[f"days_{days}d"] = F.count("*").over(frame).cast("tinyint")
    return (
        positive_averages(gold)
        .withColumns(totals)
        .selectExpr(
            *SERIES_DAY_KEY,
            "double(sum_7d) / days_7d as avg_7d",
            "double(sum_30d) / days_30d as avg_30d",
            "int(days_7d)",
            "int(days_30d)",
            "int(sign(sum_7d * days_30d - sum_30d * days_7d)) as trend",
        )
    )


def realized_volatility(gold: DataFrame, days: int = 30) -> DataFrame:
    """Compute the annualized sample standard deviation of log returns in the last ``days`` days."""
    frame = calendar_frame(1 - days, 0)
    annual_volatility = F.stddev_samp("log_return").over(frame) * sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return (
        with_log_returns(gold)
        .filter("previous_price is not null")
        .select(
            *SERIES_DAY_KEY,
            F.count("*").over(frame).cast("int").alias("return_count"),
            annual_volatility.alias("annual_volatility"),
        )
    )


def trailing_returns(
    gold: DataFrame, horizons: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """Compute the percent change over each horizon in days; null if the base date has no price."""
    base_prices = {
        f"base_{k}": F.max("avg_price").over(calendar_frame(-k, -k)) for k in horizons
    }
    changes = [
        percent_change("avg_price", f"base_{k}").alias(f"change_{k}d_pct")
        for k in horizons
    ]
    return (
        positive_averages(gold)
        .withColumns(base_prices)
        .select(*SERIES_DAY_KEY, *changes)
    )


def max_drawdown(gold: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per series, with its peak, trough and recovery dates.

    Ties go to the earliest drawdown. A series that never declines gets 0 and null dates.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("metric_date")
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_peak = F.expr("min(struct(-avg_price as negated, metric_date))").over(
        running_window
    )
    drawdown = F.struct(
        ratio_sort_key(F.col("avg_price"), F.col("peak")).alias("share_left"),
        F.col("metric_date").alias("trough_date"),
        F.col("avg_price").alias("trough"),
        "peak",
        "peak_date",
    )
    recovery_sql = """min(metric_date) filter (
        where metric_date > worst.trough_date and avg_price >= worst.peak
    ) as recovery_date"""
    return (
        positive_averages(gold)
        .withColumn("high", running_peak)
        .selectExpr("*", "-high.negated as peak", "high.metric_date as peak_date")
        .withColumn(
            "worst",
            F.min(F.when(F.expr("avg_price < peak"), drawdown)).over(full_window),
        )
        .groupBy(*SERIES_KEY)
        .agg(F.first("worst").alias("worst"), F.expr(recovery_sql))
        .select(
            *SERIES_KEY,
            F.zeroifnull(-percent_change("worst.trough", "worst.peak")).alias(
                "drawdown_pct"
            ),
            "worst.peak_date",
            "worst.trough_date",
            "recovery_date",
        )
    )


def fill_daily_gaps(gold: DataFrame) -> DataFrame:
    """Forward-fill missing days between each series' first and last non-null average."""
    next_date = F.lead("metric_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("metric_date")
    )
    return (
        gold.filter("avg_price is not null")
        .withColumn("gap", F.zeroifnull(F.datediff(next_date, "metric_date") - 1))
        .withColumn("age_days", F.expr("explode(sequence(0, gap))"))
        .withColumn("metric_date", F.date_add("metric_date", "age_days"))
        .select(*SERIES_DAY_KEY, "avg_price", "age_days")
    )
