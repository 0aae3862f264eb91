"""Revision history of daily price metrics as late quotes arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.days import day_of
from pricelake.functions.metrics import mean_price
from pricelake.operators.daily_metrics import with_metric_date
from pricelake.schemas import SERIES_DAY_KEY


def daily_price_revisions(quotes: DataFrame) -> DataFrame:
    """Return one revision of each day's average, low and high per quote arrival date.

    A quote's arrival date, ``known_on``, is the later of its processing date and metric date, or
    the metric date if the former is null. A revision includes all quotes up to ``known_on`` and is
    valid until ``superseded_on``. Quotes are pre-aggregated, so a window has one row per day.
    """
    known_on = F.greatest(day_of("processed_timestamp"), "metric_date").alias(
        "known_on"
    )
    arrivals = (
        with_metric_date(quotes)
        .groupBy(*SERIES_DAY_KEY, known_on)
        .agg(
            F.count("*").alias("quotes"),
            F.sum("price").alias("total"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    revision_window = Window.partitionBy(*SERIES_DAY_KEY).orderBy("known_on")
    running_window = revision_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    quote_count = F.sum("quotes").over(running_window)
    revisions = arrivals.select(
        *SERIES_DAY_KEY,
        "known_on",
        F.row_number().over(revision_window).alias("revision"),
        quote_count.alias("quote_count"),
        mean_price(F.sum("total").over(running_window), quote_count).alias("avg_price"),
        F.min("low").over(running_window).alias("min_price"),
        F.max("high").over(running_window).alias("max_price"),
    )
    return revisions.withColumns(
        {
            "previous_avg": F.lag("avg_price").over(revision_window),
            "superseded_on": F.lead("known_on").over(revision_window),
        }
    )
