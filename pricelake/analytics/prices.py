"""Latest prices, OHLC candles and point-in-time lookups over silver quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.days import get_time_bounds
from pricelake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    whole_seconds_between,
)
from pricelake.operators.daily_metrics import with_metric_date
from pricelake.operators.groups import Groups, per_group
from pricelake.operators.ranking import first_row_per_group
from pricelake.schemas import SERIES_KEY, SERIES_DAY_KEY


def latest_quote_timestamp(quotes: DataFrame) -> Column:
    """Return the latest timestamp in ``quotes``, which reports use as their reference time."""
    return quotes.select(F.max("source_timestamp")).scalar()


def latest_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per series and its age. Ties go to the smallest source name."""
    age = whole_seconds_between(
        F.col("source_timestamp"), latest_quote_timestamp(quotes)
    )
    return first_row_per_group(
        quotes, SERIES_KEY, [F.desc("source_timestamp"), "source_name"]
    ).select(
        *SERIES_KEY,
        "price",
        "source_name",
        "source_timestamp",
        age.alias("age_seconds"),
    )


def daily_candles(quotes: DataFrame) -> DataFrame:
    """Compute OHLC prices per day and series. Timestamp ties are ordered by source name."""
    tick = F.struct("source_timestamp", "source_name", "price")
    return (
        with_metric_date(quotes)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.min(tick).alias("opening"),
            F.max(tick).alias("closing"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.count("*").alias("quote_count"),
        )
        .selectExpr(
            *SERIES_DAY_KEY,
            "opening.price as open_price",
            "high_price",
            "low_price",
            "closing.price as close_price",
            "opening.source_timestamp as opened_at",
            "closing.source_timestamp as closed_at",
            "quote_count",
        )
    )


def time_weighted_price(quotes: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average (TWAP) of positive prices.

    Quotes with the same timestamp are averaged first. That average applies until the next
    timestamp or midnight, so extracting a source more often does not give it more weight.
    """
    midnight = F.date_add("metric_date", 1).cast("timestamp_ntz")
    positive_quotes = with_metric_date(quotes.filter("price > 0")).withColumn(
        "micros_left", micros_between(F.col("source_timestamp"), midnight)
    )
    points = positive_quotes.groupBy(*SERIES_DAY_KEY, "micros_left").agg(
        F.expr("avg(double(price)) as price")
    )

    def compute_twap(df: DataFrame, groups: Groups) -> DataFrame:
        intervals = groups.with_preceding(
            df, ["micros_left"], latest={"left_at_next": "micros_left"}
        )
        return intervals.groupBy(*SERIES_DAY_KEY).agg(
            F.expr(
                "sum(price * (micros_left - coalesce(left_at_next, 0))) / max(micros_left)"
            ).alias("weighted_price"),
            F.count("*").alias("point_count"),
            (F.max("micros_left") / MICROS_PER_SECOND).alias("covered_seconds"),
        )

    return per_group(
        points, SERIES_DAY_KEY, compute_twap, sized_by=with_metric_date(quotes)
    )


def prices_as_of(updates: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each update to the latest strictly earlier quote in its series, however old.

    Updates and quotes are sorted into one timeline per series, so each update is compared with at
    most one quote. Among quotes with the same timestamp, the smallest source name is used.
    """
    event_key = [*SERIES_KEY, "source_timestamp"]
    unique_updates = updates.select("update_id", *event_key).dropDuplicates(
        ["update_id"]
    )
    has_complete_key = F.expr(" and ".join(f"{name} is not null" for name in event_key))
    candidates = _select_as_of_candidates(
        quotes, *get_time_bounds(updates, "source_timestamp")
    ).select(
        *event_key, F.struct("price", "source_name", "source_timestamp").alias("quote")
    )
    timeline = (
        unique_updates.filter(has_complete_key)
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("is_quote", F.isnull("update_id"))
    )

    def find_prior_quotes(df: DataFrame, groups: Groups) -> DataFrame:
        order_by = ["source_timestamp", "is_quote", "update_id"]
        with_prior = groups.with_preceding(df, order_by, latest={"prior": "quote"})
        return with_prior.filter("not is_quote").select("update_id", "prior")

    combined_keys = quotes.select(*SERIES_KEY).union(
        updates.filter(has_complete_key).select(*SERIES_KEY)
    )
    return (
        per_group(timeline, SERIES_KEY, find_prior_quotes, sized_by=combined_keys)
        .unionByName(
            unique_updates.filter(~has_complete_key).select("update_id"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "update_id",
            "prior.price as prior_price",
            "prior.source_name as prior_source",
            "prior.source_timestamp as prior_at",
        )
    )


def _select_as_of_candidates(
    quotes: DataFrame, earliest: Column, latest: Column
) -> DataFrame:
    """Per series, keep one quote per timestamp in the range and the latest one before the range."""
    timestamp = F.col("source_timestamp")
    candidates = quotes.filter(timestamp < latest).withColumn(
        "slot", F.when(timestamp >= earliest, timestamp)
    )
    return first_row_per_group(
        candidates, [*SERIES_KEY, "slot"], [timestamp.desc(), "source_name"]
    )
