"""Validate new and corrected quotes against the silver table's constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.days import get_time_bounds
from pricelake.functions import prices
from pricelake.operators.ranking import keep_latest_version
from pricelake.schemas import PRICE_LIMIT, QUOTE_KEY

_REQUIRED = ("coin_id", "vs_currency", "price", "source_name", "source_timestamp")


def first_violated_constraint() -> Column:
    """Return the name of the first constraint an update violates, or null if it is valid."""
    abs_price = F.abs("price")
    return F.coalesce(
        *[F.when(F.isnull(name), f"null_{name}") for name in _REQUIRED],
        F.when(prices.is_currency_too_long("vs_currency"), "long_currency")
        .when(F.isnan(abs_price) | (abs_price == float("inf")), "price_not_finite")
        .when(abs_price >= PRICE_LIMIT, "price_out_of_range"),
    )


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return invalid updates with all their columns and a rejection ``reason``."""
    return updates.withColumn("reason", first_violated_constraint()).filter(
        "reason is not null"
    )


def accepted_updates(updates: DataFrame) -> DataFrame:
    """Return valid updates with prices rounded to silver's decimal scale."""
    valid_updates = updates.filter(first_violated_constraint().isNull())
    return valid_updates.withColumn("price", prices.to_stored_price(F.col("price")))


def preview_changes(updates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Preview a merge by classifying each key in the batch as insert, update or unchanged."""
    latest_updates = keep_latest_version(
        accepted_updates(updates), QUOTE_KEY, ["update_id"]
    )
    in_time_range = F.col("source_timestamp").between(
        *get_time_bounds(updates, "source_timestamp")
    )
    existing = quotes.filter(in_time_range).select(
        *QUOTE_KEY, F.col("price").alias("old_price")
    )
    return latest_updates.join(existing, list(QUOTE_KEY), "left").selectExpr(
        *QUOTE_KEY,
        "old_price",
        "price as new_price",
        """case
            when old_price is null then 'insert'
            when old_price = price then 'unchanged'
            else 'update'
        end as change""",
    )
