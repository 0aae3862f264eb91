"""Parse raw JSON payloads into typed prices.

Inputs need ``source_name``, ``raw_json_payload`` and ``extracted_at``; other columns are passed
through. A payload's format is determined by its source's provider, never inferred from its content.
The formats are matrix, ``{"<coin>": {"usd": 1.5}}``, and record, ``{"<coin>": {"priceUsd": "1.5"}}``.
The value under a coin key is its *entry*. Only the catalog lookup can cause a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import json_values, prices
from pricelake.operators.requests import RECORD, currency_codes, is_supported
from pricelake.runtime import broadcast_if_small
from pricelake.schemas import PRICE_LIMIT, USD

# The JSON key that holds the price in a record-format entry.
RECORD_PRICE_MEMBER = "priceUsd"


def with_entry_count(payloads: DataFrame) -> DataFrame:
    """Add the number of distinct top-level keys in each raw payload; null for non-objects."""
    return payloads.withColumn(
        "entry_count", json_values.member_count(F.col("raw_json_payload"))
    )


def normalize_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``kind``, ``encoded_twice``, ``entry_count`` and ``normalized`` text."""
    decoded = payloads.withColumn(
        "content", json_values.parse_json_string(F.col("raw_json_payload"))
    )
    text = F.coalesce("content", "raw_json_payload")
    validated = decoded.withColumn(
        "valid_text", F.when(json_values.is_valid(text), text)
    )
    valid_text = F.col("valid_text")
    kind = F.when(valid_text.isNull(), "invalid").otherwise(
        json_values.json_text_kind(valid_text)
    )
    return (
        validated.withColumns(
            {"kind": kind, "encoded_twice": F.col("content").isNotNull()}
        )
        .withColumn("valid_text", json_values.normal_form(valid_text))
        .selectExpr(
            *payloads.columns,
            "kind",
            "encoded_twice",
            "array_size(json_object_keys(valid_text)) as entry_count",
            "valid_text as normalized",
        )
    )


def lookup_source_currencies(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the catalog to add ``provider`` and currency ``codes``, using default codes if unset."""
    sources = broadcast_if_small(
        catalog.select("source_name", "provider", "vs_currencies")
    )
    return (
        payloads.join(sources, "source_name", "left")
        .withColumn("codes", currency_codes())
        .drop("vs_currencies")
    )


def unnest_entries(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode payloads from supported sources into one row per ``coin_id`` and ``entry``.

    ``entry`` is a map of variants, or null if it is not a JSON object. ``fields`` lists the keys
    that hold its prices. A payload without entries yields one row with a null ``coin_id``, where
    ``is_object`` distinguishes an empty payload from an invalid one.
    """
    record_fields = F.expr(
        f"array(struct('{RECORD_PRICE_MEMBER}' member, '{USD}' vs_currency))"
    )
    matrix_fields = F.transform("codes", prices.currency_field)
    fields = F.when(F.col("provider") == RECORD, record_fields).otherwise(matrix_fields)
    return (
        lookup_source_currencies(payloads, catalog)
        .filter(is_supported())
        .withColumn("fields", fields)
        .withColumn("text", json_values.undo_double_encoding(F.col("raw_json_payload")))
        .withColumn(
            "entries",
            json_values.parse_json_object(F.col("text"), "map<string,variant>"),
        )
        .withColumn("is_object", F.col("entries").isNotNull())
        .select("*", F.explode_outer("entries").alias("coin_id", "entry"))
        .drop("raw_json_payload", "codes", "text", "entries")
    )


def expand_currencies(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per requested currency, with its variant ``value``.

    ``position`` is the currency's index in the source's list. A payload or entry that should be
    parsed but is not a JSON object yields a single row with a rejection ``reason``.
    """
    reason = """case
        when not is_object then 'bad_payload'
        when coin_id is not null and entry is null and size(fields) > 0 then 'bad_entry'
    end as reason"""
    return (
        entries.selectExpr("*", reason)
        .selectExpr(
            "*",
            "posexplode_outer(if(entry is null, null, fields)) as (position, field)",
        )
        .selectExpr(
            "*", "field.vs_currency", "try_element_at(entry, field.member) as value"
        )
        .drop("fields", "is_object", "entry", "field")
    )


def drop_missing_quotes(raw_prices: DataFrame) -> DataFrame:
    """Drop missing or null prices. For record entries, also drop 0, false and empty values."""
    value = F.col("value")
    is_blank_record = (F.col("provider") == RECORD) & prices.is_blank(value)
    has_value = value.isNotNull() & ~F.is_variant_null(value) & ~is_blank_record
    return raw_prices.filter(F.col("reason").isNotNull() | has_value)


def coerce_prices(raw_prices: DataFrame) -> DataFrame:
    """Convert ``value`` to ``price``, setting a rejection ``reason`` if it is invalid for silver."""
    number = F.col("number")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(number.isNull(), "not_numeric")
        .when(F.abs(number) >= PRICE_LIMIT, "out_of_range")
        .when(prices.is_currency_too_long("vs_currency"), "long_currency")
        .when(F.col("extracted_at").isNull(), "no_timestamp")
    )
    # Exploding a one-element array blocks predicate pushdown, so later filters do not reparse.
    parsed_number = F.explode(F.array(prices.parse_json_number(F.col("value"))))
    return (
        raw_prices.withColumn("number", parsed_number)
        .withColumns({"price": prices.to_stored_price(number), "reason": reason})
        .drop("provider", "value", "number")
    )


def read_prices(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flatten payloads of both formats into valid prices and rejected rows in a single scan.

    Adds ``coin_id``, ``vs_currency``, ``position``, ``price`` and ``reason``, which is null for
    rows that can be written to silver.
    """
    return coerce_prices(
        drop_missing_quotes(expand_currencies(unnest_entries(payloads, catalog)))
    )


def count_prices_by_date(flattened: DataFrame) -> DataFrame:
    """Count accepted and rejected prices per logical date, and list the accepted quotes' dates."""
    day_if_accepted = F.when(F.isnull("reason"), F.col("extracted_at").cast("date"))
    return flattened.groupBy("logical_date").agg(
        F.expr("count_if(reason is null) as accepted"),
        F.count("reason").alias("rejected"),
        F.sort_array(F.collect_set(day_if_accepted)).alias("quote_days"),
    )


def to_silver_quotes(flattened: DataFrame, processed_at: Column) -> DataFrame:
    """Convert valid prices to silver quotes, using the extraction time as ``source_timestamp``."""
    return (
        flattened.filter("reason is null")
        .withColumnRenamed("extracted_at", "source_timestamp")
        .withColumn("processed_timestamp", processed_at)
        .drop("reason")
    )
