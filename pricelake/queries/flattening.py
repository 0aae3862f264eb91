"""Queries that expose each step of flattening bronze payloads into typed prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import json_values, prices
from pricelake.functions.times import timestamp_literal
from pricelake.operators import payloads, requests
from pricelake.plans import silver
from pricelake.queries.layers import RUN_TIMESTAMP
from pricelake.schemas import PAYLOAD_KEY, QUARANTINE, QUOTE_COLUMNS, SERIES_KEY
from pricelake.sources.dataset import read_table, working_copy


def lookup_source_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider and currency codes used to parse each payload."""
    enriched = payloads.lookup_source_currencies(*_bronze_and_catalog(spark, data_dir))
    return enriched.selectExpr(
        *PAYLOAD_KEY, "provider", "array_join(codes, ',') as currencies"
    )


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each configured currency code to its JSON field name and normalized code."""
    return (
        read_table(spark, data_dir, "source_catalog")
        .select(
            "source_name",
            F.posexplode(requests.currency_codes()).alias("position", "code"),
        )
        .withColumn("field", prices.currency_field(F.col("code")))
        .select("source_name", "position", "code", "field.*")
    )


def expand_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coin and currency looked up in a payload, with the JSON type of its value."""
    return _describe_cells(_read_price_cells(spark, data_dir))


def drop_missing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin and currency rows left after dropping missing and blank prices."""
    return _describe_cells(
        payloads.drop_missing_quotes(_read_price_cells(spark, data_dir))
    )


def coerce_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each non-missing price to silver's decimal type, or return its rejection reason."""
    flattened = payloads.read_prices(*_bronze_and_catalog(spark, data_dir))
    return flattened.filter("vs_currency is not null").select(
        *PAYLOAD_KEY, *SERIES_KEY, "position", "price", "reason"
    )


def flatten_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten matrix source payloads to one price per coin and configured currency."""
    return _read_provider_prices(spark, data_dir, requests.MATRIX)


def flatten_asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten record source payloads to one USD price per coin."""
    return _read_provider_prices(spark, data_dir, requests.RECORD)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read prices from matrix and record payloads in a single scan, keeping duplicates."""
    return _read_provider_prices(spark, data_dir, requests.MATRIX, requests.RECORD)


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid prices as silver rows with source and timestamp columns, before any upsert."""
    flattened = payloads.read_prices(*_bronze_and_catalog(spark, data_dir))
    return payloads.to_silver_quotes(
        flattened, timestamp_literal(RUN_TIMESTAMP)
    ).select(*QUOTE_COLUMNS)


def quarantine_bad_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: every invalid payload, entry and price, with its reason."""
    lake = working_copy(spark, data_dir)
    silver.quarantine_bad_quotes(lake, read_table(spark, data_dir, "source_catalog"))
    return lake.table(QUARANTINE).read().drop("delivery_id")


def _bronze_and_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("bronze_payloads", "source_catalog")
    ]


def _read_price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = payloads.unnest_entries(*_bronze_and_catalog(spark, data_dir))
    return payloads.expand_currencies(entries).filter("vs_currency is not null")


def _describe_cells(cells: DataFrame) -> DataFrame:
    json_type = json_values.variant_kind(F.col("value")).alias("json_type")
    return cells.select(*PAYLOAD_KEY, *SERIES_KEY, "position", json_type)


def _read_provider_prices(
    spark: SparkSession, data_dir: str, *providers: str
) -> DataFrame:
    bronze, catalog = _bronze_and_catalog(spark, data_dir)
    return (
        payloads.read_prices(bronze, catalog.filter(F.col("provider").isin(*providers)))
        .filter("price is not null")
        .select(*PAYLOAD_KEY, *SERIES_KEY, "price", "extracted_at")
    )
