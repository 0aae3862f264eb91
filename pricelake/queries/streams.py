"""Queries that each run a streaming job over all available data in one dataset table."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import payloads
from pricelake.plans.layers import LAYERS
from pricelake.schemas import PAYLOAD_COLUMNS, QUOTE_COLUMNS
from pricelake.sources.dataset import (
    read_stream,
    read_table,
    scratch_lake,
    working_copy,
)
from pricelake.streaming import jumps, layers, outages, statistics


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries through all three layers and return the gold table."""
    lake = working_copy(spark, data_dir, *LAYERS)
    catalog = read_table(spark, data_dir, "source_catalog")
    layers.incremental_refresh(
        lake, catalog, read_stream(spark, data_dir, "landed_payloads")
    )
    return lake.gold.read()


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of HTTP attempts into an empty bronze table and return it."""
    lake = scratch_lake(spark, data_dir)
    catalog = read_table(spark, data_dir, "source_catalog")
    layers.stream_ingest_bronze(
        lake, catalog, read_stream(spark, data_dir, "api_responses")
    )
    return payloads.with_entry_count(lake.bronze.read().select(*PAYLOAD_COLUMNS))


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream of deliveries into an empty silver table and return it."""
    lake = scratch_lake(spark, data_dir)
    catalog = read_table(spark, data_dir, "source_catalog")
    layers.stream_silver_load(
        lake, catalog, read_stream(spark, data_dir, "landed_payloads")
    )
    return lake.silver.read().select(*QUOTE_COLUMNS)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily count, average, min and max from the stream of new and corrected quotes."""
    updates = read_stream(spark, data_dir, "price_updates")
    return statistics.stream_daily_stats(scratch_lake(spark, data_dir), updates).read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of latest prices from the stream of new and corrected quotes."""
    updates = read_stream(spark, data_dir, "price_updates")
    return statistics.stream_latest_prices(
        scratch_lake(spark, data_dir), updates
    ).read()


def stream_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and volatility per series over 24-hour windows sliding every six hours."""
    quotes = read_stream(spark, data_dir, "silver_prices")
    return statistics.stream_rolling_volatility(
        scratch_lake(spark, data_dir), quotes
    ).read()


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for quotes that differ by over 20% from their source's previous quote."""
    quotes = read_stream(spark, data_dir, "silver_prices")
    return jumps.stream_price_jumps(scratch_lake(spark, data_dir), quotes).read()


def stream_source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each source's outages, from first failure to recovery."""
    attempts = read_stream(spark, data_dir, "api_responses")
    return outages.stream_source_outages(scratch_lake(spark, data_dir), attempts).read()
