"""Queries that run the layer jobs, each on a working copy of the dataset's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.days import collect_distinct_days
from pricelake.operators import updates
from pricelake.plans import gold, layers, retraction, run_report, silver
from pricelake.schemas import QUOTE_COLUMNS, REJECTED_UPDATES
from pricelake.sources.dataset import read_table, working_copy

# Use a fixed processing timestamp for quotes so that query results are reproducible.
RUN_TIMESTAMP = datetime(2024, 4, 1)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from every bronze date in strict mode; an invalid value fails its date."""
    lake = working_copy(spark, data_dir, "silver")
    catalog = read_table(spark, data_dir, "source_catalog")
    silver.build_silver(lake, catalog, lake.bronze.partitions(), RUN_TIMESTAMP)
    return lake.silver.read().select(*QUOTE_COLUMNS)


def build_silver_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all valid bronze quotes and quarantine the rest."""
    lake = working_copy(spark, data_dir, "silver")
    catalog = read_table(spark, data_dir, "source_catalog")
    silver.build_silver_lenient(lake, catalog, lake.bronze.partitions(), RUN_TIMESTAMP)
    return lake.silver.read().select(*QUOTE_COLUMNS)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected updates with the first silver constraint each one violates."""
    lake = working_copy(spark, data_dir)
    silver.enforce_constraints(lake, read_table(spark, data_dir, "price_updates"))
    return lake.table(REJECTED_UPDATES).read().select("update_id", "reason")


def preview_silver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and price changes an upsert would make, without applying them."""
    updates_df = read_table(spark, data_dir, "price_updates")
    return updates.preview_changes(
        updates_df, read_table(spark, data_dir, "silver_prices")
    )


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price updates and return the silver table."""
    lake = working_copy(spark, data_dir, "silver")
    silver.upsert_silver(lake, read_table(spark, data_dir, "price_updates"))
    return lake.silver.read().select(*QUOTE_COLUMNS)


def build_gold_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the latest day in silver and return the gold table."""
    lake = working_copy(spark, data_dir, "gold")
    latest_day = (
        lake.silver.read().select(F.max("source_timestamp").cast("date")).first()[0]
    )
    if latest_day:
        gold.build_gold_day(lake, latest_day)
    return lake.gold.read()


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold for all days in silver in strict mode; a percentage overflow fails its day."""
    lake = working_copy(spark, data_dir, "gold")
    gold.build_gold(lake, lake.silver.partitions())
    return lake.gold.read()


def backfill_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold for all days in silver, setting percentages that overflow to null."""
    lake = working_copy(spark, data_dir, "gold")
    gold.backfill_gold(lake, lake.silver.partitions())
    return lake.gold.read()


def repair_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair daily changes in gold and return the affected rows with old and new values."""
    return gold.repair_daily_change(working_copy(spark, data_dir, "gold"))


def run_daily_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict daily pipeline for every logged date and return the gold table."""
    lake = working_copy(spark, data_dir, *layers.LAYERS)
    catalog = read_table(spark, data_dir, "source_catalog")
    attempts = read_table(spark, data_dir, "api_responses")
    layers.run_daily_layers(
        lake,
        catalog,
        attempts,
        collect_distinct_days(attempts, "logical_date"),
        RUN_TIMESTAMP,
    )
    return lake.gold.read()


def backfill_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all three layers for every logged date in one lenient run and return gold."""
    lake = working_copy(spark, data_dir, *layers.LAYERS)
    catalog = read_table(spark, data_dir, "source_catalog")
    attempts = read_table(spark, data_dir, "api_responses")
    layers.backfill_layers(
        lake,
        catalog,
        attempts,
        collect_distinct_days(attempts, "logical_date"),
        RUN_TIMESTAMP,
    )
    return lake.gold.read()


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the payloads not yet loaded into silver and return the gold table."""
    lake = working_copy(spark, data_dir, "silver", "gold")
    layers.resume_after_stop(
        lake, read_table(spark, data_dir, "source_catalog"), RUN_TIMESTAMP
    )
    return lake.gold.read()


def apply_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price updates into silver and return gold with the affected rows rebuilt."""
    lake = working_copy(spark, data_dir, "silver", "gold")
    layers.apply_price_corrections(lake, read_table(spark, data_dir, "price_updates"))
    return lake.gold.read()


def retract_bad_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the silver quotes marked as bad in review and return the updated gold table."""
    lake = working_copy(spark, data_dir, "silver", "gold")
    retraction.retract_bad_quotes(lake, read_table(spark, data_dir, "quote_reviews"))
    return lake.gold.read()


def report_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's output per layer for the latest date in both bronze and silver."""
    lake = working_copy(spark, data_dir)
    dates = sorted(set(lake.bronze.partitions()).intersection(lake.silver.partitions()))
    return run_report.report_run_date(lake, dates[-1:])
