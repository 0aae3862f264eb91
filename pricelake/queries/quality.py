"""Data quality queries for the layers and their upstream sources."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import anomalies, api_service, audits, deliveries
from pricelake.sources.dataset import read_table


def audit_gold_against_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold rows that are missing, stale or orphaned relative to silver."""
    quotes = read_table(spark, data_dir, "silver_prices")
    return audits.audit_gold_against_silver(
        quotes, read_table(spark, data_dir, "gold_metrics")
    )


def reconcile_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each payload's quotes that match, differ in price or are missing in silver."""
    return audits.reconcile_bronze_silver(
        read_table(spark, data_dir, "bronze_payloads"),
        read_table(spark, data_dir, "source_catalog"),
        read_table(spark, data_dir, "silver_prices"),
    )


def profile_silver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quote volume, coverage and anomalous prices per day and currency."""
    return audits.profile_silver_days(read_table(spark, data_dir, "silver_prices"))


def quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and delivered series per source and day."""
    catalog = read_table(spark, data_dir, "source_catalog")
    return deliveries.quote_coverage(
        catalog, read_table(spark, data_dir, "silver_prices")
    )


def missing_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive dates on which a configured source has no payload."""
    catalog = read_table(spark, data_dir, "source_catalog")
    return deliveries.missing_extractions(
        catalog, read_table(spark, data_dir, "bronze_payloads")
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source as fresh, stale, silent or no longer configured."""
    catalog = read_table(spark, data_dir, "source_catalog")
    return deliveries.source_freshness(
        catalog, read_table(spark, data_dir, "silver_prices")
    )


def extraction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure extraction and arrival lag relative to the logical date."""
    return deliveries.extraction_lag(read_table(spark, data_dir, "landed_payloads"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in coin entries and when each was first and last seen."""
    landed_payloads = read_table(spark, data_dir, "landed_payloads")
    return deliveries.payload_schema_drift(
        landed_payloads, read_table(spark, data_dir, "source_catalog")
    )


def unchanged_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads that duplicate the previous payload from the same source."""
    return deliveries.unchanged_payloads(read_table(spark, data_dir, "bronze_payloads"))


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, recoveries and latency for each source's HTTP API."""
    return api_service.api_health(read_table(spark, data_dir, "api_responses"))


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether requests to each source stayed within its per-minute rate limit."""
    attempts = read_table(spark, data_dir, "api_responses")
    return api_service.rate_limit_audit(
        attempts, read_table(spark, data_dir, "source_catalog")
    )


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a source repeatedly reported the same price."""
    return anomalies.frozen_quotes(read_table(spark, data_dir, "silver_prices"))


def outlier_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that are outliers relative to the daily median."""
    return anomalies.outlier_quotes(read_table(spark, data_dir, "silver_prices"))


def sample_quotes_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of three quotes per source and day."""
    return anomalies.sample_quotes_for_review(
        read_table(spark, data_dir, "silver_prices")
    )
