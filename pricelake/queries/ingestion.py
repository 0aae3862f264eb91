"""Ingestion queries from the source catalog and HTTP attempt log to bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.days import collect_distinct_days, utc_now
from pricelake.operators import payloads, requests, responses
from pricelake.plans import bronze
from pricelake.runtime import new_scratch_path
from pricelake.schemas import PAYLOAD_COLUMNS, PAYLOAD_KEY, REQUEST_KEY
from pricelake.sources import config
from pricelake.sources.dataset import read_table, working_copy
from pricelake.sources.http import HttpClient


def load_source_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the catalog through JSON files and flag invalid sources."""
    config_dir = new_scratch_path(spark, "sources")
    config.write_source_files(read_table(spark, data_dir, "source_catalog"), config_dir)
    return requests.describe_sources(config.read_source_files(spark, config_dir))


def plan_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one batch request per matrix source, including its two query parameters."""
    requests_df = requests.plan_batch_requests(
        read_table(spark, data_dir, "source_catalog")
    )
    return requests_df.select(
        "source_name", "url", "params.ids", "params.vs_currencies"
    )


def plan_asset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one request per tracked coin for each record source."""
    requests_df = requests.plan_asset_requests(
        read_table(spark, data_dir, "source_catalog")
    )
    return requests_df.select("source_name", "ordinal", "asset_id", "url")


def fetch_live_prices(
    spark: SparkSession, data_dir: str, client: HttpClient | None = None
) -> DataFrame:
    """Fetch prices from the catalog's sources over HTTP with real delays, logging every attempt."""
    catalog = read_table(spark, data_dir, "source_catalog")
    lake = working_copy(spark, data_dir)
    return bronze.fetch_live_prices(lake, catalog, utc_now().date(), client=client)


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retry policy against recorded responses, returning failures as rows."""
    resolved = responses.resolve_requests(read_table(spark, data_dir, "api_responses"))
    catalog = read_table(spark, data_dir, "source_catalog")
    return responses.with_wait_seconds(resolved, catalog).drop("received_at")


def isolate_failed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sources that produce no payload on a logged date, with the failure reason."""
    failed_batches = _read_source_batches(spark, data_dir).filter("reason is not null")
    return failed_batches.select(*PAYLOAD_KEY, "reason", "failed_ordinal")


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entry from each record-source response, or null if the body is not an object."""
    catalog = read_table(spark, data_dir, "source_catalog")
    record_sources = catalog.filter(F.col("provider") == requests.RECORD)
    return (
        responses.resolve_requests(read_table(spark, data_dir, "api_responses"))
        .filter("succeeded")
        .join(record_sources, "source_name", "left_semi")
        .select(*REQUEST_KEY, responses.unwrap_envelope(F.col("body")).alias("entry"))
    )


def assemble_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble payloads from the logged responses without writing them to bronze."""
    return (
        _read_source_batches(spark, data_dir)
        .filter("reason is null")
        .select(*PAYLOAD_COLUMNS)
    )


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every logged date and return the bronze table."""
    lake = working_copy(spark, data_dir, "bronze")
    catalog = read_table(spark, data_dir, "source_catalog")
    attempts = read_table(spark, data_dir, "api_responses")
    bronze.ingest_bronze(
        lake, catalog, attempts, collect_distinct_days(attempts, "logical_date")
    )
    return payloads.with_entry_count(lake.bronze.read().select(*PAYLOAD_COLUMNS))


def upsert_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed deliveries and return bronze, including each row's delivery ID."""
    lake = working_copy(spark, data_dir, "bronze")
    bronze.upsert_bronze(lake, read_table(spark, data_dir, "landed_payloads"))
    return lake.bronze.read()


def normalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's JSON type and normalized payload, decoding double-encoded JSON."""
    deliveries = read_table(spark, data_dir, "landed_payloads")
    return payloads.normalize_payloads(
        deliveries.select("delivery_id", "raw_json_payload").distinct()
    ).drop("raw_json_payload")


def _read_source_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "source_catalog")
    attempts = read_table(spark, data_dir, "api_responses")
    return responses.source_batches(
        catalog, attempts, collect_distinct_days(attempts, "logical_date")
    )
