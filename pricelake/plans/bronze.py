"""Jobs that ingest raw payloads into bronze, one per logical date and source."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.days import Days, normalize_days
from pricelake.functions import json_values
from pricelake.operators.requests import plan_requests
from pricelake.operators.responses import DEFAULT_POLICY, RetryPolicy, source_batches
from pricelake.plans.outcomes import Outcome, report_counts
from pricelake.runtime import materialize, run_concurrently
from pricelake.schemas import ATTEMPT_LOG, INGEST_LOG, REJECTED_DELIVERIES
from pricelake.sources.http import HttpClient, fetch_attempts
from pricelake.sources.lake import Lake


def fetch_live_prices(
    lake: Lake,
    catalog: DataFrame,
    logical_date: date,
    policy: RetryPolicy = DEFAULT_POLICY,
    client: HttpClient | None = None,
) -> DataFrame:
    """Fetch current prices from every valid source and record them under ``logical_date``.

    Upserts every attempt into the attempt log and returns this run's attempts as input for
    ``ingest_bronze``.
    """
    requests = plan_requests(catalog).withColumn("logical_date", F.lit(logical_date))
    attempts = fetch_attempts(requests, policy, client)
    lake.table(ATTEMPT_LOG).upsert(attempts)
    return attempts


def ingest_bronze(
    lake: Lake,
    catalog: DataFrame,
    attempts: DataFrame,
    days: Days,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> list[Outcome]:
    """Plan the requests for ``days``, resolve them from ``attempts`` and upsert the payloads.

    A source that is misconfigured or has a failed request is skipped and keeps any existing
    payload. It never fails other sources or the job; the ingest log records the failure reason.
    """
    days = normalize_days(days)
    batches = materialize(source_batches(catalog, attempts, days, policy))
    loaded_counts, total_counts = run_concurrently(
        lake.spark,
        lambda: lake.bronze.upsert(batches.filter("reason is null")),
        lambda: lake.table(INGEST_LOG).upsert(batches),
    )
    failed_counts = {
        day: count - loaded_counts.get(day, 0) for day, count in total_counts.items()
    }
    return report_counts("bronze", days, loaded_counts, failed_counts)


def upsert_bronze(lake: Lake, deliveries: DataFrame) -> list[Outcome]:
    """Merge landed deliveries into bronze, keeping the latest extraction per date and source.

    Ties are broken by the highest ``delivery_id``. Deliveries with invalid JSON go to the rejected
    deliveries table and never overwrite bronze rows.
    """
    is_json = json_values.is_valid(F.col("raw_json_payload"))
    flagged = materialize(deliveries.withColumn("is_json", is_json))
    merged_counts, rejected_counts = run_concurrently(
        lake.spark,
        lambda: lake.bronze.merge(
            flagged.filter("is_json"), ["extracted_at", "delivery_id"]
        ),
        lambda: lake.table(REJECTED_DELIVERIES).merge(
            flagged.filter("not is_json"), ["landed_at"]
        ),
    )
    return report_counts(
        "bronze", merged_counts | rejected_counts, merged_counts, rejected_counts
    )
