"""Streaming jobs that load the bronze, silver and gold layers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.days import collect_distinct_days, shift_days
from pricelake.operators.payloads import read_prices, to_silver_quotes
from pricelake.operators.requests import plan_requests
from pricelake.operators.responses import (
    DEFAULT_POLICY,
    RetryPolicy,
    assemble_payloads,
    resolve_requests,
)
from pricelake.plans.bronze import upsert_bronze
from pricelake.plans.gold import backfill_gold
from pricelake.plans.silver import quarantine_rejected_prices
from pricelake.runtime import key_lookup, materialize, run_concurrently
from pricelake.schemas import ATTEMPT_LOG, PAYLOAD_KEY
from pricelake.sources.lake import Lake
from pricelake.streaming.runner import run_stream


def stream_ingest_bronze(
    lake: Lake,
    catalog_df: DataFrame,
    attempts_df: DataFrame,
    policy: RetryPolicy = DEFAULT_POLICY,
    trigger_interval: str | None = None,
) -> None:
    """Upsert a source's daily payload into bronze once all its requests have a response.

    Attempts are buffered in the attempt log until then. An earlier attempt that arrives late
    supersedes the later one, which updates the payload or, if its body is invalid, deletes it.
    """
    attempt_log = lake.table(ATTEMPT_LOG)
    join_keys = list(PAYLOAD_KEY)
    lake.bronze.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_days = attempt_log.upsert(batch_df, last_by=["attempt"])
        batch_keys_df = key_lookup(batch_df, join_keys)
        log_df = attempt_log.read(affected_days).join(
            batch_keys_df, join_keys, "left_semi"
        )
        requests_df = plan_requests(catalog_df).join(batch_keys_df, "source_name")
        payloads_df = materialize(
            assemble_payloads(requests_df, resolve_requests(log_df, policy))
        )

        responses_df = log_df.withColumnRenamed("received_at", "extracted_at")
        ingested_df = lake.bronze.read(affected_days).join(
            responses_df, [*join_keys, "extracted_at"], "left_semi"
        )
        has_failed = F.isnotnull("reason")
        deletes_df = payloads_df.filter(has_failed).join(
            ingested_df, join_keys, "left_semi"
        )
        lake.bronze.upsert(
            payloads_df.filter(~has_failed).unionByName(deletes_df),
            withdrawn=has_failed,
        )

    run_stream(lake, "ingest_bronze", attempts_df, process_batch, trigger_interval)


def stream_silver_load(
    lake: Lake,
    catalog_df: DataFrame,
    deliveries_df: DataFrame,
    trigger_interval: str | None = None,
) -> None:
    """Load quotes from each delivery into silver, with a separate snapshot per extraction."""
    lake.silver.create()
    run_stream(
        lake,
        "silver_load",
        deliveries_df,
        lambda batch_df, _: _merge_into_silver(lake, catalog_df, batch_df),
        trigger_interval,
    )


def incremental_refresh(
    lake: Lake,
    catalog_df: DataFrame,
    deliveries_df: DataFrame,
    trigger_interval: str | None = None,
) -> None:
    """Refresh all three layers, rebuilding gold for each day with new quotes and the day after."""
    lake.create_layers()

    def refresh_prices(batch_df: DataFrame) -> None:
        quote_days = _merge_into_silver(lake, catalog_df, batch_df)
        affected_days = quote_days | shift_days(quote_days, 1)
        # A day rebuilt by an earlier batch must be rebuilt again when its previous day is rebuilt.
        # Otherwise the result would depend on micro-batch boundaries.
        dependent_quotes_df = lake.silver.read(
            shift_days(affected_days, 1) - affected_days
        ).filter("delivery_id is not null")
        backfill_gold(
            lake,
            affected_days.union(
                collect_distinct_days(dependent_quotes_df, "source_timestamp")
            ),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: upsert_bronze(lake, batch_df),
            lambda: refresh_prices(batch_df),
        )

    run_stream(
        lake, "incremental_refresh", deliveries_df, process_batch, trigger_interval
    )


def _merge_into_silver(
    lake: Lake, catalog_df: DataFrame, deliveries_df: DataFrame
) -> set[date]:
    """Merge into silver, keeping the highest ``delivery_id`` per key; return the affected days."""
    prices_df = materialize(read_prices(deliveries_df, catalog_df))
    quotes_df = to_silver_quotes(prices_df, F.col("landed_at"))
    counts_by_day, _ = run_concurrently(
        lake.spark,
        lambda: lake.silver.merge(quotes_df, ["delivery_id", "position"]),
        lambda: quarantine_rejected_prices(
            lake, materialize(prices_df.filter("reason is not null"))
        ),
    )
    return set(counts_by_day)
