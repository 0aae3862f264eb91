"""Jobs that orchestrate loads across multiple layers."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.days import Days, normalize_days, day_of, collect_distinct_days
from pricelake.functions.times import timestamp_literal
from pricelake.operators.payloads import read_prices, to_silver_quotes
from pricelake.operators.ranking import keep_latest_version
from pricelake.operators.responses import DEFAULT_POLICY, RetryPolicy
from pricelake.operators.updates import accepted_updates
from pricelake.plans import bronze, gold, silver
from pricelake.plans.outcomes import Outcome, Status, days_with, report, report_counts
from pricelake.runtime import materialize, run_concurrently
from pricelake.schemas import PAYLOAD_COLUMNS, QUOTE_KEY, RETRACTED_QUOTES
from pricelake.sources.lake import Lake

LAYERS = ("bronze", "silver", "gold")


def run_daily_layers(
    lake: Lake,
    catalog: DataFrame,
    attempts: DataFrame | None,
    days: Days,
    now: datetime,
    policy: RetryPolicy = DEFAULT_POLICY,
    start_at: str = "bronze",
) -> list[Outcome]:
    """Run the strict daily pipeline in date order. Each date stops at its first failed layer.

    Gold for a date covers the quotes extracted on that date and loaded into silver so far. To retry
    a failed run, set ``start_at`` to the first layer to write; only bronze needs ``attempts``.
    """
    if start_at not in LAYERS:
        raise ValueError(f"start_at must be one of {LAYERS}, not {start_at!r}")
    days = normalize_days(days)
    lake.create_layers()
    outcomes = []
    if start_at == "bronze":
        outcomes += bronze.ingest_bronze(lake, catalog, attempts, days, policy)
    for batch_days in _split_date_batches(lake, days):
        if start_at == "gold":
            silver_outcomes = silver.check_payloads(lake, catalog, batch_days)
        else:
            silver_outcomes = silver.build_silver(lake, catalog, batch_days, now)
            outcomes += silver_outcomes
        failed_days = days_with(silver_outcomes, Status.FAILED)
        outcomes += report(Outcome("gold", day, Status.SKIPPED) for day in failed_days)
        outcomes += gold.build_gold(lake, set(batch_days).difference(failed_days))
    return sorted(
        outcomes, key=lambda outcome: (outcome.day, LAYERS.index(outcome.layer))
    )


def backfill_layers(
    lake: Lake,
    catalog: DataFrame,
    attempts: DataFrame,
    days: Days,
    now: datetime,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> list[Outcome]:
    """Backfill ``days`` one layer at a time, quarantining invalid values.

    Gold is rebuilt for the days that received quotes, which may differ from the logical dates. An
    error in one layer aborts the run before the next layer, and the job is safe to rerun.
    """
    days = normalize_days(days)
    lake.create_layers()
    bronze_outcomes = bronze.ingest_bronze(lake, catalog, attempts, days, policy)
    silver_outcomes = silver.build_silver_lenient(lake, catalog, days, now)
    affected_days = {day for outcome in silver_outcomes for day in outcome.quote_days}
    return bronze_outcomes + silver_outcomes + gold.backfill_gold(lake, affected_days)


def resume_after_stop(lake: Lake, catalog: DataFrame, now: datetime) -> list[Outcome]:
    """Load pending payloads into silver and refresh the affected gold rows.

    A payload stays pending until it is loaded into silver, so silver is written last, after the
    quarantine and gold. If the job is interrupted, the next run still finds all unfinished work.
    """
    lake.silver.create()
    prices = materialize(read_prices(pending_payloads(lake), catalog))
    quotes = to_silver_quotes(prices, timestamp_literal(now))
    deduplicated = materialize(
        keep_latest_version(quotes, QUOTE_KEY, ["logical_date", "position"])
    )
    gold_outcomes, _ = run_concurrently(
        lake.spark,
        lambda: gold.refresh_series(lake, deduplicated, in_silver=False),
        lambda: silver.quarantine_rejected_prices(lake, prices),
    )
    loaded_counts = lake.silver.upsert(deduplicated)
    return report_counts("silver", loaded_counts, loaded_counts) + gold_outcomes


def pending_payloads(lake: Lake) -> DataFrame:
    """Return bronze rows with no silver or retracted quote for their source and extraction time."""
    payloads = lake.bronze.read().select(*PAYLOAD_COLUMNS)
    days = collect_distinct_days(payloads, "extracted_at")
    retracted = lake.table(RETRACTED_QUOTES)
    retracted.create()
    processed_keys = (
        lake.silver.read(days)
        .unionByName(retracted.read(days), allowMissingColumns=True)
        .select("source_name", F.col("source_timestamp").alias("extracted_at"))
        .distinct()
    )
    return payloads.join(processed_keys, ["source_name", "extracted_at"], "left_anti")


def apply_price_corrections(
    lake: Lake, updates: DataFrame, strict: bool = False
) -> list[Outcome]:
    """Upsert late-arriving and corrected quotes into silver and rebuild the affected gold rows.

    Affected rows are derived from ``updates`` alone, even if no price changes, so a rerun after a
    failure between the two writes still refreshes all of them.
    """
    silver_outcomes = silver.upsert_silver(lake, updates, strict)
    return silver_outcomes + gold.refresh_series(lake, accepted_updates(updates))


def _split_date_batches(lake: Lake, days: list[date]) -> list[list[date]]:
    """Group consecutive dates into batches that can be loaded into silver and gold together.

    There is normally a single batch. Only a payload extracted before its logical date can start a
    new one, because the gold run for that earlier day must not see its quotes.
    """
    dates = lake.bronze.read(days).select(
        "logical_date", day_of("extracted_at").alias("day")
    )
    early_pairs = {
        tuple(row) for row in dates.filter("day < logical_date").distinct().collect()
    }
    batches = []
    for day in days:
        if not batches or any(
            (day, earlier_day) in early_pairs for earlier_day in batches[-1]
        ):
            batches.append([])
        batches[-1].append(day)
    return batches
