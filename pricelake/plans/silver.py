"""Jobs that load typed quotes into silver."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.days import Days, normalize_days
from pricelake.functions.times import timestamp_literal
from pricelake.operators.payloads import (
    read_prices,
    to_silver_quotes,
    count_prices_by_date,
)
from pricelake.operators.updates import accepted_updates, rejected_updates
from pricelake.plans.outcomes import Outcome, Status, days_with, report, report_counts
from pricelake.runtime import logger, materialize, run_concurrently
from pricelake.schemas import PAYLOAD_COLUMNS, QUARANTINE, REJECTED_UPDATES
from pricelake.sources.lake import Lake
from pricelake.sources.tables import ConstraintError


def build_silver(
    lake: Lake, catalog: DataFrame, days: Days, now: datetime
) -> list[Outcome]:
    """Load payloads for the logical dates ``days``; any invalid value fails its entire date.

    All dates are fully validated before anything is written. A failed or empty date writes
    nothing and does not block the others. ``now`` is stored as the quotes' processing time.
    """
    days = normalize_days(days)
    prices = materialize(_bronze_prices(lake, catalog, days))
    outcomes = _evaluate_date_outcomes(prices, days, strict=True)
    passed_validation = F.col("logical_date").isin(days_with(outcomes, Status.DONE))
    store_quotes(lake, prices.filter(passed_validation), now)
    return report(outcomes)


def check_payloads(lake: Lake, catalog: DataFrame, days: Days) -> list[Outcome]:
    """Dry-run ``build_silver``, returning its outcomes without writing."""
    days = normalize_days(days)
    return _evaluate_date_outcomes(
        _bronze_prices(lake, catalog, days), days, strict=True
    )


def build_silver_lenient(
    lake: Lake, catalog: DataFrame, days: Days, now: datetime
) -> list[Outcome]:
    """Load valid quotes for the logical dates ``days`` and quarantine the rest."""
    days = normalize_days(days)
    prices = materialize(_bronze_prices(lake, catalog, days))
    outcomes, _, _ = run_concurrently(
        lake.spark,
        lambda: _evaluate_date_outcomes(prices, days, strict=False),
        lambda: store_quotes(lake, prices, now),
        lambda: quarantine_rejected_prices(lake, prices),
    )
    return report(outcomes)


def quarantine_bad_quotes(
    lake: Lake, catalog: DataFrame, days: Days | None = None
) -> None:
    """Quarantine invalid rows for the given logical dates (default: all) without loading silver."""
    prices = _bronze_prices(
        lake, catalog, None if days is None else normalize_days(days)
    )
    quarantine_rejected_prices(lake, materialize(prices.filter("reason is not null")))


def store_quotes(lake: Lake, prices: DataFrame, now: datetime) -> None:
    """Upsert valid flattened prices into silver, keeping the latest logical date per key."""
    quotes = to_silver_quotes(prices, timestamp_literal(now))
    lake.silver.upsert(quotes, last_by=["logical_date", "position"])


def quarantine_rejected_prices(lake: Lake, prices: DataFrame) -> None:
    """Upsert rejected flattened prices into the quarantine table without creating duplicates."""
    lake.table(QUARANTINE).upsert(
        prices.filter("reason is not null"), last_by=["position"]
    )


def enforce_constraints(lake: Lake, updates: DataFrame, strict: bool = False) -> int:
    """Write invalid updates and their reasons to the rejected updates table; return the count.

    In ``strict`` mode, any invalid update raises ``ConstraintError`` and nothing is written.
    """
    rejected = materialize(rejected_updates(updates).dropDuplicates(["update_id"]))
    if strict:
        reasons = rejected.groupBy("reason").count().collect()
        if reasons:
            raise ConstraintError(
                f"updates break silver's constraints: {dict(sorted(reasons))}"
            )
        return 0
    table = lake.table(REJECTED_UPDATES)
    rejected_count = sum(table.upsert(rejected).values())
    if rejected_count:
        logger.warning("set aside %d updates in %s", rejected_count, table.location)
    return rejected_count


def upsert_silver(
    lake: Lake, updates: DataFrame, strict: bool = False
) -> list[Outcome]:
    """Upsert new and corrected quotes, keeping each key's latest valid row by ``update_id``."""
    validate = partial(enforce_constraints, lake, updates, strict)
    merge = partial(
        lake.silver.upsert, accepted_updates(updates), last_by=["update_id"]
    )
    _, counts = (
        (validate(), merge())
        if strict
        else run_concurrently(lake.spark, validate, merge)
    )
    return report_counts("silver", counts, counts)


def _bronze_prices(
    lake: Lake, catalog: DataFrame, days: list[date] | None
) -> DataFrame:
    return read_prices(lake.bronze.read(days).select(*PAYLOAD_COLUMNS), catalog)


def _evaluate_date_outcomes(
    prices: DataFrame, days: list[date], strict: bool
) -> list[Outcome]:
    outcomes = {day: Outcome("silver", day, Status.EMPTY) for day in days}
    for day, accepted, rejected, quote_days in count_prices_by_date(prices).collect():
        if strict and rejected:
            outcomes[day] = Outcome("silver", day, Status.FAILED, rejected=rejected)
        else:
            status = Status.DONE if accepted else Status.EMPTY
            outcomes[day] = Outcome(
                "silver", day, status, accepted, rejected, tuple(quote_days)
            )
    return list(outcomes.values())
