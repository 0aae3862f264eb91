"""Jobs that build and repair the daily metrics in gold."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.days import Days, normalize_days, collect_distinct_days, shift_days
from pricelake.operators.daily_metrics import (
    affected_series_days,
    change_from,
    daily_metrics,
    daily_price_stats,
    find_inconsistent_changes,
)
from pricelake.plans.outcomes import Outcome, Status, days_with, report, report_counts
from pricelake.runtime import broadcast_if_small, materialize
from pricelake.schemas import METRIC_COLUMNS, QUOTE_KEY, SERIES_DAY_KEY
from pricelake.sources.lake import Lake


def build_gold_day(lake: Lake, day: date) -> Outcome:
    """Build one day's metrics using the stored previous day. Percentage overflow fails the run."""
    return build_gold(lake, [day])[0]


def build_gold(lake: Lake, days: Days) -> list[Outcome]:
    """Build metrics for ``days`` as if run sequentially. Percentage overflow fails that day.

    A failed day keeps its existing rows, which affects the next day's percentage change. Both
    cases are computed in a single pass, and a per-day summary determines which one applies.
    """
    days = normalize_days(days)
    metrics = _compute_metrics(lake, daily_price_stats(lake.silver.read(days)), days)
    fallback_change = change_from(F.col("stored_previous")).alias(
        "change_after_failure"
    )
    candidates = materialize(metrics.select(*METRIC_COLUMNS, fallback_change))
    outcomes = _evaluate_day_outcomes(candidates, days)

    metric_date = F.col("metric_date")
    prev_day_failed = metric_date.isin(
        sorted(shift_days(days_with(outcomes, Status.FAILED), 1))
    )
    change_pct = F.when(prev_day_failed, F.col("change_after_failure"))
    lake.gold.upsert(
        candidates.filter(
            metric_date.isin(days_with(outcomes, Status.DONE))
        ).withColumn(
            "daily_change_pct", change_pct.otherwise(F.col("daily_change_pct"))
        )
    )
    return report(outcomes)


def backfill_gold(lake: Lake, days: Days) -> list[Outcome]:
    """Rebuild every series with quotes on ``days``. Percentages that overflow become null."""
    days = normalize_days(days)
    return _write_gold_lenient(lake, daily_price_stats(lake.silver.read(days)), days)


def refresh_series(
    lake: Lake, quotes: DataFrame, in_silver: bool = True
) -> list[Outcome]:
    """Rebuild only the gold rows affected by ``quotes``, with ``backfill_gold`` semantics.

    Pass ``in_silver=False`` for quotes with new keys that have not been written to silver yet.
    """
    affected = materialize(affected_series_days(quotes))
    days = collect_distinct_days(affected, "metric_date")
    all_quotes = lake.silver.read(days).select(*QUOTE_KEY, "price")
    if not in_silver:
        all_quotes = all_quotes.unionByName(quotes.select(all_quotes.columns))
    stats = daily_price_stats(all_quotes).join(
        broadcast_if_small(affected), list(SERIES_DAY_KEY), "semi"
    )
    return _write_gold_lenient(lake, stats, days)


def refresh_after_removal(lake: Lake, removed_quotes: DataFrame) -> list[Outcome]:
    """Like ``refresh_series``, but for quotes deleted from silver.

    If a series has no quotes left on a day, that day's row is deleted and the next day has no
    baseline for its change. Partitions with no changed rows are not rewritten.
    """
    join_keys = list(SERIES_DAY_KEY)
    affected = materialize(affected_series_days(removed_quotes))
    days = collect_distinct_days(affected, "metric_date")
    affected = broadcast_if_small(affected)
    removal_keys = affected.filter("own_day")

    lake.gold.create()
    stats = daily_price_stats(lake.silver.read(days)).join(
        affected, join_keys, "left_semi"
    )
    prev_metrics = lake.gold.read(shift_days(days, -1)).join(
        removal_keys, join_keys, "left_anti"
    )
    rebuilt = materialize(daily_metrics(stats, prev_metrics).select(*METRIC_COLUMNS))

    existing = lake.gold.read(days).join(affected, join_keys, "left_semi")
    deletes = existing.join(removal_keys, join_keys, "left_semi").join(
        rebuilt, join_keys, "left_anti"
    )
    upserts = rebuilt.subtract(existing).withColumn("emptied", F.lit(False))
    changes = materialize(
        upserts.unionByName(deletes.withColumn("emptied", F.lit(True)))
    )
    return report_counts(
        "gold", days, lake.gold.upsert(changes, withdrawn=F.col("emptied"))
    )


def repair_daily_change(lake: Lake) -> DataFrame:
    """Fix daily changes inconsistent with the stored previous day; return old and new values."""
    lake.gold.create()
    repairs = materialize(find_inconsistent_changes(lake.gold.read()))
    lake.gold.upsert(repairs.withColumnRenamed("new_change_pct", "daily_change_pct"))
    return repairs.select(*SERIES_DAY_KEY, "old_change_pct", "new_change_pct")


def _compute_metrics(lake: Lake, stats: DataFrame, days: list[date]) -> DataFrame:
    lake.gold.create()
    prev_days = shift_days(days, -1)
    return daily_metrics(
        stats, lake.gold.read(prev_days), not prev_days.isdisjoint(days)
    )


def _write_gold_lenient(
    lake: Lake, stats: DataFrame, days: list[date]
) -> list[Outcome]:
    counts = lake.gold.upsert(
        materialize(_compute_metrics(lake, stats, days).select(*METRIC_COLUMNS))
    )
    return report_counts("gold", days, counts)


def _evaluate_day_outcomes(candidates: DataFrame, days: list[date]) -> list[Outcome]:
    def count_overflows(column: str) -> Column:
        return F.expr(
            f"count_if({column} is null or (volatility_pct is null and min_price != 0))"
        )

    daily_counts = candidates.groupBy("metric_date").agg(
        F.count("*"),
        count_overflows("daily_change_pct"),
        count_overflows("change_after_failure"),
    )
    outcomes = {day: Outcome("gold", day, Status.EMPTY) for day in days}
    failed_days = set()
    for day, series_count, rejected, rejected_after_failure in sorted(
        daily_counts.collect()
    ):
        if day - timedelta(1) in failed_days:
            rejected = rejected_after_failure
        if rejected:
            failed_days.add(day)
            outcomes[day] = Outcome("gold", day, Status.FAILED, rejected=rejected)
        else:
            outcomes[day] = Outcome("gold", day, Status.DONE, accepted=series_count)
    return list(outcomes.values())
