"""Retract quotes that failed review from silver and propagate the deletes to gold."""

from pyspark.sql import DataFrame

from pricelake.days import collect_distinct_days
from pricelake.operators.ranking import keep_latest_version
from pricelake.plans import gold
from pricelake.plans.outcomes import Outcome, report_counts
from pricelake.runtime import broadcast_if_small, materialize
from pricelake.schemas import QUOTE_KEY, RETRACTED_QUOTES
from pricelake.sources.lake import Lake


def retract_bad_quotes(lake: Lake, verdicts: DataFrame) -> list[Outcome]:
    """Move quotes marked as bad from silver to ``retracted_quotes`` and refresh gold.

    Each quote and its deciding verdict are recorded before the quote is deleted from silver. Those
    records determine which gold rows to rebuild or delete, so the job is idempotent: a rerun
    completes an interrupted run and rewrites no files after a successful one. Verdicts on unknown
    quotes are ignored, and marking a quote as valid later does not restore it. The outcomes count
    changed rows.
    """
    bad_verdicts = materialize(latest_bad_verdicts(verdicts))
    days = collect_distinct_days(bad_verdicts, "source_timestamp")
    bad_verdicts = broadcast_if_small(bad_verdicts)
    retraction_table = lake.table(RETRACTED_QUOTES)

    lake.silver.create()
    quotes_to_retract = materialize(
        lake.silver.read(days).join(bad_verdicts, list(QUOTE_KEY))
    )
    retraction_table.upsert(quotes_to_retract)
    counts = lake.silver.withdraw(quotes_to_retract)

    retracted = retraction_table.read(days).join(
        bad_verdicts, list(QUOTE_KEY), "left_semi"
    )
    return report_counts("silver", counts, counts) + gold.refresh_after_removal(
        lake, retracted
    )


def latest_bad_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each quote's latest non-null verdict by ``review_id``, if it marks the quote bad."""
    latest = keep_latest_version(
        verdicts.filter("is_bad is not null"), QUOTE_KEY, ["review_id"]
    )
    return latest.filter("is_bad").select(*QUOTE_KEY, "review_id", "reviewed_at")
