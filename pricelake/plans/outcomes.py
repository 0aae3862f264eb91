"""Per-day job outcomes and helpers for reporting them."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pricelake.runtime import logger


class Status(StrEnum):
    """A layer's final status for one day. Only ``DONE`` means data was written to the layer."""

    DONE = "done"
    EMPTY = "empty"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class Outcome:
    """A layer's result for one day, with accepted and rejected row counts.

    ``quote_days`` lists the silver date partitions that received the logical date's quotes.
    """

    layer: str
    day: date
    status: Status
    accepted: int = 0
    rejected: int = 0
    quote_days: tuple[date, ...] = ()

    def __str__(self) -> str:
        return (
            f"{self.day} {self.layer} {self.status}:"
            f" {self.accepted} accepted, {self.rejected} rejected"
        )


def report(outcomes: Iterable[Outcome]) -> list[Outcome]:
    """Log and return outcomes, using warning level for rejected rows or skipped days."""
    outcomes = list(outcomes)
    for outcome in outcomes:
        should_warn = outcome.rejected or outcome.status is Status.SKIPPED
        logger.log(logging.WARNING if should_warn else logging.INFO, "%s", outcome)
    return outcomes


def report_counts(
    layer: str,
    days: Iterable[date],
    accepted_counts: Mapping[date, int],
    rejected_counts: Mapping[date, int] | None = None,
) -> list[Outcome]:
    """Report each day as ``DONE`` if it has accepted rows, else ``EMPTY``; never as ``FAILED``."""
    return report(
        Outcome(
            layer,
            day,
            Status.DONE if accepted_counts.get(day) else Status.EMPTY,
            accepted_counts.get(day, 0),
            (rejected_counts or {}).get(day, 0),
        )
        for day in sorted(days)
    )


def days_with(outcomes: Iterable[Outcome], status: Status) -> list[date]:
    """Return the days whose outcome has the given status."""
    return [outcome.day for outcome in outcomes if outcome.status is status]
