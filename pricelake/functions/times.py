"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting a timezone-aware input to UTC first."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``.

    Avoids ``timestampdiff``, which uses the session time zone and is affected by DST transitions.
    """
    return F.call_function("div", end - start, F.expr("interval 1 microsecond"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")
