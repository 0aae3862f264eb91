"""Date helpers. Jobs are run and tables are partitioned by calendar day."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Days = date | Iterable[date]


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the date range ends on {end}, before it starts on {start}")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def normalize_days(days: Days) -> list[date]:
    """Convert one or more dates to a sorted, deduplicated list."""
    day_list = list(days) if isinstance(days, Iterable) else [days]
    if any(type(day) is not date for day in day_list):
        raise ValueError(f"expected a date or several dates, got {days!r}")
    return sorted(set(day_list))


def shift_days(days: Iterable[date], offset: int) -> set[date]:
    """Shift each date by ``offset`` days."""
    return {day + timedelta(offset) for day in days}


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a date or timestamp column's distinct dates. The driver gets only one row per day."""
    rows = df.select(day_of(column)).dropna().distinct().collect()
    return sorted(row[0] for row in rows)


def day_of(column: str = "source_timestamp") -> Column:
    """Return the date of a timestamp. Midnight belongs to the new day."""
    return F.col(column).cast("date")


def get_time_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's min and max timestamps as literals, so that scans can skip files."""
    bounds = df.selectExpr(f"string(min({column}))", f"string(max({column}))").first()
    earliest, latest = (F.lit(text).cast("timestamp_ntz") for text in bounds)
    return earliest, latest


def explode_days(days: Iterable[date]) -> Column:
    """Return an expression that explodes each row into one row per given date."""
    date_literals = ", ".join(f"date'{day}'" for day in days)
    return F.explode(F.expr(f"cast(array({date_literals}) as array<date>)"))


def utc_now() -> datetime:
    """Return the current UTC time, timezone-naive like every timestamp in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)
