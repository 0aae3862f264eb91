"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.queries import sql
from pricelake.schemas import ddl
from pricelake.sources.dataset import TABLES
from pricelake.sources.tables import Table

NOW = datetime(2024, 4, 1)


def day(number: int) -> date:
    """Return the given day of March 2024. Out-of-range days roll over into adjacent months."""
    return date(2024, 3, 1) + timedelta(number - 1)


def at(day_number: int, hours: float = 12) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=day_number - 1, hours=hours)


def source(
    name, provider="matrix", coins=("oak",), currencies=("usd",), **overrides
) -> dict:
    return {
        "source_name": name,
        "provider": provider,
        "base_url": f"https://{name}.example",
        "endpoints": {"simple_price": "/spot", "assets": "/coin"},
        "rate_limit": {"requests_per_minute": 60, "sleep_seconds_min": 0.5},
        "coins_to_track": coins and [{"id": coin, "symbol": None} for coin in coins],
        "vs_currencies": currencies,
        **overrides,
    }


def attempt(
    name, body, day_number=1, ordinal=0, number=1, status=200, **overrides
) -> dict:
    return {
        "logical_date": day(day_number),
        "source_name": name,
        "ordinal": ordinal,
        "attempt": number,
        "received_at": at(day_number) + timedelta(seconds=20 * ordinal + number),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def payload(name, content, day_number=1, **overrides) -> dict:
    return {
        "logical_date": day(day_number),
        "source_name": name,
        "raw_json_payload": (
            json.dumps(content) if isinstance(content, dict) else content
        ),
        "extracted_at": at(day_number),
        **overrides,
    }


def delivery(number, name, content, day_number=1, **overrides) -> dict:
    defaults = {"delivery_id": number, "landed_at": at(day_number, 13)}
    return payload(name, content, day_number, **(defaults | overrides))


def quote(
    price, timestamp, coin="oak", currency="USD", name="north", **overrides
) -> dict:
    return {
        "coin_id": coin,
        "vs_currency": currency,
        "price": Decimal(str(price)),
        "source_name": name,
        "source_timestamp": timestamp,
        **overrides,
    }


def update(number, price, timestamp, **overrides) -> dict:
    row = quote(0, timestamp, **overrides)
    return {**row, "update_id": number, "price": price, "processed_timestamp": NOW}


def verdict(number, is_bad, timestamp, **overrides) -> dict:
    row = quote(0, timestamp, **overrides)
    return {**row, "review_id": number, "is_bad": is_bad, "reviewed_at": NOW}


def metric(day_number, average, coin="oak", currency="USD", **overrides) -> dict:
    price = None if average is None else round(Decimal(str(average)), 10)
    return {
        "metric_date": day(day_number),
        "coin_id": coin,
        "vs_currency": currency,
        **dict.fromkeys(("avg_price", "min_price", "max_price"), price),
        **dict.fromkeys(("volatility_pct", "daily_change_pct"), Decimal(0)),
        **overrides,
    }


def price_path(coin: str, log_returns) -> list[dict]:
    """Build gold rows whose price starts at 100 on day 0 and follows the given log returns."""
    cumulative_returns = accumulate(log_returns, initial=0)
    return [
        metric(number, 100 * math.exp(r), coin)
        for number, r in enumerate(cumulative_returns)
    ]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(ddl(TABLES[table_name])))
    )


def create_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(table_name, rows), ddl(TABLES[table_name]))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet files. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_dataset(data_dir) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*(columns or ["*"])))
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_duckdb_query(name: str, data_dir) -> list[dict]:
    """Run the named query's SQL statement in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(sql.statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, allowing a small tolerance for doubles only."""
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    actual_sorted, expected_sorted = (
        sorted(
            (tuple(row[name] for name in sorted(row)) for row in rows), key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        if actual_row != expected_row and not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual_sorted) == len(expected_sorted)


def explain_plan(df: DataFrame) -> str:
    # Unlike ``explain``, this does not print, so several threads can call it at once.
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the plan of every DataFrame written, checkpointed or collected in this context."""
    plans = []

    def patch_action(cls, name, get_df):
        action = getattr(cls, name)

        def record_and_run(self, *args, **kwargs):
            plans.append(explain_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return mock.patch.object(cls, name, record_and_run)

    with (
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_action(ClassicDataFrame, "checkpoint", lambda df: df),
        patch_action(ClassicDataFrame, "collect", lambda df: df),
    ):
        yield plans


@contextmanager
def setting(spark, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def data_files(location: str) -> set[Path]:
    return {path.relative_to(location) for path in Path(location).rglob("*.parquet")}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop_before_writing(table_name: str):
    """Return a context manager that raises ``Stopped`` just before a write to the named table."""
    original_write = Table._write

    def stop_or_write(table, *args):
        if table.spec.name == table_name:
            raise Stopped(table_name)
        original_write(table, *args)

    return mock.patch.object(Table, "_write", stop_or_write)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(
            one, other, rel_tol=1e-9, abs_tol=1e-14 if 0 in (one, other) else 0
        )
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that uses doubles only as tie-breakers, since their rounding can vary."""
    exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    return exact_key, [v for v in row if isinstance(v, float)]
