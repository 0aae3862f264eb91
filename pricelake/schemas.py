"""Schemas, keys and partitioning for the inputs and lake tables.

Timestamps are stored in UTC as ``timestamp_ntz``, so results don't depend on the session time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass

# Storage types for prices and percentages, and silver's limits on price and currency code length.
PRICE = "decimal(20,10)"
PERCENT = "decimal(10,4)"
PRICE_LIMIT = 1e10
MAX_CURRENCY_LENGTH = 10

USD = "USD"

SERIES_KEY = ("coin_id", "vs_currency")
SERIES_DAY_KEY = ("metric_date", *SERIES_KEY)
CURRENCY_DAY_KEY = ("metric_date", "vs_currency")
FEED_KEY = (*SERIES_KEY, "source_name")
QUOTE_KEY = (*FEED_KEY, "source_timestamp")
PAYLOAD_KEY = ("logical_date", "source_name")
REQUEST_KEY = (*PAYLOAD_KEY, "ordinal")
ATTEMPT_KEY = (*REQUEST_KEY, "attempt")

SOURCE_COLUMNS = {
    "source_name": "string",
    "provider": "string",
    "base_url": "string",
    "endpoints": "struct<simple_price:string,assets:string>",
    "rate_limit": "struct<requests_per_minute:int,sleep_seconds_min:double>",
    "coins_to_track": "array<struct<id:string,symbol:string>>",
    "vs_currencies": "array<string>",
}

ATTEMPT_COLUMNS = {
    "logical_date": "date",
    "source_name": "string",
    "ordinal": "int",
    "attempt": "int",
    "asset_id": "string",
    "received_at": "timestamp_ntz",
    "elapsed_ms": "int",
    "http_status": "int",
    "body": "string",
    "error_text": "string",
}

PAYLOAD_COLUMNS = {
    "logical_date": "date",
    "source_name": "string",
    "raw_json_payload": "string",
    "extracted_at": "timestamp_ntz",
}

DELIVERY_COLUMNS = {
    "delivery_id": "bigint",
    **PAYLOAD_COLUMNS,
    "landed_at": "timestamp_ntz",
}

QUOTE_COLUMNS = {
    "coin_id": "string",
    "vs_currency": "string",
    "price": PRICE,
    "source_name": "string",
    "source_timestamp": "timestamp_ntz",
    "processed_timestamp": "timestamp_ntz",
}

UPDATE_COLUMNS = {"update_id": "bigint", **QUOTE_COLUMNS, "price": "double"}

METRIC_COLUMNS = {
    "metric_date": "date",
    "coin_id": "string",
    "vs_currency": "string",
    "avg_price": PRICE,
    "min_price": PRICE,
    "max_price": PRICE,
    "volatility_pct": PERCENT,
    "daily_change_pct": PERCENT,
}

VERDICT_COLUMNS = {
    "review_id": "bigint",
    **{name: QUOTE_COLUMNS[name] for name in QUOTE_KEY},
    "is_bad": "boolean",
    "reviewed_at": "timestamp_ntz",
}


def ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def hash_slice_expr(*columns: str) -> str:
    """Return a SQL template that hashes rows by ``columns`` into ``{slices}`` buckets."""
    return f"pmod(hash({', '.join(columns)}), {{slices}})"


def time_slice_expr(timestamp_col: str) -> str:
    """Return a SQL template that buckets rows by time of day into ``{slices}`` equal intervals."""
    minute_of_day = f"hour({timestamp_col}) * 60 + minute({timestamp_col})"
    return f"int(({minute_of_day}) * {{slices}} div 1440)"


@dataclass(frozen=True)
class TableSpec:
    """Schema, key, partitioning and constraints of a table.

    ``partition`` is an existing column or is derived by the SQL expression in ``partition_rule``.
    ``slice_rule`` splits each partition into slices that are rewritten independently. Both must be
    functions of the key, so that an upsert can locate an existing row.
    Key columns and ``required`` columns are non-nullable unless listed in ``optional``.
    ``checks`` are additional row-level SQL check constraints.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition: str
    partition_rule: str | None = None
    partition_type: str = "date"
    slice_rule: str | None = None
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()

    @classmethod
    def by_day_of(
        cls,
        timestamp_col: str,
        name: str,
        columns: Mapping[str, str],
        key: tuple[str, ...],
        **kwargs,
    ) -> "TableSpec":
        """Create a spec partitioned by the date of ``timestamp_col`` and sliced by time of day."""
        partition_col = f"{timestamp_col.partition('_')[0]}_date"
        partition_expr = f"cast({timestamp_col} as date)"
        return cls(
            name,
            columns,
            key,
            partition_col,
            partition_expr,
            slice_rule=time_slice_expr(timestamp_col),
            **kwargs,
        )

    @classmethod
    def by_hash_of(
        cls,
        hash_cols: tuple[str, ...],
        name: str,
        columns: Mapping[str, str],
        key: tuple[str, ...],
    ) -> "TableSpec":
        """Create a hash-partitioned spec for a current-state table with no date to partition by."""
        return cls(name, columns, key, "bucket", hash_slice_expr(*hash_cols), "int")

    @property
    def folder_columns(self) -> dict[str, str]:
        """The partition directory columns, mapped to their types."""
        slice_cols = {"day_slice": "int"} if self.slice_rule else {}
        return {self.partition: self.partition_type, **slice_cols}

    @property
    def stored_columns(self) -> dict[str, str]:
        """The data columns plus the partition directory columns."""
        return {**self.columns, **self.folder_columns}

    @property
    def never_null(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [
            name for name in (*self.key, *self.required) if name not in self.optional
        ]

    @property
    def constraints(self) -> list[str]:
        """The SQL conditions that an upserted row must meet."""
        return [f"{name} is not null" for name in self.never_null] + list(self.checks)


# In bronze and silver, delivery_id identifies the landed delivery that a row came from, if any.
# It prevents a late-arriving duplicate of an old delivery from overwriting a newer one.
BRONZE = TableSpec(
    "bronze",
    {**PAYLOAD_COLUMNS, "delivery_id": "bigint"},
    key=PAYLOAD_KEY,
    partition="logical_date",
    slice_rule=hash_slice_expr("source_name"),
    required=("raw_json_payload",),
)

SILVER = TableSpec.by_day_of(
    "source_timestamp",
    "silver",
    {**QUOTE_COLUMNS, "delivery_id": "bigint"},
    key=QUOTE_KEY,
    required=("price",),
    checks=(f"length(vs_currency) <= {MAX_CURRENCY_LENGTH}",),
)

GOLD = TableSpec("gold", METRIC_COLUMNS, key=SERIES_DAY_KEY, partition="metric_date")

ATTEMPT_LOG = TableSpec(
    "attempt_log",
    ATTEMPT_COLUMNS,
    key=(*ATTEMPT_KEY, "received_at"),
    partition="logical_date",
    slice_rule=time_slice_expr("received_at"),
)

INGEST_LOG = TableSpec(
    "ingest_log",
    {
        "logical_date": "date",
        "source_name": "string",
        "reason": "string",
        "failed_ordinal": "int",
    },
    key=PAYLOAD_KEY,
    partition="logical_date",
)

QUARANTINE = TableSpec(
    "quarantine",
    {
        "logical_date": "date",
        "source_name": "string",
        "coin_id": "string",
        "vs_currency": "string",
        "reason": "string",
        "delivery_id": "bigint",
    },
    key=(*PAYLOAD_KEY, *SERIES_KEY, "delivery_id"),
    partition="logical_date",
    optional=(*SERIES_KEY, "delivery_id"),
)

REJECTED_DELIVERIES = TableSpec(
    "rejected_deliveries",
    DELIVERY_COLUMNS,
    key=("delivery_id",),
    partition="logical_date",
)

REJECTED_UPDATES = TableSpec.by_day_of(
    "processed_timestamp",
    "rejected_updates",
    {**UPDATE_COLUMNS, "reason": "string"},
    key=("update_id",),
    required=("processed_timestamp",),
)

RETRACTED_QUOTES = TableSpec.by_day_of(
    "source_timestamp",
    "retracted_quotes",
    {**SILVER.columns, "review_id": "bigint", "reviewed_at": "timestamp_ntz"},
    key=QUOTE_KEY,
)
