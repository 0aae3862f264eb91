"""Streaming jobs for the latest prices and statistics per series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.days import collect_distinct_days, shift_days
from pricelake.functions.metrics import volatility_pct
from pricelake.operators.daily_metrics import daily_price_stats, with_metric_date
from pricelake.operators.updates import accepted_updates
from pricelake.runtime import key_lookup, materialize
from pricelake.schemas import (
    PERCENT,
    PRICE,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TableSpec,
    hash_slice_expr,
)
from pricelake.sources.lake import Lake
from pricelake.sources.tables import Table
from pricelake.streaming.runner import run_stream

PANE_HOURS = 6
PANES_PER_PERIOD = 4

_VERSIONED_QUOTE_COLUMNS = {
    **{
        name: dtype
        for name, dtype in QUOTE_COLUMNS.items()
        if name != "processed_timestamp"
    },
    "update_id": "bigint",
}
_SERIES_COUNT_COLUMNS = {
    "coin_id": "string",
    "vs_currency": "string",
    "quote_count": "bigint",
}
_PRICE_RANGE_COLUMNS = {"min_price": PRICE, "max_price": PRICE}

PRICE_BOARD = TableSpec.by_hash_of(
    SERIES_KEY, "price_board", _VERSIONED_QUOTE_COLUMNS, SERIES_KEY
)
CURRENT_QUOTES = TableSpec.by_day_of(
    "source_timestamp", "current_quotes", _VERSIONED_QUOTE_COLUMNS, QUOTE_KEY
)
DAILY_STATS = TableSpec(
    "daily_stats",
    {
        "metric_date": "date",
        **_SERIES_COUNT_COLUMNS,
        "avg_price": PRICE,
        **_PRICE_RANGE_COLUMNS,
    },
    key=SERIES_DAY_KEY,
    partition="metric_date",
    slice_rule=hash_slice_expr(*SERIES_KEY),
)
PANES = TableSpec.by_day_of(
    "pane_start",
    # Rows contain micro-batch IDs, so the table is stored with the checkpoint that assigns them.
    "_checkpoints/rolling_volatility/panes",
    {
        "pane_start": "timestamp_ntz",
        **_SERIES_COUNT_COLUMNS,
        **_PRICE_RANGE_COLUMNS,
        "batch_id": "bigint",
    },
    key=("pane_start", *SERIES_KEY),
)
ROLLING_VOLATILITY = TableSpec.by_day_of(
    "period_start",
    "rolling_volatility",
    {
        "period_start": "timestamp_ntz",
        **_SERIES_COUNT_COLUMNS,
        **_PRICE_RANGE_COLUMNS,
        "volatility_pct": PERCENT,
    },
    key=("period_start", *SERIES_KEY),
)


def stream_latest_prices(
    lake: Lake, updates: DataFrame, every: str | None = None
) -> Table:
    """Maintain the latest valid quote per series, breaking ties by the highest ``update_id``.

    Streaming state is one row per series, and a batch rewrites only the buckets of its series.
    """
    prices_table = lake.table(PRICE_BOARD)
    prices_table.create()
    latest_quote = F.max(
        F.struct("source_timestamp", "update_id", "price", "source_name")
    ).alias("quote")
    latest_df = (
        accepted_updates(updates)
        .groupBy(*SERIES_KEY)
        .agg(latest_quote)
        .select(*SERIES_KEY, "quote.*")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        prices_table.upsert(materialize(batch_df))

    run_stream(lake, "price_board", latest_df, process_batch, every)
    return prices_table


def stream_daily_stats(
    lake: Lake, updates: DataFrame, every: str | None = None
) -> Table:
    """Maintain the daily count, average, minimum and maximum per series, with corrections applied.

    A running minimum cannot retract a corrected price, so the current version of every quote is
    stored, and each series is re-aggregated for the days on which a batch has quotes for it.
    """
    quotes_table = lake.table(CURRENT_QUOTES)
    stats_table = lake.table(DAILY_STATS)
    stats_table.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = quotes_table.merge(batch_df, ["update_id"])
        affected_keys = key_lookup(with_metric_date(batch_df), SERIES_DAY_KEY)
        quotes = with_metric_date(quotes_table.read(days)).join(
            affected_keys, list(SERIES_DAY_KEY), "left_semi"
        )
        stats_table.upsert(materialize(daily_price_stats(quotes)))

    run_stream(lake, "daily_stats", accepted_updates(updates), process_batch, every)
    return stats_table


def stream_rolling_volatility(
    lake: Lake, quotes: DataFrame, every: str | None = None
) -> Table:
    """Maintain each series' price range and volatility over 24-hour windows that slide by six hours.

    Each quote is pre-aggregated into one six-hour pane of its series. Each window (period) is rolled
    up from four panes, so no quote or pane is stored or shuffled four times. In both tables, the
    slices affected by a batch are overwritten once, in full.
    """
    panes_table = lake.table(PANES)
    periods_table = lake.table(ROLLING_VOLATILITY)
    panes_table.create()
    periods_table.create()
    pane_start_expr = f"""timestampadd(
        hour,
        hour(source_timestamp) div {PANE_HOURS} * {PANE_HOURS},
        cast(date(source_timestamp) as timestamp_ntz)
    ) as pane_start"""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quote_ranges = batch_df.selectExpr(
            pane_start_expr,
            *SERIES_KEY,
            "1 as quote_count",
            "price as min_price",
            "price as max_price",
        )
        batch_panes = materialize(_aggregate_ranges(quote_ranges, "pane_start"))
        panes_table.replace_partitions(
            _merge_batch_panes(
                panes_table.read_touched(batch_panes), batch_panes, batch_id
            )
        )

        pane_days = set(collect_distinct_days(batch_panes, "pane_start"))
        nearby_panes = panes_table.read(
            pane_days | shift_days(pane_days, -1) | shift_days(pane_days, 1)
        )
        period_starts = _explode_periods(batch_panes.select("pane_start").distinct())
        affected_periods = periods_table.only_touched(
            _roll_up_panes(nearby_panes), by=period_starts
        )
        volatility = volatility_pct(F.col("min_price"), F.col("max_price"))
        periods_table.replace_partitions(
            affected_periods.withColumn("volatility_pct", volatility)
        )

    run_stream(lake, "rolling_volatility", quotes, process_batch, every)
    return periods_table


def _merge_batch_panes(
    stored_panes: DataFrame, batch_panes: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's pane aggregates into the stored panes.

    The merge is idempotent: each pane records its last batch ID, so replays are not double-counted.
    """
    new_panes = batch_panes.withColumn("batch_id", F.lit(batch_id)).alias("new")
    increment_expr = "if(old.batch_id >= new.batch_id, 0, zeroifnull(new.quote_count))"
    return new_panes.join(
        stored_panes.alias("old"), list(PANES.key), "full"
    ).selectExpr(
        *PANES.key,
        f"zeroifnull(old.quote_count) + {increment_expr} as quote_count",
        "least(old.min_price, new.min_price) as min_price",
        "greatest(old.max_price, new.max_price) as max_price",
        "greatest(old.batch_id, new.batch_id) as batch_id",
    )


def _roll_up_panes(panes: DataFrame) -> DataFrame:
    """Return the quote count, minimum and maximum price of every period with at least one pane.

    Each period is computed on its earliest pane, using ``lead`` to read the others. The time range
    bounds the number of panes per series, so a frequently quoted series does not cause skew.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("pane_start")
    lead_columns = {
        f"{name}_{offset}": F.lead(name, offset).over(series_window)
        for name in ("pane_start", "quote_count", *_PRICE_RANGE_COLUMNS)
        for offset in range(PANES_PER_PERIOD)
    }
    with_leads = panes.withColumns(
        {**lead_columns, "previous_start": F.lag("pane_start").over(series_window)}
    )
    first_panes = _explode_periods(with_leads).filter(
        "previous_start is null or previous_start < period_start"
    )
    period_end = F.expr(
        f"period_start + interval {PANE_HOURS * PANES_PER_PERIOD} hours"
    )

    def get_pane_values(name: str) -> list[Column]:
        return [
            F.when(
                F.col(f"pane_start_{offset}") < period_end, F.col(f"{name}_{offset}")
            )
            for offset in range(PANES_PER_PERIOD)
        ]

    return first_panes.select(
        "period_start",
        *SERIES_KEY,
        sum(map(F.zeroifnull, get_pane_values("quote_count"))).alias("quote_count"),
        F.least(*get_pane_values("min_price")).alias("min_price"),
        F.greatest(*get_pane_values("max_price")).alias("max_price"),
    )


def _explode_periods(panes: DataFrame) -> DataFrame:
    """Explode each pane into one row per period that contains it, adding ``period_start``."""
    exploded = panes.withColumn(
        "step", F.expr(f"explode(sequence(0, {PANES_PER_PERIOD - 1}))")
    )
    period_start = F.expr(f"timestampadd(hour, -{PANE_HOURS} * step, pane_start)")
    return exploded.withColumn("period_start", period_start)


def _aggregate_ranges(ranges: DataFrame, start_column: str) -> DataFrame:
    return ranges.groupBy(start_column, *SERIES_KEY).agg(
        F.sum("quote_count").alias("quote_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
