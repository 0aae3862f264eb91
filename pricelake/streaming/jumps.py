"""Alerts on price jumps between consecutive quotes from the same source.

A *feed* is one source's quotes for one series. Each quote is stored with a link to its predecessor
in the feed, and each feed's latest quote, its *head*, is stored in a separate table. In-order quotes
need only the head. Stored quotes are read only for feeds with late-arriving quotes, and only those
whose predecessor may change are sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.prices import percent_change
from pricelake.operators.groups import Groups, per_group
from pricelake.runtime import broadcast_if_small, materialize, total_bytes
from pricelake.schemas import FEED_KEY, PRICE, QUOTE_COLUMNS, QUOTE_KEY, TableSpec
from pricelake.sources.lake import Lake
from pricelake.sources.tables import Table
from pricelake.streaming.runner import run_stream

JUMP_THRESHOLD_PERCENT = 20

_FEED_QUOTE_COLUMNS = {name: QUOTE_COLUMNS[name] for name in (*QUOTE_KEY, "price")}
_LINKED_QUOTE_COLUMNS = {
    **_FEED_QUOTE_COLUMNS,
    "previous_at": "timestamp_ntz",
    "previous_price": PRICE,
}

FEED_HEADS = TableSpec.by_hash_of(FEED_KEY, "feed_heads", _FEED_QUOTE_COLUMNS, FEED_KEY)
LINKED_QUOTES = TableSpec.by_day_of(
    "source_timestamp", "linked_quotes", _LINKED_QUOTE_COLUMNS, QUOTE_KEY
)
PRICE_JUMPS = TableSpec.by_day_of(
    "source_timestamp",
    "price_jumps",
    {**_LINKED_QUOTE_COLUMNS, "jump_pct": "double"},
    QUOTE_KEY,
)


def stream_price_jumps(
    lake: Lake, quotes: DataFrame, every: str | None = None
) -> Table:
    """Maintain a table of positive-price quotes that differ by over 20% from their predecessor.

    A late-arriving quote falls between existing quotes, so it can insert, update or delete alerts.
    """
    heads_table, links_table, alerts_table = (
        lake.table(spec) for spec in (FEED_HEADS, LINKED_QUOTES, PRICE_JUMPS)
    )
    for table in (heads_table, links_table, alerts_table):
        table.create()

    def process_batch(batch: DataFrame, _: int) -> None:
        feeds = materialize(_summarize_feeds(batch, heads_table))
        candidates = _read_candidate_successors(feeds, links_table)
        timeline = _build_timeline(batch, feeds, candidates)
        changed_links = materialize(
            _find_changed_links(timeline, _estimate_timeline_sizes(feeds, candidates))
        )
        is_jump = _is_price_jump("previous_price")
        alert_updates = changed_links.filter(
            is_jump | _is_price_jump("old_link.price")
        ).withColumn("jump_pct", percent_change("price", "previous_price"))
        # Write order matters: it lets a batch replayed after an interruption finish the remaining writes.
        alerts_table.upsert(materialize(alert_updates), withdrawn=~is_jump)
        links_table.upsert(changed_links)
        head_updates = feeds.filter("head is null or head.source_timestamp < until")
        heads_table.upsert(
            head_updates.selectExpr(
                *FEED_KEY, "until as source_timestamp", "last_price as price"
            )
        )

    run_stream(
        lake,
        "price_jumps",
        quotes.filter("price > 0").select(*_FEED_QUOTE_COLUMNS),
        process_batch,
        every,
    )
    return alerts_table


def _summarize_feeds(batch: DataFrame, heads_table: Table) -> DataFrame:
    """Aggregate the batch's quote count and time range per feed, joined with the stored head."""
    batch_stats = batch.groupBy(*FEED_KEY).agg(
        F.count("*").alias("quote_count"),
        F.min("source_timestamp").alias("since"),
        F.max("source_timestamp").alias("until"),
        F.max_by("price", "source_timestamp").alias("last_price"),
    )
    stored_heads = heads_table.read().select(
        *FEED_KEY, F.struct("source_timestamp", "price").alias("head")
    )
    return batch_stats.join(stored_heads, list(FEED_KEY), "left")


def _is_price_jump(previous: str) -> Column:
    return F.expr(
        f"abs(price - {previous}) * 100 > {previous} * {JUMP_THRESHOLD_PERCENT}"
    )


def _read_candidate_successors(feeds: DataFrame, links_table: Table) -> DataFrame:
    """Read stored quotes that may directly follow a new quote, in one scan of their day partitions."""
    late_feeds = feeds.filter("head.source_timestamp >= since").select(
        *FEED_KEY, "since", "until"
    )
    first_day, size = late_feeds.agg(
        F.expr("date(min(since))"), total_bytes(late_feeds, late_feeds.columns)
    ).first()
    days = (
        [day for day in links_table.partitions() if day >= first_day]
        if first_day
        else []
    )
    candidates = (
        links_table.read(days)
        .join(broadcast_if_small(late_feeds, size), list(FEED_KEY))
        .filter(
            "source_timestamp >= since and (previous_at is null or previous_at < until)"
        )
        .drop("until")
    )
    old_link = F.expr("struct(previous_at source_timestamp, previous_price price)")
    return (materialize(candidates) if days else candidates).withColumn(
        "old_link", old_link
    )


def _build_timeline(
    batch: DataFrame, feeds: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Union the new quotes, their candidate successors and each feed's preceding quote (``lead_in``)."""
    predecessors = (
        candidates.filter("previous_at < since")
        .select(*FEED_KEY, "old_link.*")
        .unionByName(
            feeds.filter("head.source_timestamp < since").select(*FEED_KEY, "head.*")
        )
    )
    stored_quotes = candidates.select(*_FEED_QUOTE_COLUMNS, "old_link")
    return (
        batch.join(stored_quotes, list(QUOTE_KEY), "left_anti")
        .unionByName(stored_quotes, allowMissingColumns=True)
        .unionByName(
            predecessors.withColumn("lead_in", F.lit(True)), allowMissingColumns=True
        )
    )


def _estimate_timeline_sizes(feeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return counts whose sum bounds each feed's timeline size, including ``lead_in``, without a batch scan."""
    batch_counts = feeds.selectExpr(*FEED_KEY, "quote_count + 1 as row_count")
    return batch_counts.unionByName(candidates.selectExpr(*FEED_KEY, "1L as row_count"))


def _find_changed_links(timeline: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return quotes that are new or have a new predecessor, with ``old_link`` set for stored quotes."""

    def add_predecessor(df: DataFrame, groups: Groups) -> DataFrame:
        ticks = df.withColumn("tick", F.struct("source_timestamp", "price"))
        return groups.with_preceding(
            ticks, ["source_timestamp"], latest={"link": "tick"}
        )

    return (
        per_group(timeline, FEED_KEY, add_predecessor, sizes, "row_count")
        .filter("lead_in is null and (old_link is null or old_link != link)")
        .selectExpr(
            *_FEED_QUOTE_COLUMNS,
            "link.source_timestamp as previous_at",
            "link.price as previous_price",
            "old_link",
        )
    )
