"""Detect outages per source from the stream of HTTP attempts.

A *span* is a run of consecutive attempts within one day that were all down or all up. Each span
stores the source's state just ``before`` it: the outage count so far, and the consecutive failures
leading up to it. The state after a source's last span is its *head*. A batch can therefore recompute
each source incrementally from its earliest day in the batch, without reading any earlier data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.days import day_of
from pricelake.operators.groups import Groups, per_group
from pricelake.operators.ranking import first_row_per_group
from pricelake.operators.responses import FIRST_ERROR_STATUS
from pricelake.runtime import broadcast_if_small, checkpoint, key_lookup, materialize
from pricelake.schemas import ATTEMPT_COLUMNS, ATTEMPT_KEY, TableSpec, hash_slice_expr
from pricelake.sources.lake import Lake
from pricelake.sources.tables import Table
from pricelake.streaming.runner import run_stream

MIN_FAILURES = 2

_SOURCE_DAY_KEY = ("source_name", "received_date")
_STATE_SCHEMA = "struct<outages:bigint,first_at:timestamp_ntz,last_at:timestamp_ntz,failures:bigint>"

# Timeline row types, in sort order: the initial state, the spans, and a sentinel for the final state.
_LEAD_IN, _SPAN, _END = range(3)

ATTEMPT_STATES = TableSpec.by_day_of(
    "received_at",
    "attempt_states",
    {
        **{name: ATTEMPT_COLUMNS[name] for name in ATTEMPT_KEY},
        "received_at": "timestamp_ntz",
        "is_down": "boolean",
    },
    key=(*ATTEMPT_KEY, "received_at"),
)
DAILY_SPANS = TableSpec(
    "daily_spans",
    {
        "source_name": "string",
        "received_date": "date",
        "span_no": "bigint",
        "is_down": "boolean",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "attempt_count": "bigint",
        "before": _STATE_SCHEMA,
    },
    key=(*_SOURCE_DAY_KEY, "span_no"),
    partition="received_date",
    slice_rule=hash_slice_expr("source_name"),
)
SOURCE_HEADS = TableSpec.by_hash_of(
    ("source_name",),
    "source_heads",
    {"source_name": "string", "before": _STATE_SCHEMA},
    ("source_name",),
)
OUTAGES = TableSpec.by_hash_of(
    ("source_name",),
    "outages",
    {
        "source_name": "string",
        "outage_no": "int",
        "started_at": "timestamp_ntz",
        "last_failure_at": "timestamp_ntz",
        "failure_count": "bigint",
        "recovered_at": "timestamp_ntz",
    },
    key=("source_name", "outage_no"),
)


def stream_source_outages(
    lake: Lake, attempts: DataFrame, every: str | None = None
) -> Table:
    """Maintain a table of outages: two or more consecutive attempts with no response or an error status.

    Late-arriving attempts can extend, split or remove outages, which are then renumbered.
    """
    tables = [
        lake.table(spec)
        for spec in (ATTEMPT_STATES, DAILY_SPANS, SOURCE_HEADS, OUTAGES)
    ]
    states_table, spans_table, heads_table, outages_table = tables
    for table in tables:
        table.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = states_table.upsert(batch_df, last_by=["attempt"])
        if not days:
            return
        later_spans = spans_table.read(
            day for day in spans_table.partitions() if day >= min(days)
        )
        timeline = materialize(
            _build_timeline(
                batch_df, states_table.read(days), later_spans, heads_table.read()
            )
        )
        with_state = materialize(
            per_group(timeline, ["source_name"], _with_outage_state)
        )
        end_rows = with_state.filter(F.col("part") == _END)
        # This write order ensures that a batch replayed after a restart starts from the same states.
        outages_table.upsert(
            _outage_changes(with_state, end_rows, outages_table.read()),
            withdrawn=F.col("dissolved"),
        )
        spans_table.upsert(with_state.filter(F.col("part") == _SPAN))
        heads_table.upsert(end_rows)

    is_down = F.expr(f"coalesce(http_status >= {FIRST_ERROR_STATUS}, true)")
    attempt_states = attempts.withColumn("is_down", is_down).select(
        *ATTEMPT_STATES.columns
    )
    run_stream(lake, "outages", attempt_states, process_batch, every)
    return outages_table


def _build_timeline(
    batch_df: DataFrame, attempt_states: DataFrame, spans: DataFrame, heads: DataFrame
) -> DataFrame:
    """Return each source's spans since its earliest day in the batch, plus initial-state and end rows."""
    received_date = day_of("received_at").alias("received_date")
    affected_keys = key_lookup(
        batch_df.select("source_name", received_date), _SOURCE_DAY_KEY
    )
    sources = checkpoint(
        batch_df.groupBy("source_name").agg(F.min(received_date).alias("since"))
    )
    stored_spans = spans.join(broadcast_if_small(sources), "source_name").filter(
        "received_date >= since"
    )
    attempts = attempt_states.select("*", received_date).join(
        affected_keys, list(_SOURCE_DAY_KEY), "left_semi"
    )
    current_spans = per_group(
        attempts, _SOURCE_DAY_KEY, _build_status_spans
    ).unionByName(
        stored_spans.join(affected_keys, list(_SOURCE_DAY_KEY), "left_anti").drop(
            "before", "since"
        )
    )

    # No stored attempt falls between the start of the earliest day and the first stored span from then on.
    candidate_states = stored_spans.unionByName(
        sources.join(heads, "source_name", "left"), allowMissingColumns=True
    )
    start_states = first_row_per_group(
        candidate_states,
        ["source_name"],
        [F.asc_nulls_last("received_date"), "span_no"],
    )
    start_rows = start_states.selectExpr(
        "source_name",
        f"{_LEAD_IN} as part",
        "coalesce(before.failures > 0, false) as is_down",
        "before.first_at",
        "before.last_at",
        "before.failures as attempt_count",
        "before.outages as carried_outages",
    )
    end_rows = sources.selectExpr("source_name", f"{_END} as part", "false as is_down")
    boundary_rows = start_rows.unionByName(end_rows, allowMissingColumns=True)
    return current_spans.withColumn("part", F.lit(_SPAN)).unionByName(
        boundary_rows, allowMissingColumns=True
    )


def _build_status_spans(attempts: DataFrame, source_days: Groups) -> DataFrame:
    order_by = ["received_at", "logical_date", "ordinal", "attempt"]
    return (
        source_days.with_run_number(attempts, order_by, "is_down")
        .groupBy(*_SOURCE_DAY_KEY, F.col("run").alias("span_no"), "is_down")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("attempt_count"),
        )
    )


def _with_outage_state(timeline: DataFrame, sources: Groups) -> DataFrame:
    """Add the source's state ``before`` each span and an ``ends_outage`` flag."""
    order_by = ["part", "received_date", "span_no"]
    spans = timeline.selectExpr(
        "*",
        "if(is_down, attempt_count, 0) as failed",
        "struct(is_down, last_at) as span",
    )
    spans = sources.with_preceding(
        spans, order_by, {"failed_before": "failed"}, {"previous": "span"}
    )
    run_start_expr = "if(is_down and previous.is_down is not true, struct(first_at, failed_before), null)"
    spans = spans.withColumn("opens", F.expr(run_start_expr))
    spans = sources.with_preceding(spans, order_by, latest={"run": "opens"}).selectExpr(
        "*",
        "if(previous.is_down, failed_before - run.failed_before, 0) as failures",
        f"not is_down and failures >= {MIN_FAILURES} as ends_outage",
        "coalesce(carried_outages, int(ends_outage)) as ended",
    )
    state_expr = "struct(outages, run.first_at, previous.last_at, failures) as before"
    with_counts = sources.with_preceding(spans, order_by, sums={"outages": "ended"})
    return with_counts.selectExpr(*timeline.columns, "ends_outage", state_expr)


def _outage_changes(
    timeline: DataFrame, end_rows: DataFrame, stored_outages: DataFrame
) -> DataFrame:
    """Return upserts for outages ending in the timeline, and deletes for those beyond a source's new count."""
    upserts = timeline.filter("ends_outage").selectExpr(
        "source_name",
        "before.outages + 1 as outage_no",
        "before.first_at as started_at",
        "before.last_at as last_failure_at",
        "before.failures as failure_count",
        "first_at as recovered_at",
        "false as dissolved",
    )
    outage_counts = end_rows.selectExpr(
        "source_name", "before.outages + int(ends_outage) as outages"
    )
    deletes = stored_outages.join(outage_counts, "source_name").filter(
        "outage_no > outages"
    )
    return upserts.unionByName(
        deletes.selectExpr(*OUTAGES.columns, "true as dissolved")
    )
