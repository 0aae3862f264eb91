"""Aggregate the HTTP attempt log into one payload per date and source."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.days import explode_days
from pricelake.functions import json_values
from pricelake.operators.ranking import first_row_per_group
from pricelake.operators.requests import (
    RECORD,
    validate_sources,
    pause_seconds,
    plan_requests,
)
from pricelake.runtime import broadcast_if_small
from pricelake.schemas import PAYLOAD_KEY, REQUEST_KEY

FIRST_ERROR_STATUS = 400


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts (including the first), retry delay and timeout for a request."""

    attempts: int = 2
    delay_seconds: float = 10.0
    timeout_seconds: float = 20.0

    def __post_init__(self):
        if self.attempts < 1 or self.delay_seconds < 0 or self.timeout_seconds <= 0:
            raise ValueError(f"{self} cannot be followed")


DEFAULT_POLICY = RetryPolicy()


def is_successful_attempt() -> Column:
    """Return true for attempts with an HTTP status below 400 and a valid JSON body."""
    is_status_ok = F.col("http_status") < FIRST_ERROR_STATUS
    return F.when(is_status_ok, json_values.is_valid(F.col("body"))).otherwise(False)


def resolve_requests(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select each logged request's first successful attempt within the retry limit.

    ``body`` and ``received_at`` are null if there is no such attempt.
    """
    is_usable = F.col("attempt").between(1, policy.attempts) & is_successful_attempt()
    # Rank successful attempts by attempt number, then the last allowed attempt, then the rest.
    # explode() stops the optimizer from repeating the JSON parse in every dependent column.
    fallback_rank = F.when(F.col("attempt") == policy.attempts, policy.attempts + 1)
    rank = F.explode(
        F.array(F.when(is_usable, F.col("attempt")).otherwise(fallback_rank))
    )
    candidates = attempts.withColumn("rank", rank).selectExpr(
        *REQUEST_KEY,
        f"least(rank, {policy.attempts}) as attempts",
        f"coalesce(rank <= {policy.attempts}, false) as succeeded",
        "if(rank is not null, http_status, null) as http_status",
        "if(succeeded, body, null) as body",
        "if(succeeded, received_at, null) as received_at",
        "rank",
    )
    return first_row_per_group(
        candidates, REQUEST_KEY, [F.asc_nulls_last("rank")]
    ).drop("rank")


def with_wait_seconds(
    responses: DataFrame, catalog: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``wait_seconds``: the source's rate-limit delay plus one retry delay per retry."""
    total_wait = pause_seconds() + (F.col("attempts") - 1) * float(policy.delay_seconds)
    rate_limits = catalog.select("source_name", "rate_limit")
    return responses.join(rate_limits, "source_name", "left").select(
        *responses.columns, total_wait.alias("wait_seconds")
    )


def unwrap_envelope(body: Column) -> Column:
    """Extract ``data`` from a record source's valid JSON body, defaulting to ``{}`` if absent.

    Returns null if the body is not a JSON object.
    """
    data = F.coalesce(json_values.normal_form(body, member="data"), F.lit("{}"))
    return F.when(json_values.json_text_kind(body) == "object", data)


def assemble_payloads(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join dated requests to their responses and aggregate to one row per date and source.

    Each source's batch is atomic. If any request failed, the payload is null, and ``reason`` and
    ``failed_ordinal`` describe the first failure.
    """
    is_record = F.col("provider") == RECORD
    body = F.col("body")
    member = F.concat(
        json_values.to_json_string(F.col("asset_id")), F.lit(":"), unwrap_envelope(body)
    )
    # A source's requests all come from one catalog row; a shuffle join spreads them across tasks.
    fragments = requests.join(
        responses.hint("merge"), list(REQUEST_KEY), "left"
    ).select(
        *REQUEST_KEY,
        "provider",
        "asset_id",
        "received_at",
        F.when(is_record, member).otherwise(body).alias("text"),
        F.when(body.isNull(), "request_failed")
        .when(
            is_record & (json_values.json_text_kind(body) != "object"), "bad_envelope"
        )
        .alias("reason"),
    )
    # Each group is bounded by the coin count of one catalog row and becomes one bronze row.
    batches = fragments.groupBy(*PAYLOAD_KEY, "provider").agg(
        F.expr("sort_array(collect_list(struct(asset_id, ordinal, text))) as parts"),
        F.expr(
            "min(struct(ordinal, reason)) filter (where reason is not null) as failure"
        ),
        F.max("received_at").alias("extracted_at"),
    )
    deduplicated_parts = F.expr(
        "filter(parts, (part, i) -> (part.asset_id = get(parts, i + 1).asset_id) is not true)"
    )
    text = F.array_join(deduplicated_parts["text"], ",")
    payload = F.when(is_record, F.concat(F.lit("{"), text, F.lit("}"))).otherwise(text)
    return batches.select(
        *PAYLOAD_KEY,
        F.when(F.col("failure").isNull(), payload).alias("raw_json_payload"),
        "extracted_at",
        "failure.reason",
        F.col("failure.ordinal").alias("failed_ordinal"),
    )


def source_batches(
    catalog: DataFrame,
    attempts: DataFrame,
    days: Sequence[date],
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per catalog source and day, with either a payload or a failure reason."""
    requests = plan_requests(catalog).withColumn("logical_date", explode_days(days))
    valid_sources = (
        validate_sources(catalog).filter("problem is null").select("source_name")
    )
    relevant_attempts = attempts.filter(F.col("logical_date").isin(list(days))).join(
        broadcast_if_small(valid_sources), "source_name", "left_semi"
    )
    responses = resolve_requests(relevant_attempts, policy)
    invalid_sources = (
        validate_sources(catalog)
        .filter("problem is not null")
        .select("source_name", F.col("problem").alias("reason"))
        .withColumn("logical_date", explode_days(days))
    )
    return assemble_payloads(requests, responses).unionByName(
        invalid_sources, allowMissingColumns=True
    )
