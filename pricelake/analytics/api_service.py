"""Health and rate-limit reports for the source APIs, built from the HTTP attempt log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.groups import Groups, group_statistics, per_group, percentile
from pricelake.operators.responses import FIRST_ERROR_STATUS, is_successful_attempt
from pricelake.schemas import ATTEMPT_KEY, REQUEST_KEY

TOO_MANY_REQUESTS = 429
_ATTEMPT_OUTCOMES = ("good", "no_answer", "throttled", "http_errors", "bad_bodies")


def api_health(attempts: DataFrame) -> DataFrame:
    """Report attempt outcomes, retry recoveries and exact latency percentiles per source."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status == TOO_MANY_REQUESTS, "throttled")
        .when(status >= FIRST_ERROR_STATUS, "http_errors")
        .when(is_successful_attempt(), "good")
        .otherwise("bad_bodies")
    )
    request_stats = (
        attempts.select(*ATTEMPT_KEY, outcome.alias("verdict"))
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("attempt_count"),
            *[
                F.expr(f"count_if(verdict = '{name}') as {name}")
                for name in _ATTEMPT_OUTCOMES
            ],
            F.expr(
                "min(attempt) filter (where verdict = 'good' and attempt >= 1) as first_good"
            ),
        )
    )
    source_stats = request_stats.groupBy("source_name").agg(
        F.count("*").alias("request_count"),
        *[F.sum(name).alias(name) for name in ("attempt_count", *_ATTEMPT_OUTCOMES)],
        F.expr("count_if(first_good = 2) as recovered"),
    )
    timed_attempts = (
        attempts.filter("elapsed_ms is not null")
        .select(*ATTEMPT_KEY, "elapsed_ms")
        .distinct()
    )
    latencies = group_statistics(
        timed_attempts,
        ["source_name"],
        "elapsed_ms",
        attempts,
        p50_ms=percentile(50),
        p95_ms=percentile(95),
    )
    return source_stats.join(latencies, "source_name", "left")


def rate_limit_audit(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each source's peak load and the number of attempts over its rate limit.

    Load is the attempt count in a sliding 60-second window. Each attempt emits +1 when it
    completes and -1 a minute later, so the load at any time is the running total of these deltas.
    """
    delta_expr = """stack(
        2, received_at, 1, received_at + interval 60 seconds, -1
    ) as (moment, step)"""
    load_deltas = (
        attempts.select(*ATTEMPT_KEY, "received_at")
        .distinct()
        .selectExpr("source_name", delta_expr)
        .groupBy("source_name", "moment")
        .agg(F.sum("step").alias("change"), F.expr("count_if(step = 1) as arrivals"))
    )

    def compute_running_load(subset: DataFrame, groups: Groups) -> DataFrame:
        totals = groups.with_preceding(
            subset, ["moment"], sums={"load_before": "change"}
        )
        return totals.filter("arrivals > 0").withColumn(
            "load", F.expr("load_before + change")
        )

    rate_limits = catalog.select("source_name", "rate_limit.requests_per_minute")
    return (
        per_group(
            load_deltas,
            ["source_name"],
            compute_running_load,
            attempts.selectExpr("source_name", delta_expr),
        )
        .groupBy("source_name", "load")
        .agg(F.min("moment").alias("first_at"), F.sum("arrivals").alias("arrivals"))
        .join(rate_limits, "source_name", "left")
        .groupBy("source_name", "requests_per_minute")
        .agg(
            F.max("load").alias("peak_load"),
            F.max_by("first_at", "load").alias("peak_at"),
            F.expr("sum(arrivals * int(load > requests_per_minute)) as over_limit"),
        )
    )
