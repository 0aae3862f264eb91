"""Consensus prices, cross-source agreement and source reliability weights."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.prices import percent_change
from pricelake.operators.daily_metrics import with_metric_date
from pricelake.operators.groups import (
    MEDIAN,
    ROW_COUNT,
    Groups,
    group_statistics,
    per_group,
    percentile,
    split_by_size,
)
from pricelake.runtime import broadcast_if_small, checkpoint, materialize, total_bytes
from pricelake.schemas import SERIES_DAY_KEY

MIN_SOURCES_TO_COMPARE = 3
TRUST_ITERATIONS = 10
# Keeps the weight finite for a source that always matches the consensus.
ERROR_FLOOR = 0.001


def source_closes(quotes: DataFrame) -> DataFrame:
    """Return each source's close: its latest positive price per day and series."""
    return (
        with_metric_date(quotes.filter("price > 0"))
        .groupBy(*SERIES_DAY_KEY, "source_name")
        .agg(F.max_by("price", "source_timestamp").alias("close"))
    )


def provider_spread(quotes: DataFrame) -> DataFrame:
    """Compute the spread between the lowest and highest close, where at least two sources report."""
    return (
        source_closes(quotes)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.count("*").alias("source_count"),
            F.expr("min(struct(close, source_name)) as low"),
            F.expr("min(struct(-close as negated, source_name)) as high"),
        )
        .filter("source_count >= 2")
        .selectExpr(
            *SERIES_DAY_KEY,
            "source_count",
            "low.source_name as low_source",
            "low.close as low_price",
            "high.source_name as high_source",
            "-high.negated as high_price",
        )
        .withColumn("spread_pct", percent_change("high_price", "low_price"))
    )


def consensus_price(quotes: DataFrame) -> DataFrame:
    """Compute the median close per day and series, and count the closes within 1% of it."""

    def compute_consensus(closes: DataFrame, groups: Groups) -> DataFrame:
        return (
            groups.with_median(closes, "close", "middle")
            .groupBy(*SERIES_DAY_KEY)
            .agg(
                F.expr("double(first(middle)) as consensus"),
                F.count("*").alias("source_count"),
                F.expr(
                    "count_if(abs(close - middle) * 100 <= middle) as agreeing_count"
                ),
            )
        )

    return per_group(
        source_closes(quotes),
        SERIES_DAY_KEY,
        compute_consensus,
        sized_by=with_metric_date(quotes),
    )


def source_deviation(quotes: DataFrame) -> DataFrame:
    """Compute quartiles of each source's close-to-consensus ratio. A median of 1 means no bias."""

    def compute_ratios(closes: DataFrame, groups: Groups) -> DataFrame:
        comparable = groups.with_median(
            closes, "close", "middle", min_rows=MIN_SOURCES_TO_COMPARE
        )
        return comparable.selectExpr(
            "source_name", "double(close) / double(middle) as ratio"
        )

    ratios = per_group(
        source_closes(quotes), SERIES_DAY_KEY, compute_ratios, with_metric_date(quotes)
    )
    # Materialize because hot and regular keys are read separately, and each would rerun the shuffles.
    return group_statistics(
        materialize(ratios),
        ["source_name"],
        "ratio",
        compared=ROW_COUNT,
        median_ratio=MEDIAN,
        low_ratio=percentile(25),
        high_ratio=percentile(75),
    )


def source_trust_weights(
    quotes: DataFrame, iterations: int = TRUST_ITERATIONS
) -> DataFrame:
    """Estimate source weights by alternately updating a weighted consensus and each source's error.

    A source's *claim* is the logarithm of its close. Claims are partitioned by day and series
    once, so each iteration shuffles only the per-source aggregates.
    """
    claims = source_closes(quotes).selectExpr(
        *SERIES_DAY_KEY, "source_name", "ln(close) as claim"
    )
    subsets = []
    for subset, groups in split_by_size(
        claims, SERIES_DAY_KEY, sized_by=with_metric_date(quotes)
    ):
        with_counts = groups.with_totals(subset, votes=F.count("*"))
        comparable = with_counts.filter(F.col("votes") >= MIN_SOURCES_TO_COMPARE).drop(
            "votes"
        )
        subsets.append((comparable.persist(), groups))
    try:
        initial_weight = F.lit(1.0)
        weights = _update_source_weights(
            [
                (subset.withColumn("weight", initial_weight), groups)
                for subset, groups in subsets
            ]
        )
        size_bytes = weights.agg(total_bytes(weights, weights.columns)).first()[0]
        for _ in range(iterations - 1):
            lookup = broadcast_if_small(weights.drop("claim_count"), size_bytes)
            weights = _update_source_weights(
                [
                    (subset.join(lookup, "source_name"), groups)
                    for subset, groups in subsets
                ]
            )
        return weights
    finally:
        for subset, _ in subsets:
            subset.unpersist()


def _update_source_weights(
    weighted_claims: list[tuple[DataFrame, Groups]],
) -> DataFrame:
    aggregates = {"pull": F.expr("sum(weight * claim)"), "mass": F.sum("weight")}
    claims_with_totals = [
        groups.with_totals(subset, **aggregates) for subset, groups in weighted_claims
    ]
    mean_abs_error = F.expr("avg(abs(claim - pull / mass))")
    return checkpoint(
        reduce(DataFrame.unionByName, claims_with_totals)
        .groupBy("source_name")
        .agg(
            F.count("*").alias("claim_count"),
            (1 / (mean_abs_error + ERROR_FLOOR)).alias("weight"),
        )
    )
