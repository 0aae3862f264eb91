"""Exchange rates implied by coins that a source quoted in several currencies at the same time."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.daily_metrics import with_metric_date
from pricelake.operators.groups import MEDIAN, group_statistics
from pricelake.operators.ranking import first_row_per_group
from pricelake.runtime import broadcast_if_small, checkpoint, materialize
from pricelake.schemas import CURRENCY_DAY_KEY, QUOTE_KEY, USD

# Identifies one coin's quotes from one extraction. A snapshot has at most one quote per currency.
_SNAPSHOT_KEY = ("coin_id", "source_name", "source_timestamp")


def implied_fx_rates(quotes: DataFrame) -> DataFrame:
    """Compute the daily median rate, in units per USD, of each currency quoted alongside USD."""
    snapshot_rates = materialize(_compute_snapshot_usd_rates(quotes))
    sample_counts = snapshot_rates.groupBy(*CURRENCY_DAY_KEY).agg(
        F.count("*").alias("pair_count"),
        F.count_distinct("coin_id").alias("coin_count"),
    )
    daily_rates = group_statistics(
        snapshot_rates, CURRENCY_DAY_KEY, "rate", units_per_usd=MEDIAN
    )
    return daily_rates.join(sample_counts, list(CURRENCY_DAY_KEY))


def usd_equivalent_prices(quotes: DataFrame) -> DataFrame:
    """Compute each coin's daily median USD price over quotes in all currencies that have a rate."""
    coin_day_key = ["metric_date", "coin_id"]
    snapshot_rates = materialize(_compute_snapshot_usd_rates(quotes).drop("coin_id"))
    daily_rates = checkpoint(
        group_statistics(snapshot_rates, CURRENCY_DAY_KEY, "rate", units=MEDIAN)
    )
    units_per_usd = F.when(F.col("vs_currency") == USD, 1.0).otherwise(F.col("units"))
    usd_quotes = materialize(
        _filter_positive_quotes(quotes)
        .join(broadcast_if_small(daily_rates), list(CURRENCY_DAY_KEY), "left")
        .select(*coin_day_key, (F.col("price") / units_per_usd).alias("usd_value"))
    )
    counts = usd_quotes.groupBy(*coin_day_key).agg(
        F.count("usd_value").alias("converted"),
        F.expr("count_if(usd_value is null) unconverted"),
    )
    converted_quotes = usd_quotes.filter("usd_value is not null")
    medians = group_statistics(
        converted_quotes, coin_day_key, "usd_value", usd_price=MEDIAN
    )
    return counts.join(medians, coin_day_key, "left").select(
        *coin_day_key, "usd_price", "converted", "unconverted"
    )


def cross_rates_to_usd(quotes: DataFrame) -> DataFrame:
    """Derive each currency's daily USD rate along the shortest path of currencies quoted together.

    Runs a breadth-first search from USD for all days at once, breaking ties by the smallest ``via``
    currency code. Each snapshot therefore only needs comparing against its frontier currency with
    the smallest code, and can be dropped from later iterations.
    """
    keys = list(CURRENCY_DAY_KEY)
    unvisited = _filter_positive_quotes(quotes)
    currencies = checkpoint(unvisited.select(*keys).distinct())
    frontier = currencies.filter(F.col("vs_currency") == USD).selectExpr(
        *keys, "0 as hops", "string(null) as via", "1d as units_per_usd"
    )
    visited = [frontier]
    anchor = F.when(
        F.isnotnull("units_per_usd"), F.struct("vs_currency", "price", "units_per_usd")
    )
    for hops in count(1):
        frontier_rates = broadcast_if_small(frontier.select(*keys, "units_per_usd"))
        with_anchor = materialize(
            unvisited.join(frontier_rates, keys, "left")
            .withColumn(
                "anchor", F.min(anchor).over(Window.partitionBy(*_SNAPSHOT_KEY))
            )
            .filter("units_per_usd is null")
            .drop("units_per_usd")
        )
        edges = with_anchor.filter("anchor is not null").selectExpr(
            *keys,
            "anchor.vs_currency as via",
            "anchor.units_per_usd * (price / anchor.price) as rate",
        )
        if edges.isEmpty():
            break
        candidate_rates = group_statistics(
            edges, [*keys, "via"], "rate", units_per_usd=MEDIAN
        )
        frontier = checkpoint(
            first_row_per_group(candidate_rates, keys, ["via"]).withColumn(
                "hops", F.lit(hops)
            )
        )
        visited.append(frontier)
        unvisited = with_anchor.filter("anchor is null").drop("anchor")
    return currencies.join(reduce(DataFrame.unionByName, visited), keys, "left")


def _filter_positive_quotes(quotes: DataFrame) -> DataFrame:
    return with_metric_date(
        quotes.filter("price > 0").selectExpr(*QUOTE_KEY, "double(price)")
    )


def _compute_snapshot_usd_rates(quotes: DataFrame) -> DataFrame:
    """Compute each non-USD quote's ``rate`` against the USD quote in the same snapshot."""
    is_usd = F.col("vs_currency") == USD
    usd_price = F.max(F.when(is_usd, F.col("price"))).over(
        Window.partitionBy(*_SNAPSHOT_KEY)
    )
    return (
        _filter_positive_quotes(quotes)
        .select(
            *CURRENCY_DAY_KEY, "coin_id", (F.col("price") / usd_price).alias("rate")
        )
        .filter(~is_usd & F.isnotnull("rate"))
    )
