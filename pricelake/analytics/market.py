"""Reports that compare coins with each other and with the whole market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.prices import price_ratio
from pricelake.operators.ranking import top_n_per_group
from pricelake.operators.returns import usd_returns, with_log_returns
from pricelake.schemas import CURRENCY_DAY_KEY

MIN_SHARED_DAYS = 20


def top_movers(gold: DataFrame, places: int = 10) -> DataFrame:
    """Return the top gainers and losers per day and currency, breaking ties by smallest coin id."""
    movers = gold.filter("daily_change_pct != 0").selectExpr(
        "*",
        "if(daily_change_pct > 0, 'gainer', 'loser') as side",
        "abs(daily_change_pct) as size",
    )
    group_key = [*CURRENCY_DAY_KEY, "side"]
    ranked = top_n_per_group(movers, group_key, [F.desc("size"), "coin_id"], places)
    return ranked.select(
        *group_key, "place", "coin_id", "daily_change_pct", "avg_price"
    )


def market_index(gold: DataFrame) -> DataFrame:
    """Compute a chain-linked, equal-weighted index (base 100) and market breadth per currency.

    Only coins priced on both days contribute, so listings and delistings do not affect the index.
    """
    day_factor = F.coalesce(
        F.avg(price_ratio("avg_price", "previous_price")), F.lit(1.0)
    )
    cumulative_window = Window.partitionBy("vs_currency").orderBy("metric_date")
    return (
        with_log_returns(gold)
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(
            F.expr("count_if(avg_price > previous_price) as rising"),
            F.expr("count_if(avg_price < previous_price) as falling"),
            F.expr("count_if(avg_price = previous_price) as flat"),
            day_factor.alias("day_factor"),
        )
        .withColumn(
            "index_level", F.product("day_factor").over(cumulative_window) * 100
        )
    )


def market_beta(gold: DataFrame) -> DataFrame:
    """Compute each coin's beta and correlation against the mean USD return of all coins."""
    returns = usd_returns(gold)
    # Safe to broadcast: there is only one row per calendar day.
    market_returns = F.broadcast(
        returns.groupBy("metric_date").agg(F.avg("log_return").alias("market"))
    )
    slope = F.try_divide(F.covar_pop("log_return", "market"), F.var_pop("market"))
    beta = F.when(
        _is_non_constant("market"),
        F.when(_is_non_constant("log_return"), slope).otherwise(0.0),
    )
    return (
        returns.join(market_returns, "metric_date")
        .groupBy("coin_id")
        .agg(
            F.count("*").cast("int").alias("return_count"),
            beta.alias("beta"),
            _correlation("log_return", "market").alias("correlation"),
        )
        .filter(F.col("return_count") >= MIN_SHARED_DAYS)
    )


def return_correlations(
    quotes: DataFrame, gold: DataFrame, max_coins: int = 50
) -> DataFrame:
    """Compute the upper triangle of the USD return correlation matrix for the most quoted coins.

    The matrix size is bounded by ``max_coins``, regardless of data volume.
    """
    most_quoted = (
        quotes.groupBy("coin_id")
        .count()
        .orderBy(F.desc("count"), "coin_id")
        .limit(max_coins)
    )
    returns = usd_returns(gold.join(F.broadcast(most_quoted), "coin_id", "left_semi"))
    returns_a = returns.toDF("coin_a", "metric_date", "return_a")
    returns_b = returns.toDF("coin_b", "metric_date", "return_b")
    return (
        returns_a.join(returns_b, "metric_date")
        .filter("coin_a < coin_b")
        .groupBy("coin_a", "coin_b")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            _correlation("return_a", "return_b").alias("correlation"),
        )
        .filter(F.col("day_count") >= MIN_SHARED_DAYS)
    )


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)


def _correlation(col_a: str, col_b: str) -> Column:
    """Return Pearson's correlation, or null for a constant column (``corr`` would divide by zero)."""
    stddev_product = F.stddev_pop(col_a) * F.stddev_pop(col_b)
    return F.when(
        _is_non_constant(col_a) & _is_non_constant(col_b),
        F.try_divide(F.covar_pop(col_a, col_b), stddev_product),
    )
