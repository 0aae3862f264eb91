"""Trend, risk and cross-coin queries over the daily metrics in gold."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import aliases, market, series
from pricelake.sources.dataset import read_table


def period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily metrics by week and month."""
    return series.period_rollups(read_table(spark, data_dir, "gold_metrics"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 30-day moving averages and their trend signal."""
    return series.moving_averages(read_table(spark, data_dir, "gold_metrics"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized standard deviation of returns over a trailing 30-day window."""
    return series.realized_volatility(read_table(spark, data_dir, "gold_metrics"))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns over 7, 30 and 90 days."""
    return series.trailing_returns(read_table(spark, data_dir, "gold_metrics"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery for each series."""
    return series.max_drawdown(read_table(spark, data_dir, "gold_metrics"))


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing days with the last known average price."""
    return series.fill_daily_gaps(read_table(spark, data_dir, "gold_metrics"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per day and currency."""
    return market.top_movers(read_table(spark, data_dir, "gold_metrics"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted market index per currency."""
    return market.market_index(read_table(spark, data_dir, "gold_metrics"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta relative to the market."""
    return market.market_beta(read_table(spark, data_dir, "gold_metrics"))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the 50 most quoted coins."""
    quotes = read_table(spark, data_dir, "silver_prices")
    return market.return_correlations(
        quotes, read_table(spark, data_dir, "gold_metrics")
    )


def similar_coin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of coins with nearly identical price movements."""
    return aliases.similar_coin_pairs(read_table(spark, data_dir, "gold_metrics"))


def link_coin_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coin IDs that are connected by shared ticker symbols."""
    return aliases.link_coin_aliases(read_table(spark, data_dir, "source_catalog"))
