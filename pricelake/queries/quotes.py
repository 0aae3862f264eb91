"""Price, consensus and exchange rate queries over the quotes in silver."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import clipping, consensus, exchange_rates, prices, sketches
from pricelake.sources.dataset import read_table, scratch_lake


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each series."""
    return prices.latest_prices(read_table(spark, data_dir, "silver_prices"))


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per day and series."""
    return prices.daily_candles(read_table(spark, data_dir, "silver_prices"))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP)."""
    return prices.time_weighted_price(read_table(spark, data_dir, "silver_prices"))


def prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each update to the most recent prior price stored for its series."""
    updates = read_table(spark, data_dir, "price_updates")
    return prices.prices_as_of(updates, read_table(spark, data_dir, "silver_prices"))


def provider_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest- and highest-priced source per day and series."""
    return consensus.provider_spread(read_table(spark, data_dir, "silver_prices"))


def consensus_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily median price, weighting all sources equally."""
    return consensus.consensus_price(read_table(spark, data_dir, "silver_prices"))


def source_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's bias and dispersion relative to the consensus price."""
    return consensus.source_deviation(read_table(spark, data_dir, "silver_prices"))


def source_trust_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trust weight for each source from its price errors."""
    return consensus.source_trust_weights(read_table(spark, data_dir, "silver_prices"))


def clipped_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average price after iteratively removing outliers."""
    return clipping.clipped_daily_average(read_table(spark, data_dir, "silver_prices"))


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily exchange rates from coins quoted simultaneously in USD and another currency."""
    return exchange_rates.implied_fx_rates(read_table(spark, data_dir, "silver_prices"))


def usd_equivalent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one daily USD price per coin from its quotes in all currencies."""
    return exchange_rates.usd_equivalent_prices(
        read_table(spark, data_dir, "silver_prices")
    )


def cross_rates_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily USD rate for every currency, using intermediate currencies where needed."""
    return exchange_rates.cross_rates_to_usd(
        read_table(spark, data_dir, "silver_prices")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per day and series."""
    return sketches.approx_price_quantiles(read_table(spark, data_dir, "silver_prices"))


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coins quoted per day and per trailing week from stored daily sketches."""
    sketch_table = scratch_lake(spark, data_dir).table(sketches.COIN_SUMMARIES)
    quotes = read_table(spark, data_dir, "silver_prices")
    sketch_table.replace_partitions(sketches.summarize_coins(quotes))
    return sketches.approx_active_coins(sketch_table.read())


def approx_most_quoted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series that account for at least 0.5% of all quotes."""
    return sketches.approx_most_quoted_series(
        read_table(spark, data_dir, "silver_prices")
    )
