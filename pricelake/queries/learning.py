"""Machine learning queries that train models on the dataset.

Queries with a holdout period write their evaluation metrics to the ``model_quality`` table in
``lake``, or in a new scratch lake if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelake.models import bad_quotes, forecasts, regimes, risk
from pricelake.models.reports import write_quality_metrics
from pricelake.runtime import materialize, new_scratch_path
from pricelake.schemas import QUOTE_KEY
from pricelake.sources.dataset import read_table, scratch_lake
from pricelake.sources.lake import Lake


def classify_bad_quotes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Score every silver quote; a higher score means the quote is more likely to be bad."""
    features = bad_quotes.compute_quote_deviations(
        read_table(spark, data_dir, "silver_prices")
    )
    reviews = read_table(spark, data_dir, "quote_reviews")
    labelled = materialize(bad_quotes.label_quotes(features, reviews))
    model = bad_quotes.train(labelled, new_scratch_path(spark, "model"))
    eval_metrics = bad_quotes.evaluate_held_out(labelled, model)
    write_quality_metrics(
        lake or scratch_lake(spark, data_dir), "bad_quotes", eval_metrics
    )
    return bad_quotes.score(features, model).select(*QUOTE_KEY, "held_out", "bad_score")


def forecast_volatility(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Forecast next-day volatility for the last two weeks of gold."""
    predictions = forecasts.forecast_volatility(
        read_table(spark, data_dir, "gold_metrics")
    )
    eval_metrics = forecasts.evaluate_volatility_forecasts(predictions)
    write_quality_metrics(
        lake or scratch_lake(spark, data_dir), "volatility", eval_metrics
    )
    return predictions


def forecast_price_band(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Forecast 90% prediction intervals for the next-day average over gold's last two weeks."""
    bands = forecasts.forecast_price_band(read_table(spark, data_dir, "gold_metrics"))
    eval_metrics = forecasts.evaluate_price_bands(bands)
    write_quality_metrics(
        lake or scratch_lake(spark, data_dir), "price_band", eval_metrics
    )
    return bands


def cluster_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into four risk profiles by their typical and extreme daily price moves."""
    return risk.cluster_coins(read_table(spark, data_dir, "gold_metrics"))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three common factors that explain the most variance in daily returns."""
    return risk.market_factors(read_table(spark, data_dir, "gold_metrics"))


def detect_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect calm, trending and turbulent regimes in each series."""
    return regimes.detect_market_regimes(read_table(spark, data_dir, "gold_metrics"))
