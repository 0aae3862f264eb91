"""Next-day forecasts per series, trained across all series and tested on the latest days.

Every feature window ends on the previous day to prevent target leakage.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.daily_metrics import previous_day_value
from pricelake.operators.returns import (
    calendar_frame,
    positive_averages,
    with_log_returns,
)
from pricelake.runtime import materialize
from pricelake.schemas import SERIES_DAY_KEY

TEST_DAYS = 14

# Clip log returns so that a single bad price cannot widen a series' band for a month.
_MAX_MOVE = 0.25
# Prior for a series' mean absolute log return, weighted as one day of history.
_TYPICAL_MOVE = 0.02
# The 90% normal interval in mean absolute deviations; the fallback when there is no training data.
_NORMAL_BAND = (-2.06, 2.06)


def forecast_volatility(gold: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast ``volatility_pct`` for the last ``test_days`` days, with a previous-day baseline.

    Fits a ridge regression on recent log-transformed volatility. The forecast is closer to the
    median than the mean, which keeps the absolute error low. If the training set is empty or its
    target is constant, falls back to the trailing 7-day median.
    """
    log_volatility = F.log1p(
        F.greatest(F.col("volatility_pct").cast("double"), F.lit(0.0))
    )
    week_median = F.percentile("level", 0.5).over(calendar_frame(-7, -1))
    lag_features = [
        previous_day_value("level"),
        F.avg("level").over(calendar_frame(-3, -1)),
        F.col("week_median"),
        F.avg("level").over(calendar_frame(-30, -1)),
    ]
    examples = materialize(
        gold.filter("volatility_pct is not null")
        .withColumn("level", log_volatility)
        .withColumn("week_median", week_median)
        .select(
            *SERIES_DAY_KEY,
            F.col("volatility_pct").alias("actual_pct"),
            previous_day_value("volatility_pct").alias("previous_pct"),
            "level",
            "week_median",
            F.array(*lag_features).alias("recent"),
            _is_test_day(gold, test_days).alias("is_test"),
        )
        .filter("previous_pct is not null")
    )
    features = array_to_vector("recent")
    train_df = examples.filter("not is_test")
    test_df = examples.filter("is_test")
    if train_df.selectExpr("min(level) < max(level)").first()[0]:
        regression = LinearRegression(labelCol="level", regParam=0.001, solver="normal")
        model = regression.fit(train_df.withColumn("features", features))
        predictions = model.transform(test_df.withColumn("features", features))
    else:
        predictions = test_df.withColumn("prediction", F.col("week_median"))
    return predictions.selectExpr(
        *SERIES_DAY_KEY,
        "actual_pct",
        "previous_pct",
        "greatest(expm1(prediction), 0) as forecast_pct",
    )


def evaluate_volatility_forecasts(forecasts: DataFrame) -> dict:
    """Return the mean absolute error of the forecasts and of the naive previous-day baseline."""
    metrics = forecasts.selectExpr(
        "count(*) as rows",
        "avg(abs(actual_pct - forecast_pct)) as forecast_error",
        "avg(double(abs(actual_pct - previous_pct))) as repeating_error",
    )
    return metrics.first().asDict()


def forecast_price_band(
    gold: DataFrame, coverage: float = 0.9, test_days: int = TEST_DAYS
) -> DataFrame:
    """Compute a prediction interval for the average price on each of the last ``test_days`` days.

    Each series is scaled by its recent mean absolute returns. The training days of all series are
    pooled to estimate an AR(1) momentum coefficient and the scaled residual quantiles that give
    the requested ``coverage``.
    """

    def mean_abs_return(days: int) -> Column:
        window = calendar_frame(-days, -1)
        total = F.zeroifnull(F.sum(F.abs("move")).over(window)) + _TYPICAL_MOVE
        return total / (F.count("move").over(window) + 1)

    derived_columns = {
        "scale": (mean_abs_return(3) + mean_abs_return(7) + mean_abs_return(30)) / 3,
        "last_move": F.zeroifnull(F.max("move").over(calendar_frame(-1, -1))),
        "is_test": _is_test_day(positive_averages(gold), test_days),
    }
    examples = materialize(
        with_log_returns(gold)
        .filter("previous_price is not null")
        .withColumn(
            "move", F.expr(f"sign(log_return) * least(abs(log_return), {_MAX_MOVE})")
        )
        .withColumns(derived_columns)
    )
    train_df = examples.filter("not is_test")
    slope = "try_divide(sum(move * last_move), sum(last_move * last_move))"
    momentum = min(max(train_df.selectExpr(slope).first()[0] or 0.0, -1.0), 1.0)
    expected_return = F.col("last_move") * momentum

    scaled_residual = (F.col("log_return") - expected_return) / F.col("scale")
    quantiles = F.percentile_approx(
        scaled_residual, [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    lower, upper = (
        F.col("previous_price") * F.exp(expected_return + F.col("scale") * quantile)
        for quantile in train_df.select(quantiles).first()[0] or _NORMAL_BAND
    )
    return (
        examples.filter("is_test")
        .withColumns({"lower_price": lower, "upper_price": upper})
        .select(
            *SERIES_DAY_KEY, "avg_price", "previous_price", "lower_price", "upper_price"
        )
    )


def evaluate_price_bands(bands: DataFrame) -> dict:
    """Return the bands' empirical coverage and mean log width, and the mean absolute log return."""
    metrics = bands.selectExpr(
        "count(*) as rows",
        "avg(int(avg_price between lower_price and upper_price)) as coverage",
        "avg(ln(upper_price / lower_price)) as mean_width",
        "avg(abs(ln(avg_price) - ln(previous_price))) as mean_move",
    )
    return metrics.first().asDict()


def _is_test_day(df: DataFrame, test_days: int) -> Column:
    return (
        F.datediff(df.select(F.max("metric_date")).scalar(), "metric_date") < test_days
    )
