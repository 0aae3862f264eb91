"""Score quotes for errors with a classifier trained on manually reviewed quotes."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.analytics.prices import latest_quote_timestamp
from pricelake.operators.daily_metrics import with_metric_date
from pricelake.operators.groups import MEDIAN, ROW_COUNT, group_statistics
from pricelake.operators.returns import calendar_frame
from pricelake.runtime import broadcast_if_small, checkpoint, logger, materialize
from pricelake.schemas import QUOTE_KEY, SERIES_DAY_KEY

HELD_OUT_DAYS = 8

_EXAMPLES_PER_TASK = 100_000

# Gaps are absolute log-price deviations. The added constants are typical noise levels.
_FEATURES = (
    "double(day_gap is null)",
    "ln(coalesce(day_gap, 1) + 0.02)",
    "ln(coalesce(nearby_gap, 1) + 0.05)",
    "ln(coalesce(nearby_gap, 1) + 0.05) / coalesce(peers, 1)",
    "1 / coalesce(peers, 1)",
)

# Deviation from the rolling median at which the fallback score (no model) is 0.5.
_SUSPICIOUS_GAP = 1.0

# None until the training labels include both classes.
Model = LogisticRegressionModel | None


def compute_quote_deviations(
    quotes: DataFrame, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Compute each quote's log-price deviation from the daily and centered rolling medians.

    The rolling median catches bad prices on days with too few ``peers`` for a robust daily median.
    The last ``held_out_days`` days are flagged as ``held_out``.
    """
    log_prices = with_metric_date(quotes).withColumn("log_price", F.log("price"))
    medians = group_statistics(
        log_prices.filter("price > 0"),
        SERIES_DAY_KEY,
        "log_price",
        day_level=MEDIAN,
        peers=ROW_COUNT,
    ).withColumn(
        "nearby_level", F.percentile("day_level", 0.5).over(calendar_frame(-2, 2))
    )
    age_days = F.datediff(latest_quote_timestamp(quotes).cast("date"), "metric_date")
    return log_prices.join(
        broadcast_if_small(materialize(medians)), list(SERIES_DAY_KEY), "left"
    ).select(
        *QUOTE_KEY,
        (age_days < held_out_days).alias("held_out"),
        F.expr("abs(log_price - day_level) as day_gap"),
        F.expr("abs(log_price - nearby_level) as nearby_gap"),
        "peers",
    )


def label_quotes(deviations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviewed quotes with a ``label`` from their latest review (1 = bad)."""
    labels = (
        reviews.filter("is_bad is not null")
        .groupBy(*QUOTE_KEY)
        .agg(F.max_by("is_bad", "review_id").cast("double").alias("label"))
    )
    return deviations.join(labels, list(QUOTE_KEY))


def train(labelled: DataFrame, model_path: str) -> Model:
    """Fit a logistic regression on the training split and save it to a new path.

    Returns the reloaded model, or None if the training labels do not include both classes.
    """
    columns = ["day_gap", "nearby_gap", "peers", "label"]
    train_df = labelled.filter("not held_out").select(columns)
    bad_count, good_count = _count_labels(train_df)
    if not (bad_count and good_count):
        logger.warning(
            "no model from %d bad and %d good quotes; scoring by gap alone",
            bad_count,
            good_count,
        )
        return None
    # Deterministic partitioning and sorting keep held-out labels from affecting float rounding.
    num_partitions = math.ceil((bad_count + good_count) / _EXAMPLES_PER_TASK)
    sorted_df = checkpoint(
        train_df.repartition(num_partitions, *columns).sortWithinPartitions(*columns)
    )
    LogisticRegression(regParam=0.001, tol=1e-4).fit(_with_features(sorted_df)).save(
        model_path
    )
    return load(model_path)


def load(model_path: str) -> LogisticRegressionModel:
    """Load a model saved by ``train``."""
    return LogisticRegressionModel.load(model_path)


def score(deviations: DataFrame, model: Model) -> DataFrame:
    """Add ``bad_score``, from 0 to 1, where higher means the quote is more likely wrong.

    Without a model, the score is based on ``nearby_gap`` and is 1 if the price is not positive.
    """
    if model is None:
        gap = F.col("nearby_gap")
        return deviations.withColumn(
            "bad_score", F.coalesce(gap / (gap + _SUSPICIOUS_GAP), F.lit(1.0))
        )
    scored = model.transform(_with_features(deviations))
    return scored.select(
        *deviations.columns, vector_to_array("probability")[1].alias("bad_score")
    )


def evaluate_held_out(labelled: DataFrame, model: Model) -> dict:
    """Return the held-out label counts, and the ROC AUC if both classes are present."""
    held_out = labelled.filter("held_out")
    bad_count, good_count = _count_labels(held_out)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bad_score")
    auc = (
        evaluator.evaluate(score(held_out, model)) if bad_count and good_count else None
    )
    return {"bad": bad_count, "good": good_count, "area_under_roc": auc}


def _count_labels(labelled: DataFrame) -> tuple[int, int]:
    return labelled.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()


def _with_features(deviations: DataFrame) -> DataFrame:
    return deviations.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, _FEATURES)))
    )
