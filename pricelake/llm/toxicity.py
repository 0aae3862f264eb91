"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

There is no built-in list of toxic words. The lexicon is learned from the labelled texts, regardless
of language. The trees combine lexicon densities with second-person proximity and the rates of
capitals, punctuation and obfuscation; see ``toxicity_features``.
"""

from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm import toxicity_features as features
from pricelake.llm.frames import pack_columns, with_session_defaults, unpack_columns
from pricelake.llm.words import text_or_empty
from pricelake.runtime import checkpoint, materialize, run_concurrently

# Each fold is held out from one GBT model, and calibration is fitted on the out-of-fold scores.
_FOLDS = 3
# Scores are binned before calibration to avoid overfitting noise in small samples.
_CALIBRATION_BINS = 10
# Weight of the uncalibrated score, which breaks ties where the calibration curve is flat.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``boosted`` is empty unless the training data contained both classes."""

    lexicon: features.Lexicon
    boosted: tuple[GBTClassificationModel, ...] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs_df: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the toxicity probability, and ``predicted``, 1 if ``score >= threshold``.

        The full text is scored, and null is treated as empty. Ids, duplicate rows and other columns
        do not affect the score, and empty input gives an empty result. A model without trees scores
        every text with the toxic fraction of its training data, or 0 if there was none.
        """
        if self.boosted:
            features_df = pack_columns(
                docs_df, features=_build_feature_vector(self.lexicon, F.lit(None))
            )
            calibrated_df = self.calibration.transform(
                _with_raw_score(features_df, *self.boosted)
            )
            score = F.col("calibrated") * (1 - _TIE_BREAK) + F.col("raw") * _TIE_BREAK
            scored_df = calibrated_df.withColumn("score", score)
        else:
            scored_df = pack_columns(docs_df, score=F.lit(self.lexicon.toxic_share))
        predicted = (F.col("score") >= threshold).cast("int")
        return unpack_columns(
            scored_df.withColumn("predicted", predicted), "score", "predicted"
        )

    def drop_toxic(self, docs_df: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Drop the rows that ``score`` predicts to be toxic and return the rest unchanged."""
        scored_df = self.score(pack_columns(docs_df, text=F.col("text")), threshold)
        return unpack_columns(scored_df.filter("predicted = 0"))


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = 30_000,
    max_terms: int = 50_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels_df``.

    At most ``max_training_rows`` labelled documents are sampled by id hash, and the lexicon is
    capped at ``max_terms``. Null ids and labels are ignored, and only one text is used per id.
    Identical texts are deduplicated and treated as toxic if any copy is labelled toxic.
    """
    sample_df = _sample_training_data(
        with_session_defaults(docs_df), labels_df, max_training_rows
    )
    toxic_share = sample_df.agg(F.avg("label")).first()[0] or 0.0
    lexicon = _learn_lexicon(sample_df, toxic_share, max_terms)
    if toxic_share in (0, 1):
        return ToxicityModel(lexicon)

    features_df = sample_df.select(
        "label",
        "draw",
        _build_feature_vector(lexicon, F.col("label")).alias("features"),
    )
    training_df = _assign_stratified_folds(materialize(features_df))
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.25,
        maxBins=64,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
    )

    def fit_fold_model(holdout_fold: int) -> GBTClassificationModel:
        return classifier.fit(
            training_df.filter(F.col("fold") != holdout_fold),
            {classifier.seed: holdout_fold},
        )

    folds = range(_FOLDS)
    models = run_concurrently(
        docs_df.sparkSession, *[partial(fit_fold_model, fold) for fold in folds]
    )
    out_of_fold_dfs = [
        _with_raw_score(training_df.filter(F.col("fold") == fold), models[fold])
        for fold in folds
    ]
    return ToxicityModel(
        lexicon, tuple(models), _calibrate(reduce(DataFrame.union, out_of_fold_dfs))
    )


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels_df = labels_df.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic in (0, 1)"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    matched_labels_df = doc_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = F.broadcast(
        matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )

    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    unique_docs_df = texts_df.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    unique_texts_df = unique_docs_df.groupBy("text").agg(F.max("label").alias("label"))
    return materialize(unique_texts_df.withColumn("draw", F.xxhash64("text")))


def _assign_stratified_folds(sample_df: DataFrame) -> DataFrame:
    """Assign the size-limited sample to folds, stratified by label.

    The fixed partitioning and row order also make GBT split-point sampling reproducible.
    """
    row_number = F.row_number().over(Window.orderBy("label", "draw"))
    return checkpoint(sample_df.withColumn("fold", row_number % _FOLDS))


def _calibrate(scored_df: DataFrame) -> IsotonicRegressionModel:
    bins_df = scored_df.groupBy(F.floor(F.col("raw") * _CALIBRATION_BINS)).agg(
        F.avg(F.col("raw").cast("decimal(12,10)")).cast("double").alias("raw"),
        F.avg("label").alias("label"),
        F.count("*").alias("texts"),
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="texts", predictionCol="calibrated"
    )
    return isotonic.fit(checkpoint(bins_df))


def _learn_lexicon(
    sample_df: DataFrame, toxic_share: float, max_terms: int
) -> features.Lexicon:
    terms_udf = F.arrow_udf(features.distinct_terms, "array<string>")
    term_counts_df = (
        sample_df.select("label", F.explode(terms_udf("text")).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    clean_weight, toxic_weight = features.evidence_per_text(toxic_share)
    # A term's leave-one-out evidence is highest when the excluded text is clean.
    max_evidence = (
        F.col("toxic") * toxic_weight
        + F.greatest(F.col("clean") - 1, F.lit(0)) * clean_weight
    )
    informative_df = term_counts_df.filter(
        max_evidence >= min(features.LEXICON_TIERS.values())
    )
    top_terms = (
        informative_df.orderBy(max_evidence.desc(), "term").limit(max_terms).toArrow()
    )
    counts = top_terms["toxic"].to_numpy(), top_terms["clean"].to_numpy()
    return features.Lexicon(top_terms["term"].combine_chunks(), *counts, toxic_share)


def _build_feature_vector(lexicon: features.Lexicon, training_label: Column) -> Column:
    @F.arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array, labels: pa.Array) -> pa.Array:
        feature_matrix = features.extract_dense_features(texts, lexicon, labels)
        return pa.array(list(feature_matrix), pa.list_(pa.float64()))

    return array_to_vector(
        extract_features_udf(text_or_empty(), training_label.cast("int"))
    )


def _with_raw_score(
    features_df: DataFrame, *models: GBTClassificationModel
) -> DataFrame:
    """Add ``raw``, the mean of the models' uncalibrated probabilities."""
    weighted_prob = vector_to_array("probability")[1] / len(models)
    scored_df = features_df.withColumn("raw", F.lit(0.0))
    for model in models:
        scored_df = model.transform(scored_df).withColumn(
            "raw", F.col("raw") + weighted_prob
        )
        scored_df = scored_df.select(*features_df.columns, "raw")
    return scored_df
