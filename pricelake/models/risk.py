"""Cluster coins by risk profile and extract market-wide return factors."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.returns import (
    day_numbers,
    dense_matrix,
    return_vectors,
    usd_returns,
)
from pricelake.runtime import checkpoint, run_concurrently

MIN_RETURNS = 30

_FEATURE_COLUMNS = ("return_sd", "worst_return", "best_return")


def cluster_coins(
    gold: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster coins by the standard deviation, minimum and maximum of their daily USD returns.

    Features are standardized. K-means can hit a local optimum, so the best of ``num_runs`` is used.
    """
    profiles = checkpoint(
        usd_returns(gold)
        .groupBy("coin_id")
        .agg(
            F.stddev_samp("log_return").alias("return_sd"),
            F.min("log_return").alias("worst_return"),
            F.max("log_return").alias("best_return"),
            F.count("*").alias("return_count"),
        )
        .filter(F.col("return_count") >= MIN_RETURNS)
        .drop("return_count")
    )
    moments = profiles.selectExpr(
        *[f"array(avg({c}), stddev_pop({c}))" for c in _FEATURE_COLUMNS]
    ).first()
    if moments[0][0] is None:
        return profiles.withColumn("cluster", F.lit(0))
    standardized = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, moments)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, solver="row"
        )
        return kmeans.setPredictionCol("cluster").fit(features_df)

    models = run_concurrently(
        gold.sparkSession, *[partial(fit, seed) for seed in range(num_runs)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def market_factors(gold: DataFrame, num_factors: int = 3) -> DataFrame:
    """Return the top right singular vectors of the coin-by-date matrix of daily USD returns.

    Each task computes a partial date-by-date Gram matrix. Only the sum is collected and
    decomposed on the driver; its size depends on the number of dates, not the number of coins.
    """
    vectors = checkpoint(return_vectors(usd_returns(gold)))
    days = day_numbers(vectors)
    gram = _gram_matrix(vectors, days)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_tolerance = (
        eigenvalues > eigenvalues.max(initial=0) * len(days) * np.finfo(float).eps
    )
    top_indices = np.flatnonzero(above_tolerance)[::-1][:num_factors]

    loadings = eigenvectors[:, top_indices].T
    # Eigenvector signs are arbitrary. Make the largest-magnitude entry positive for stable reruns.
    loadings *= np.where(
        loadings.max(1, initial=0) >= -loadings.min(1, initial=0), 1, -1
    )[:, None]
    table = pa.table(
        {
            "factor": np.arange(1, len(top_indices) + 1, dtype=np.int32).repeat(
                len(days)
            ),
            "metric_date": pa.array(np.tile(days, len(top_indices)), pa.date32()),
            "loading": loadings.ravel(),
            "explained_share": (eigenvalues[top_indices] / gram.trace()).repeat(
                len(days)
            ),
        }
    )
    return gold.sparkSession.createDataFrame(table)


def _gram_matrix(vectors: DataFrame, days: np.ndarray) -> np.ndarray:
    def compute_partial_gram(batches):
        total = np.zeros((len(days), len(days)))
        for batch in batches:
            matrix = dense_matrix(batch["vector"], days)
            total += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": flat_indices, "value": total.flat[flat_indices]})

    sums = (
        vectors.select("vector")
        .mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    # ``eigh`` only reads the lower triangle.
    gram = np.zeros((len(days), len(days)))
    gram.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return gram
