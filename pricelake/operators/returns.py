"""Daily prices and returns from gold, the common input of the market reports and models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.functions.prices import price_ratio
from pricelake.operators.daily_metrics import previous_day_value
from pricelake.schemas import SERIES_KEY, SERIES_DAY_KEY, USD


def calendar_frame(first: int, last: int) -> WindowSpec:
    """A series' rows from ``first`` to ``last`` days after the current one; negative is before.

    Gold has one row per series and day, so the calendar bounds every such window.
    """
    by_day_number = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("metric_date"))
    return by_day_number.rangeBetween(first, last)


def positive_averages(gold: DataFrame) -> DataFrame:
    """The daily averages that ratios can be taken of."""
    return gold.filter("avg_price > 0").select(*SERIES_DAY_KEY, "avg_price")


def with_log_returns(gold: DataFrame) -> DataFrame:
    """Positive averages with ``previous_price`` and ``log_return``, both null after a gap."""
    return (
        positive_averages(gold)
        .withColumn("previous_price", previous_day_value("avg_price"))
        .withColumn("log_return", F.log(price_ratio("avg_price", "previous_price")))
    )


def usd_returns(gold: DataFrame) -> DataFrame:
    """One ``log_return`` per coin and date on which its USD series has one."""
    return (
        with_log_returns(gold.filter(F.col("vs_currency") == USD))
        .filter("previous_price is not null")
        .select("coin_id", "metric_date", "log_return")
    )


def return_vectors(returns: DataFrame) -> DataFrame:
    """Gather each coin's returns in ``vector``, as pairs of a day number and a value."""
    entry = F.struct(
        F.unix_date("metric_date").alias("day"), F.col("log_return").alias("value")
    )
    return returns.groupBy("coin_id").agg(F.collect_list(entry).alias("vector"))


def dense_matrix(vectors: pa.ListArray, days: np.ndarray) -> np.ndarray:
    """Inside a task, lay vectors out as rows over ascending day numbers, with 0 in the gaps."""
    entries = vectors.flatten()
    rows = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), len(days)))
    matrix[rows, np.searchsorted(days, entries.field("day"))] = entries.field("value")
    return matrix


def day_numbers(vectors: DataFrame) -> np.ndarray:
    """List the day numbers that occur in any vector, in ascending order."""
    days = vectors.select(F.explode("vector.day")).distinct().collect()
    return np.array(sorted(row[0] for row in days), dtype=np.int32)
