"""Top-N selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so skewed groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit:d}")


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def keep_latest_version(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols`` (nulls lowest)."""
    return first_row_per_group(
        df, keys, [F.desc_nulls_last(name) for name in version_cols]
    )
