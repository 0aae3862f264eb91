"""Streaming reader for append-only landing directories."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pricelake.runtime import configure
from pricelake.schemas import ddl


def read_landing(
    spark: SparkSession,
    location: str,
    columns: Mapping[str, str],
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from an append-only directory, at most ``max_files`` per micro-batch."""
    reader = configure(spark).readStream.schema(ddl(columns))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(location)
