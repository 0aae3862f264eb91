"""Readers for datasets: directories with one ``<table>.parquet`` path per input table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricelake import files, schemas
from pricelake.runtime import configure, new_scratch_path, run_concurrently
from pricelake.sources.lake import Lake
from pricelake.sources.landing import read_landing
from pricelake.sources.tables import TableReader

TABLES = {
    "source_catalog": schemas.SOURCE_COLUMNS,
    "api_responses": schemas.ATTEMPT_COLUMNS,
    "landed_payloads": schemas.DELIVERY_COLUMNS,
    "bronze_payloads": schemas.PAYLOAD_COLUMNS,
    "price_updates": schemas.UPDATE_COLUMNS,
    "silver_prices": schemas.QUOTE_COLUMNS,
    "gold_metrics": schemas.METRIC_COLUMNS,
    "quote_reviews": schemas.VERDICT_COLUMNS,
}

_LAYER_TABLES = {
    "bronze": "bronze_payloads",
    "silver": "silver_prices",
    "gold": "gold_metrics",
}

# For a month of quotes, this gives slices of about 128 MB, capped at one slice per minute.
_SILVER_BYTES_PER_SLICE = 4 * 1024**3
_MAX_SLICES = 1440


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    reader = configure(spark).read.schema(schemas.ddl(TABLES[name]))
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset as a stream."""
    # File streams need a directory or a glob. The braces make a glob that also matches a file.
    return read_landing(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])


def scratch_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Return an empty lake in a new scratch directory, with a slice count sized to the dataset."""
    silver_path = f"{data_dir}/silver_prices.parquet"
    size_bytes = (
        files.get_size_bytes(spark, silver_path)
        if files.exists(spark, silver_path)
        else 0
    )
    slices = min(1 + size_bytes // _SILVER_BYTES_PER_SLICE, _MAX_SLICES)
    return Lake.at(spark, new_scratch_path(spark, "lake"), slices=slices)


def working_copy(spark: SparkSession, data_dir: str, *writable_layers: str) -> Lake:
    """Open a dataset's layers as a lake that jobs can run on without modifying the dataset.

    ``writable_layers`` are copied to a new scratch directory; the others are read in place.
    """
    lake = scratch_lake(spark, data_dir)
    source_readers = {
        layer: TableReader(
            spark, f"{data_dir}/{name}.parquet", getattr(lake, layer).spec
        )
        for layer, name in _LAYER_TABLES.items()
    }
    copy_tasks = [
        partial(
            getattr(lake, layer).replace_partitions, source_readers.pop(layer).read()
        )
        for layer in writable_layers
    ]
    run_concurrently(spark, *copy_tasks)
    return replace(lake, **source_readers)
