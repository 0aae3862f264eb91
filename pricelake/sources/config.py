"""Source configuration: one JSON object per source, or one settings file for a whole lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.requests import MATRIX, RECORD
from pricelake.operators.responses import RetryPolicy
from pricelake.runtime import configure
from pricelake.schemas import SOURCE_COLUMNS, ddl

# Schema of the settings file's top-level blocks, and the defaults for omitted retry settings.
_SETTINGS_BLOCKS = {
    "api_source": "map<string, string>",
    "data_warehouse": "struct<bronze_table string, silver_table string, gold_table string>",
    "pipeline_settings": "struct<retry_attempts int, retry_delay_seconds double>",
}
_FALLBACK_RETRY_POLICY = RetryPolicy(attempts=3, delay_seconds=5.0)


@dataclass(frozen=True)
class Settings:
    """Parsed contents of a settings file. ``tables`` holds the arguments for ``Lake.at``."""

    catalog: DataFrame
    tables: dict[str, str]
    policy: RetryPolicy


def write_source_files(catalog: DataFrame, config_dir: str) -> None:
    """Write a catalog to a new directory as JSON files with one source per line."""
    catalog.select(*SOURCE_COLUMNS).write.json(config_dir)


def read_source_files(spark: SparkSession, config_dir: str) -> DataFrame:
    """Read a catalog from JSON files with one source per line.

    A field of the wrong type is parsed as null, so it affects only its own source. Records
    without a ``source_name`` are dropped.
    """
    sources = configure(spark).read.schema(ddl(SOURCE_COLUMNS)).json(config_dir)
    return sources.filter("source_name is not null")


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Read the sources, table names and retry policy from a single JSON file.

    A missing ``provider`` is inferred from the source's endpoint. Unknown fields are ignored,
    and a source field of the wrong type affects only that source.
    """
    reader = configure(spark).read.schema(ddl(_SETTINGS_BLOCKS))
    settings_df = reader.json(path, multiLine=True, mode="FAILFAST")
    settings_row = settings_df.selectExpr(
        "api_source is not null as has_sources",
        "data_warehouse.*",
        "pipeline_settings.*",
    ).first()
    if settings_row is None or not settings_row.has_sources:
        raise ValueError(f"{path} has no api_source block")
    tables = {
        layer: settings_row[f"{layer}_table"] for layer in ("bronze", "silver", "gold")
    }
    if not all(tables.values()):
        raise ValueError(
            f"{path} must name all three tables in its data_warehouse block"
        )

    inferred_provider = F.when(
        F.col("endpoints.simple_price").isNotNull(), MATRIX
    ).when(F.col("endpoints.assets").isNotNull(), RECORD)
    catalog = (
        settings_df.select(F.explode("api_source").alias("name", "source"))
        .withColumn("source", F.from_json("source", ddl(SOURCE_COLUMNS)))
        .select("name", "source.*")
        .withColumn("source_name", F.col("name"))
        .withColumn("provider", F.coalesce("provider", inferred_provider))
        .drop("name")
    )
    attempts = settings_row.retry_attempts
    delay = settings_row.retry_delay_seconds
    policy = RetryPolicy(
        _FALLBACK_RETRY_POLICY.attempts if attempts is None else attempts,
        _FALLBACK_RETRY_POLICY.delay_seconds if delay is None else delay,
    )
    return Settings(catalog, tables, policy)
