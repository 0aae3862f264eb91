"""Export the gold table as monthly CSV partitions for external consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.schemas import METRIC_COLUMNS, SERIES_KEY, ddl

# Escape quotes by doubling them (RFC 4180), and preserve whitespace and line endings in values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_monthly_csv(gold_df: DataFrame, path: str) -> None:
    """Write gold metrics as CSV, partitioned by ``export_month=YYYY-MM``.

    Only the months present in ``gold_df`` are overwritten. Large months are split across multiple
    files, because a multiline CSV file is not splittable and must be read by a single task.
    """
    # Cast to string so that the CSV writer avoids scientific notation (5E-10) for small prices.
    string_columns = [
        F.col(name).try_cast("string").alias(name) for name in METRIC_COLUMNS
    ]
    (
        gold_df.select(
            *string_columns,
            F.date_format("metric_date", "yyyy-MM").alias("export_month")
        )
        .hint("rebalance", "export_month")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS)
        .partitionBy("export_month")
        .csv(path)
    )


def read_monthly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with the gold schema plus the ``export_month`` partition column."""
    schema = ddl({**METRIC_COLUMNS, "export_month": "string"})
    reader = spark.read.schema(schema).options(
        multiLine="true", mode="FAILFAST", **_CSV_OPTIONS
    )
    # Spark reads empty strings as null. IDs are never null, so restore them to empty strings.
    return reader.csv(path).fillna("", subset=list(SERIES_KEY))
