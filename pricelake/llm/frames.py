"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.runtime import configure, materialize

_DEFAULT_SPARK_CONF = {
    # Python tasks allocate arrays roughly 40 times the size of the text in a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Every step ends by writing a table, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_LOT_BITS = 16


def with_session_defaults(rows: DataFrame) -> DataFrame:
    """Apply default Spark settings without overriding the session's own, and return ``rows``."""
    conf = configure(rows.sparkSession).conf
    for name, default in _DEFAULT_SPARK_CONF.items():
        conf.set(name, conf.get(name, default))
    return rows


def pack_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    columns = [column.alias(name) for name, column in extra_columns.items()]
    return with_session_defaults(rows).select(F.struct("*").alias("row"), *columns)


def unpack_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``pack_columns`` and keep ``result_columns``, replacing columns of the same name."""
    added = {name.lower(): F.col(name) for name in result_columns}
    original_columns = [
        added.pop(name.lower(), F.col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*original_columns, *added.values())


def compute_once(column: Column) -> Column:
    """Wrap ``column`` in a generator so the optimizer cannot inline it into downstream operators."""
    return F.explode(F.array(column))


def with_copy_number(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` and add ``copy``, a 0-based row number per value of the struct ``key``.

    Rows are numbered in buckets of bounded size, however skewed the key is.
    """
    bucket = F.shiftright(F.monotonically_increasing_id(), _LOT_BITS)
    bucketed = materialize(rows.withColumn("lot", bucket))
    if bucketed.groupBy(key).count().filter("count > 1").isEmpty():
        return bucketed.drop("lot").withColumn("copy", F.lit(0).cast("long"))

    preceding_rows = F.sum("count").over(
        Window.partitionBy(key).orderBy("lot")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(key, "lot")
        .count()
        .select(key, "lot", preceding_rows.alias("earlier"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "lot").orderBy("lot")) - 1
    )
    numbered = bucketed.join(offsets, [key, "lot"]).withColumn(
        "copy", F.col("earlier") + index_in_bucket
    )
    return materialize(numbered.drop("lot", "earlier"))
