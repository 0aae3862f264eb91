"""Keyed, partitioned Parquet tables with idempotent upserts."""

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import files, runtime
from pricelake.operators.ranking import keep_latest_version
from pricelake.runtime import broadcast_if_small, configure, materialize, total_bytes
from pricelake.schemas import TableSpec, ddl

DEFAULT_SLICES = 24

Partition = date | int


class ConstraintError(ValueError):
    """Raised when rows violate the target table's constraints."""


class TableReader:
    """Reads Parquet data with a table's schema in place, regardless of directory layout."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        if not location:
            raise ValueError(f"the location of the {spec.name} table is missing")
        self.spark = configure(spark)
        self.location = str(location).rstrip("/")
        self.spec = spec

    def partitions(self) -> list[Partition]:
        """List the non-empty date partitions in ascending order."""
        partition_rows = self.read().select(self.partition_value()).distinct().collect()
        return sorted(row[0] for row in partition_rows)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given date partitions, or the whole table by default."""
        df = self.spark.read.schema(ddl(self.spec.columns)).parquet(self.location)
        if partitions is None:
            return df
        return df.filter(self.partition_value().isin(sorted(partitions)))

    def partition_value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.expr(self.spec.partition_rule or self.spec.partition)


class _ValidatedBatch(NamedTuple):
    """A validated batch and the statistics collected during the validation pass."""

    rows: DataFrame
    counts: dict[Partition, int]
    key_bytes: int
    # Maps each affected partition directory to whether it receives any rows other than deletes.
    folders: dict[str, bool]
    # The minimum version per affected directory, as a string. None if any row has a null version.
    lowest_versions: set[str | None]


class Table(TableReader):
    """A Parquet table with one row per key and one directory per partition or slice (subpartition).

    A write creates the table if needed, and reads and overwrites only the affected directories.
    New files are staged and committed after every task has succeeded, so lost executors and failed
    jobs leave the table unchanged. If the application is killed during the commit, ``read`` sees
    the complete write and the next writer finishes committing it. Concurrent writers are not
    supported.

    ``slices`` is the number of slices per day, or of buckets if the table is not partitioned by
    date. It is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        slices: int = DEFAULT_SLICES,
    ):
        super().__init__(spark, location, spec)
        if set(self.location) & set("*?[]{}\\"):
            raise ValueError(
                f"{location} would be read as a pattern, so it cannot hold a table"
            )
        if slices < 1:
            raise ValueError(f"a table needs at least one slice, not {slices}")
        self.slices = slices

    def create(self) -> None:
        """Prepare for writing: create the table if needed, or recover any interrupted write.

        Raises an error if the directory holds something other than this table.
        """
        spark = self.spark
        if files.exists(spark, self._layout_file) or files.glob_paths(
            spark, f"{self.location}/*"
        ):
            self._load_layout()
            self._finish_interrupted_writes()
        else:
            layout = {"schema": ddl(self.spec.stored_columns), "slices": self.slices}
            files.write_text(spark, self._layout_file, json.dumps(layout))

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``. Call again to discover new partitions."""
        self.create()
        location = self.location.replace("'", "\\'")
        partition_columns = ", ".join(self.spec.folder_columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({ddl(self.spec.stored_columns)})"
            f" USING parquet PARTITIONED BY ({partition_columns}) LOCATION '{location}'",
            {"name": name},
        )
        self.spark.catalog.recoverPartitions(name)

    def partitions(self) -> list[Partition]:
        """List the stored partitions in ascending order."""
        parse = date.fromisoformat if self.spec.partition_type == "date" else int
        partition_dirs = self._locate([f"{self.spec.partition}=*"])
        return sorted(
            parse(directory.rpartition("=")[2]) for directory in partition_dirs
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others."""
        partition_values = {"*"} if partitions is None else set(partitions)
        patterns = [
            self._folder({self.spec.partition: value}) for value in partition_values
        ]
        return self._scan(self._locate(patterns)).selectExpr(*self.spec.columns)

    def partition_value(self) -> Column:
        return F.expr(
            (self.spec.partition_rule or self.spec.partition).format(slices=self.slices)
        )

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the constraints and read the partitions or slices it affects."""
        affected_dirs = self._inspect(df, F.lit(False)).folders
        return self._scan(self._locate(affected_dirs)).selectExpr(*self.spec.columns)

    def only_touched(self, df: DataFrame, by: DataFrame) -> DataFrame:
        """Filter ``df`` to the partitions or slices present in ``by``."""
        self._load_layout()
        join_keys = list(self.spec.folder_columns)
        # Safe to broadcast: the row count is bounded by the number of dates and slices.
        partitions_df = F.broadcast(
            self._with_stored_columns(by).select(*join_keys).distinct()
        )
        return (
            self._with_stored_columns(df)
            .join(partitions_df, join_keys, "semi")
            .select(*df.columns)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions or slices present in ``df`` with its rows."""
        self.create()
        self._write(self._with_stored_columns(df))

    def upsert(
        self,
        df: DataFrame,
        last_by: Sequence[str] = (),
        withdrawn: Column | None = None,
    ) -> dict[Partition, int]:
        """Upsert ``df`` by key and return its row count per partition.

        If ``df`` can contain duplicate keys, pass ``last_by`` to keep the row with the highest
        values in those columns. Rows matching the ``withdrawn`` condition are treated as deletes.
        ``df`` is evaluated more than once, so materialize it if it is expensive to compute.
        """
        withdrawn = F.lit(False) if withdrawn is None else withdrawn
        batch = self._inspect(df, withdrawn)
        if not batch.counts:
            return {}
        existing_dirs = self._locate(batch.folders)
        unchanged_df = self._join_keys(
            self._scan(existing_dirs), batch, "left_anti", repeated=bool(last_by)
        )
        dirs_to_clear = {
            directory for directory in existing_dirs if not batch.folders[directory]
        }
        if dirs_to_clear:
            non_empty_partitions = (
                unchanged_df.select(*self.spec.folder_columns).distinct().collect()
            )
            dirs_to_clear.difference_update(map(self._folder_of, non_empty_partitions))

        updates_df = (
            keep_latest_version(batch.rows, self.spec.key, last_by)
            if last_by
            else batch.rows
        )
        self._write(
            unchanged_df.unionByName(
                updates_df.filter(~withdrawn), allowMissingColumns=True
            )
        )
        # Dynamic partition overwrite skips directories that receive no rows, so clear them here.
        for directory in dirs_to_clear:
            empty_df = self._scan({}).drop(*self.spec.folder_columns)
            empty_df.write.mode("overwrite").parquet(f"{self.location}/{directory}")
        return batch.counts

    def withdraw(self, df: DataFrame) -> dict[Partition, int]:
        """Delete the keys in ``df`` from the table and return the input row count per partition."""
        return self.upsert(df.select(*self.spec.key), withdrawn=F.lit(True))

    def merge(self, df: DataFrame, newest_by: Sequence[str]) -> dict[Partition, int]:
        """Like ``upsert``, but replace a row only if the incoming ``newest_by`` value is higher.

        The merge is idempotent and independent of arrival order. Conflicts are resolved using only
        the stored keys and versions, and unchanged directories are not rewritten. The comparison is
        skipped if the whole batch is newer than every row in the affected directories.
        """
        version_columns = [name for name in newest_by if name in self.spec.columns]
        batch = self._inspect(df, F.lit(False), version_columns[0])
        if not batch.counts:
            return {}
        latest_df = keep_latest_version(batch.rows, self.spec.key, newest_by)
        existing_df = self._scan(self._locate(batch.folders))
        candidates_df = self._possible_rivals(existing_df, batch, version_columns[0])
        # An extra pass for the batch keys is only worthwhile if it avoids shuffling existing rows.
        can_broadcast_keys = batch.key_bytes <= runtime.BROADCAST_LIMIT_BYTES
        if not candidates_df.isEmpty():
            if can_broadcast_keys:
                candidates_df = self._join_keys(
                    candidates_df, batch, "left_semi", repeated=True
                )
            version = F.struct(*version_columns)
            candidates_df = candidates_df.select(
                *self._other_keys(), version.alias("other_version")
            )
            is_outdated = self._same_key() & (F.col("other_version") >= version)
            self.upsert(
                materialize(latest_df.join(candidates_df, is_outdated, "left_anti"))
            )
        elif can_broadcast_keys:
            unchanged_df = self._join_keys(
                existing_df, batch, "left_anti", repeated=True
            )
            self._write(unchanged_df.unionByName(latest_df, allowMissingColumns=True))
        else:
            self._write(self._overlay(existing_df, latest_df))
        return batch.counts

    @property
    def _layout_file(self) -> str:
        return f"{self.location}/_layout.json"

    def _load_layout(self) -> None:
        if not files.exists(self.spark, self._layout_file):
            raise FileNotFoundError(
                f"there is no {self.spec.name} table at {self.location}"
            )
        layout = json.loads(files.read_text(self.spark, self._layout_file))
        if (schema := layout["schema"]) != ddl(self.spec.stored_columns):
            raise ValueError(
                f"{self.location} is not a {self.spec.name} table; it has {schema}"
            )
        self.slices = layout["slices"]

    def _folder(self, values: dict) -> str:
        """Build a relative partition path, using a wildcard for each missing partition value."""
        return "/".join(
            f"{name}={values.get(name, '*')}" for name in self.spec.folder_columns
        )

    def _folder_of(self, row: Row) -> str:
        return self._folder(row.asDict())

    def _matching(self, root: str, patterns: Collection[str]) -> dict[str, str]:
        if not patterns:
            return {}
        paths = files.glob_paths(self.spark, f"{root}/{{{','.join(patterns)}}}")
        return {path[path.rindex(f"{self.spec.partition}=") :]: root for path in paths}

    def _locate(self, patterns: Collection[str]) -> dict[str, str]:
        """Map each matching directory to the table or staging root that holds its current files."""
        self._load_layout()
        root_by_dir = {}
        for root in [self.location, *self._interrupted_writes()]:
            root_by_dir |= self._matching(root, patterns)
        return root_by_dir

    def _interrupted_writes(self) -> list[str]:
        """List the staging directories of fully staged writes whose commit was interrupted."""
        success_markers = files.glob_paths(
            self.spark, f"{self.location}/.spark-staging-*/_SUCCESS"
        )
        staging_roots = [marker.removesuffix("/_SUCCESS") for marker in success_markers]
        return [
            root
            for root in staging_roots
            if not files.exists(self.spark, f"{root}/_FINISHED")
        ]

    def _finish_interrupted_writes(self) -> None:
        for root in self._interrupted_writes():
            self._write(self._scan(self._matching(root, [self._folder({})])))
            files.write_text(self.spark, f"{root}/_FINISHED", "")

    def _scan(self, root_by_dir: dict[str, str]) -> DataFrame:
        schema = ddl(self.spec.stored_columns)
        paths_by_root = defaultdict(list)
        for directory, root in root_by_dir.items():
            paths_by_root[root].append(f"{root}/{directory}")
        scans = [
            self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
            for root, paths in paths_by_root.items()
        ]
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins on it.
        return reduce(
            DataFrame.union,
            scans or [self.spark.read.schema(schema).parquet().limit(0)],
        )

    def _other_keys(self) -> list[Column]:
        return [F.expr(f"{name} as other_{name}") for name in self.spec.key]

    def _same_key(self) -> Column:
        operators = {
            name: "<=>" if name in self.spec.optional else "=" for name in self.spec.key
        }
        return F.expr(
            " and ".join(f"{name} {op} other_{name}" for name, op in operators.items())
        )

    def _join_keys(
        self, existing_df: DataFrame, batch: _ValidatedBatch, how: str, repeated: bool
    ) -> DataFrame:
        keys_df = batch.rows.select(*self._other_keys())
        keys_df = broadcast_if_small(
            keys_df.distinct() if repeated else keys_df, batch.key_bytes
        )
        return existing_df.join(keys_df, self._same_key(), how)

    def _possible_rivals(
        self, existing_df: DataFrame, batch: _ValidatedBatch, version_col: str
    ) -> DataFrame:
        """Filter out existing rows older than the whole batch. The filter enables file skipping."""
        if None in batch.lowest_versions:
            return existing_df
        min_versions = F.lit(sorted(batch.lowest_versions)).cast(
            f"array<{self.spec.columns[version_col]}>"
        )
        return existing_df.filter(F.col(version_col) >= F.array_min(min_versions))

    def _overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df`` (one row per key) into ``existing_df`` with one full outer join."""
        key = self.spec.key
        columns = self.spec.stored_columns
        prefixed_df = updates_df.selectExpr(
            "true as is_new", *[f"{name} as other_{name}" for name in columns]
        )
        # ``replace_partitions`` can write duplicate keys. One update replaces all the duplicates.
        row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
        return (
            existing_df.withColumn("copy_no", row_number)
            .join(prefixed_df, self._same_key(), "full")
            .filter("is_new is null or copy_no is null or copy_no = 1")
            .selectExpr(
                *[f"if(is_new, other_{name}, {name}) as {name}" for name in columns]
            )
        )

    def _with_stored_columns(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema, fill missing columns with null and add partition columns."""
        spec, input_columns = self.spec, df.columns
        cast_exprs = [
            f"cast({name if name in input_columns else 'null'} as {data_type}) as {name}"
            for name, data_type in spec.columns.items()
        ]
        extra_columns = [
            f"`{name}`" for name in input_columns if name not in spec.columns
        ]
        partition_exprs = {spec.partition: self.partition_value()}
        if spec.slice_rule:
            partition_exprs["day_slice"] = F.expr(
                spec.slice_rule.format(slices=self.slices)
            )
        return df.selectExpr(*cast_exprs, *extra_columns).withColumns(partition_exprs)

    def _inspect(
        self, df: DataFrame, withdrawn: Column, version_col: str | None = None
    ) -> _ValidatedBatch:
        """Validate constraints, count rows per partition and measure key size in a single pass.

        If ``version_col`` is given, the same pass finds its minimum for each partition directory.
        """
        self.create()
        spec = self.spec
        df = self._with_stored_columns(df)
        constraint_sql = " and ".join(spec.constraints)
        min_version_sql = (
            f"if(count({version_col}) = count(*), min({version_col}), null)"
            if version_col
            else "null"
        )
        partition_stats = (
            df.groupBy(*spec.folder_columns)
            .agg(
                F.count("*").alias("row_count"),
                F.bool_or(~withdrawn).alias("gains"),
                F.count_if(~(F.expr(constraint_sql) | withdrawn)).alias("unfit"),
                total_bytes(df, spec.key).alias("key_bytes"),
                F.expr(min_version_sql).cast("string").alias("lowest_version"),
            )
            .collect()
        )
        if invalid_count := sum(row.unfit for row in partition_stats):
            raise ConstraintError(
                f"{invalid_count} rows for the {spec.name} table break: {constraint_sql}"
            )
        counts = Counter()
        for row in partition_stats:
            counts[row[0]] += row.row_count
        affected_dirs = {self._folder_of(row): row.gains for row in partition_stats}
        key_bytes = sum(row.key_bytes for row in partition_stats)
        min_versions = {row.lowest_version for row in partition_stats}
        return _ValidatedBatch(df, dict(counts), key_bytes, affected_dirs, min_versions)

    def _write(self, df: DataFrame) -> None:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        (
            df.selectExpr(*self.spec.stored_columns)
            .hint("rebalance", *self.spec.folder_columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.spec.folder_columns)
            .parquet(self.location)
        )
