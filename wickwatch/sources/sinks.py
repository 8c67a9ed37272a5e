"""Plain Parquet output tables, with write operations for idempotent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, pmod, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from wickwatch.functions.clock import date_of, format_hour
from wickwatch.operators.sizing import is_small, repartition_if_small
from wickwatch.sources import files


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the expression that computes it.

    Set `gather` when each task holds rows for many partitions. This shuffles rows by partition before writing
    to avoid small files; adaptive query execution splits any partition that is too large for one task.
    """

    name: str
    value: Column
    gather: bool = False


def partition_by_date(ts_col: str, gather: bool = False) -> Partitioning:
    """Partition by the date of a timestamp column."""
    return Partitioning("date", date_of(ts_col), gather)


def partition_by_hour(ts_col: str) -> Partitioning:
    """Partition hourly on a timestamp column."""
    return Partitioning("hour", format_hour(ts_col, "T"), gather=True)


def partition_by_hash(column: str, buckets: int) -> Partitioning:
    """Partition into a fixed number of buckets by the hash of a column."""
    return Partitioning("bucket", pmod(xxhash64(column), buckets), gather=True)


def partition_by_column(column: str) -> Partitioning:
    """Partition by a low-cardinality column."""
    return Partitioning(column, col(column))


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None

    def exists(self) -> bool:
        """Check whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def read(self, like: DataFrame) -> DataFrame:
        """Read the table with the schema of `like`. Return an empty DataFrame if the table does not exist."""
        return self._scan(like).select(*like.columns)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table with `rows`, and read the table back."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)
        return self.read(rows)

    def overwrite_partitions(self, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `rows`, and read the table back."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        return self.read(rows)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows`, and read the table back. The caller must ensure the rows are new."""
        self._writer(rows).mode("append").parquet(self.path)
        return self.read(rows)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append rows whose key is not in the table, and read the table back. Keys must not change partition."""
        if not self.exists():
            return self.append(rows)
        return self.append(_anti_join(rows, self.partitions_of(rows), keys))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `rows` by key, and read the table back.

        Keys must not change partition. Only the partitions present in `rows` are rewritten.
        """
        self._recover(rows)
        if not self.exists():
            return self.overwrite(rows)
        with cached(rows):
            self.merge(
                rows,
                lambda existing_df: _anti_join(existing_df, rows, keys).unionByName(
                    rows
                ),
            )
        return self.read(rows)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in `rows` by applying `merge_fn` to their existing rows. Others are not read."""
        self._recover(rows)
        if self.exists():
            self.replace_partitions(merge_fn(self.partitions_of(rows)))
        else:
            self.overwrite(merge_fn(rows.limit(0)))

    def replace_groups(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert groups that may move between partitions, rewriting both their old and new partitions."""
        self._recover(rows)
        if not self.exists():
            return self.overwrite(rows)
        with cached(rows):
            matched_df = self.read(rows).join(
                rows.select(*keys).distinct(), list(keys), "left_semi"
            )
            affected_partitions = self.partition_names(rows.unionByName(matched_df))
            unmatched_df = _anti_join(
                self._named_partitions(rows, affected_partitions), rows, keys
            )
            return self.replace_partitions(
                rows.unionByName(unmatched_df), affected_partitions
            )

    def replace_partitions(
        self, rows: DataFrame, partitions: Sequence[str] = ()
    ) -> DataFrame:
        """Like `overwrite_partitions`, but `rows` may come from this table, and listed `partitions` with no rows are cleared.

        Overwrites are not atomic: an interruption could lose existing rows that cannot be rebuilt from the input.
        Rows are therefore staged first, and a status marker records when the staged copy is authoritative.
        """
        self._recover(rows)
        if not self.exists():
            return self.overwrite(rows)
        rows.write.mode("overwrite").parquet(f"{self.path}.staged")
        files.write_marker(
            self.spark, f"{self.path}.status", " ".join([*partitions, "publishing"])
        )
        self._recover(rows)
        return self.read(rows)

    def partition_names(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of `rows` as strings."""
        return [
            name
            for (name,) in rows.select(self.partitioning.value.cast("string"))
            .distinct()
            .collect()
        ]

    def partitions_of(
        self, rows: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Read existing rows from the partitions present in `rows`, using the schema of `like` (default: `rows`)."""
        like = rows if like is None else like
        if self.partitioning and self.exists():
            return self._named_partitions(like, self.partition_names(rows))
        return self.read(like)

    def _recover(self, like: DataFrame) -> None:
        """If the status marker shows a pending write, publish the staged rows and clear the staging folder."""
        *partitions, status = files.read_marker(
            self.spark, f"{self.path}.status"
        ).split(" ")
        if status != "publishing":
            return
        reader = self.spark.read.schema(like.schema)
        staged_df = reader.parquet(f"{self.path}.staged")
        empty_writer = reader.parquet().write.mode("overwrite")
        self.overwrite_partitions(staged_df)
        for partition in (
            set(partitions).difference(self.partition_names(staged_df))
            if partitions
            else ()
        ):
            empty_writer.parquet(
                files.join_path(self.path, f"{self.partitioning.name}={partition}")
            )
        files.write_marker(self.spark, f"{self.path}.status", "published")
        empty_writer.parquet(f"{self.path}.staged")

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.partitioning.name, self.partitioning.value)
            if self.partitioning
            else rows
        )

    def _scan(self, like: DataFrame) -> DataFrame:
        return _read_or_empty(self.spark, self.path, self._with_partition(like).schema)

    def _named_partitions(
        self, like: DataFrame, partitions: Sequence[str]
    ) -> DataFrame:
        return (
            self._scan(like)
            .filter(col(self.partitioning.name).cast("string").isin(*partitions))
            .select(*like.columns)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.partitioning:
            return rows.write
        rows = self._with_partition(rows)
        partition_col = self.partitioning.name
        if self.partitioning.gather:
            rows = (
                repartition_if_small(rows, partition_col)
                if is_small(rows)
                else rows.hint("rebalance", partition_col)
            )
        return rows.write.partitionBy(partition_col)


class OutputFolder:
    """A job's output folder. Each table gets its own subfolder; other contents are left untouched.

    Without a path, output goes to a temporary location under the shared folder until the application ends.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path) if path else files.create_scratch_folder(spark)

    def path_of(self, *names: str) -> str:
        """Build a path under this folder."""
        return files.join_path(self.path, *names)

    def table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> ParquetTable:
        """Return a handle to a table in this folder. The table need not exist yet."""
        return ParquetTable(self.spark, self.path_of(name), partitioning)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the columns in `schema` from a table. Return an empty DataFrame if the table does not exist."""
        rows = _read_or_empty(self.spark, self.path_of(name), schema)
        return rows.select(*StructType.fromDDL(schema).names)

    def write_json(self, name: str, rows: DataFrame) -> None:
        """Write `rows` in JSON Lines format."""
        self.write_lines(name, rows.select(to_json_string(struct("*"))))

    def write_lines(self, name: str, lines: DataFrame) -> None:
        """Write a single string column as text files, overwriting the target folder."""
        lines.write.mode("overwrite").text(self.path_of(name))


def to_json_string(value: Column) -> Column:
    """Serialise to JSON, preserving null fields and microsecond timestamp precision."""
    return to_json(
        value,
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing a temporary table to the shared folder, which survives executor loss."""
    return OutputFolder(rows.sparkSession).table("rows").overwrite(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that feeds several outputs until the block exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.join(other_df.select(*keys).distinct(), list(keys), "left_anti").select(
        *rows.columns
    )


def _read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )
