"""Replay a stored table through a streaming job, for backfills and for testing against historical data."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wickwatch.functions.columns import first_match, is_true
from wickwatch.functions.numeric import GIGABYTE, MEGABYTE
from wickwatch.operators.sizing import estimated_bytes
from wickwatch.session import default_settings
from wickwatch.sources import files
from wickwatch.sources.loads import split_loads
from wickwatch.sources.sinks import OutputFolder
from wickwatch.sources.tables import SCHEMAS, read_table, table_path

# Builds a query from an input stream and an output folder. The caller sets the trigger and starts the query.
StreamingJob = Callable[[DataFrame, OutputFolder], DataStreamWriter]

# Target maximum input size per micro-batch, and in total per state partition.
BATCH_BYTES = 64 * GIGABYTE
STATE_PARTITION_BYTES = 256 * MEGABYTE
MIN_STATE_PARTITIONS = 4

_HEAP_STATE_INPUT_BYTES = 128 * MEGABYTE
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from a folder, using an input table's declared schema."""
    return _read_file_stream(spark, folder, SCHEMAS[table])


def replay(
    job: StreamingJob,
    input_dir: str,
    table: str,
    arrival_col: str,
    output: OutputFolder,
    loads: int,
    columns: Sequence[str] = ("*",),
) -> None:
    """Replay a table in roughly `loads` or more micro-batches. The job must tolerate unordered and duplicate rows.

    Files are streamed in place unless there are fewer than `loads`, in which case `columns` are staged and split by
    `arrival_col`. Rerunning with the same output folder resumes the replay and picks up new data.
    """
    spark = output.spark
    rows = read_table(spark, input_dir, table)
    marker_path = output.path_of("_replay", "source")
    source = files.read_marker(spark, marker_path)
    if not source:
        source = "table" if len(rows.inputFiles()) >= max(loads, 2) else "staged"
        files.write_marker(spark, marker_path, source)
    if source == "staged":
        _replay_staged(
            job, rows.select(*columns), arrival_col, output, loads, in_order=False
        )
        return
    reader = spark.readStream.schema(SCHEMAS[table])
    reader = reader.option(
        "maxBytesPerTrigger",
        max(1, estimated_bytes(rows) // _estimate_load_count(rows, loads)),
    )
    with _managed_query(
        job, reader.parquet(table_path(input_dir, table)), rows, output
    ) as query:
        query.processAllAvailable()


def replay_in_order(
    job: StreamingJob,
    rows: DataFrame,
    arrival_col: str,
    output: OutputFolder,
    loads: int,
) -> None:
    """Replay stored rows through a job in `arrival_col` order, as `loads` or more micro-batches.

    Rerunning with the same output folder resumes the replay and picks up new rows. Raises `ValueError` if previously
    replayed rows have changed, since they can no longer be delivered in order.
    """
    _replay_staged(job, rows, arrival_col, output, loads, in_order=True)


def _replay_staged(
    job: StreamingJob,
    rows: DataFrame,
    arrival_col: str,
    output: OutputFolder,
    loads: int,
    in_order: bool,
) -> None:
    """Stage new rows partitioned by load, then move the partitions into the stream's source directory one at a time."""
    spark = output.spark
    source_dir = output.path_of("_replay", "inbox")
    staging_count = _stage_new_rows(rows, arrival_col, output, loads, in_order)
    files.make_folder(spark, source_dir)
    with _managed_query(
        job, _read_file_stream(spark, source_dir, rows.schema), rows, output
    ) as query:
        query.processAllAvailable()
        for staging_id in range(staging_count):
            staging_dir = output.path_of("_replay", f"staged-{staging_id}")
            partition_names = [
                name
                for name in files.list_names(spark, staging_dir)
                if name.startswith("load=")
            ]
            for load in sorted(
                int(name.removeprefix("load=")) for name in partition_names
            ):
                files.move(
                    spark,
                    files.join_path(staging_dir, f"load={load}"),
                    files.join_path(source_dir, f"{staging_id}-{load}"),
                )
                query.processAllAvailable()


def _stage_new_rows(
    rows: DataFrame, arrival_col: str, output: OutputFolder, loads: int, in_order: bool
) -> int:
    """Stage rows not covered by earlier calls and return the total number of staging directories.

    A marker file stores the `arrival_col` high-water mark and a checksum of the rows up to it, to detect changes.
    """
    marker_path = output.path_of("_replay", "progress")
    staging_count, high_water_mark, saved_checksum = json.loads(
        files.read_marker(output.spark, marker_path) or "[0, null, null]"
    )
    is_staged = is_true(
        col(arrival_col) <= lit(high_water_mark).cast(rows.schema[arrival_col].dataType)
    )
    summary = rows.select(
        F.max(arrival_col).cast("string"), _checksum(is_staged), _checksum(lit(True))
    )
    max_arrival, staged_checksum, full_checksum = summary.first()
    if full_checksum == saved_checksum:
        return staging_count
    if staged_checksum != saved_checksum and in_order:
        raise ValueError(
            f"rows with {arrival_col} up to {high_water_mark} changed after their replay; use a new output folder"
        )
    pending_df = rows.filter(~is_staged) if staged_checksum == saved_checksum else rows
    load = first_match(
        dict(
            enumerate(
                split_loads(
                    pending_df, arrival_col, _estimate_load_count(pending_df, loads)
                )
            )
        )
    )
    writer = (
        pending_df.withColumn("load", load).write.mode("overwrite").partitionBy("load")
    )
    writer.parquet(output.path_of("_replay", f"staged-{staging_count}"))
    files.write_marker(
        output.spark,
        marker_path,
        json.dumps([staging_count + 1, max_arrival, full_checksum]),
    )
    return staging_count + 1


def _checksum(condition: Column) -> Column:
    return F.sum(
        when(condition, xxhash64(struct("*").cast("string")).cast("decimal(28,0)"))
    ).cast("string")


def _estimate_load_count(rows: DataFrame, min_loads: int) -> int:
    return max(min_loads, math.ceil(estimated_bytes(rows) / BATCH_BYTES))


def _read_file_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


@contextmanager
def _managed_query(
    job: StreamingJob, stream: DataFrame, rows: DataFrame, output: OutputFolder
) -> Iterator[StreamingQuery]:
    """Start the job with its state store configured for the size of `rows`, and stop it when the context exits.

    The checkpoint fixes the partition count and each partition writes files per batch, so the count scales with input
    size. State that might exceed the heap uses RocksDB. Explicit session settings take precedence.
    """
    input_bytes = estimated_bytes(rows)
    spark_conf = {
        "spark.sql.shuffle.partitions": str(
            MIN_STATE_PARTITIONS + input_bytes // STATE_PARTITION_BYTES
        )
    }
    if input_bytes > _HEAP_STATE_INPUT_BYTES:
        spark_conf["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB_PROVIDER
    with default_settings(output.spark, spark_conf):
        query = job(stream, output).start()
    try:
        yield query
    finally:
        query.stop()
