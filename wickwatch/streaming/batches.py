"""Shared streaming utilities: deduplication and idempotent writes of results and state.

On restart, Spark retries the uncommitted micro-batch with the same batch ID and rows. Writes are keyed
by that ID and overwrite earlier attempts, so a retry neither loses nor duplicates data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wickwatch.functions.clock import to_instant
from wickwatch.sources import files
from wickwatch.sources.sinks import OutputFolder, Partitioning, ParquetTable

EVENT_TIME = "event_time"


def deduplicate_stream(
    stream: DataFrame, key: str, time_col: Column | str, max_lateness: str | None
) -> DataFrame:
    """Deduplicate a stream by `key` and event time, adding `time_col` as the `EVENT_TIME` column.

    By default there is no watermark, so late rows are kept and state is unbounded. A `max_lateness` such as
    "2 hours" sets a watermark that bounds all downstream state but drops rows that arrive later than that.
    """
    timestamped_df = stream.withColumn(EVENT_TIME, to_instant(time_col))
    if max_lateness is not None:
        timestamped_df = timestamped_df.withWatermark(EVENT_TIME, max_lateness)
    return timestamped_df.dropDuplicates([key, EVENT_TIME])


def for_each_batch(
    stream: DataFrame,
    output: OutputFolder,
    name: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a query that calls `handler` on each micro-batch, checkpointed under `name` in the output folder.

    Temporary tables created by a batch are cleaned up when it finishes.
    """

    def scoped_handler(batch_df: DataFrame, batch_id: int) -> None:
        with files.scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    checkpoint = output.path_of("_checkpoints", name)
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(scoped_handler)
    )


def upsert_aggregates(
    aggregates: DataFrame,
    output: OutputFolder,
    name: str,
    keys: Sequence[str],
    partitioning: Partitioning,
) -> DataStreamWriter:
    """Build a query that upserts each micro-batch's updated aggregates into a table by `keys`."""
    table = output.table(name, partitioning)
    return for_each_batch(
        aggregates,
        output,
        name,
        lambda batch_df, _: table.upsert(batch_df, keys),
        "update",
    )


def append_batch(
    df: DataFrame, output: OutputFolder, table: str, batch_id: int
) -> DataFrame:
    """Write a micro-batch to its own `batch` partition of a table and read the written rows back."""
    return ParquetTable(
        df.sparkSession, output.path_of(table, f"batch={batch_id}")
    ).overwrite(df)


class BatchStateStore:
    """Persists a state table, and optionally an integer, between micro-batches.

    Spark's per-key stateful functions process all rows for a key in one Python task. Table-backed state can
    be merged with a batch using the batch operators instead, which distribute a hot key across the cluster.
    Writes alternate between two directories, so the previous state is still intact when a batch is retried.
    """

    def __init__(self, output: OutputFolder, name: str) -> None:
        self._spark = output.spark
        self._paths = [
            output.path_of("_state", name, parity) for parity in ("even", "odd")
        ]

    def load(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Load the previous batch's state using the schema of `template_df`."""
        return ParquetTable(template_df.sparkSession, self._path(batch_id - 1)).read(
            template_df
        )

    def save(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Save `df` as the state for the next batch and read it back."""
        return ParquetTable(df.sparkSession, self._path(batch_id)).overwrite(df)

    def load_number(self, batch_id: int) -> int:
        """Load the integer saved by the previous batch, or 0 for the first batch."""
        return int(
            files.read_marker(self._spark, f"{self._path(batch_id - 1)}.number") or 0
        )

    def save_number(self, batch_id: int, number: int) -> None:
        """Save an integer, such as a time offset, for the next batch."""
        files.write_marker(self._spark, f"{self._path(batch_id)}.number", str(number))

    def _path(self, batch_id: int) -> str:
        return self._paths[batch_id % 2]
