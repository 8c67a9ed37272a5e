"""Helpers for reading corpus tables and materializing intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from wickwatch.operators.sizing import repartition_if_small
from wickwatch.session import default_settings
from wickwatch.sources import files

Store = Callable[[DataFrame], DataFrame]

WRITE_SETTINGS = {
    # Shuffle files are unused once the table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers process text a few megabytes at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of the table at `<input_dir>/<name>.parquet`."""
    return spark.read.parquet(files.join_path(input_dir, f"{name}.parquet"))


def keep(df: DataFrame) -> DataFrame:
    """Materialize `df` to truncate its lineage. The table survives executor loss and lasts until the application ends."""
    return _write_and_reload(
        df, files.join_path(files.create_scratch_folder(df.sparkSession), "rows")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames like `keep`, and delete its tables on exit."""
    table_ids = itertools.count()
    with files.temporary_folder(spark) as folder:
        yield lambda df: _write_and_reload(
            df, files.join_path(folder, f"table-{next(table_ids)}")
        )


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the number of tasks needed to stay within `max_per_task`, but at least the session's shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / max_per_task),
    )


class KeyedTexts(NamedTuple):
    """Keyed documents: all `rows` (doc_id, key, text), the `distinct` rows (key, text) and the `key` expression."""

    rows: DataFrame
    distinct: DataFrame
    key: Column
    ids_are_keys: bool


def build_keyed_texts(documents: DataFrame) -> KeyedTexts:
    """Key documents by doc_id, or by a hash of id and text if any id is null or duplicated."""
    doc_id = col("doc_id").cast("long")
    ids_are_keys = (
        documents.groupBy("doc_id")
        .count()
        .filter(doc_id.isNull() | (col("count") > 1))
        .count()
        == 0
    )
    key = doc_id if ids_are_keys else xxhash64("doc_id", "text")
    keyed = repartition_if_small(
        documents.select(
            doc_id.alias("doc_id"), key.alias("key"), col("text").cast("string")
        )
    )
    texts = keyed.drop("doc_id")
    return KeyedTexts(
        keyed, texts if ids_are_keys else texts.distinct(), key, ids_are_keys
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
