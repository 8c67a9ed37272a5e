"""DataFrame size estimation and size-based repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickwatch.functions.numeric import MEGABYTE

_SMALL_BYTES_PER_CORE = 2 * MEGABYTE


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes, triggers no job, and is huge without statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether Spark, which sizes tasks by bytes, would process `df` on only a few cores."""
    return (
        estimated_bytes(df)
        <= _SMALL_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before costly per-row work, round-robin or by `partition_cols`.

    A large DataFrame already saturates the cluster and is returned unchanged, so this never adds a large shuffle.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_cols)
        if is_small(df)
        else df
    )
