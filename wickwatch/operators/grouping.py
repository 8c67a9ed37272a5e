"""Aggregate groups into arrays and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from wickwatch.functions.columns import alias_columns


def gather(rows: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Run `groupBy(keys).agg(...)` for aggregates that build sketches or collect bounded groups into arrays.

    Spark uses sort-based aggregation for these, which is fast only if the leading sort key distinguishes the groups.
    A hash of all keys is therefore used as the first grouping key.
    """
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*alias_columns(aggregates))
        .drop("_hash")
    )
