"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, ceil, col, count, count_if, floor, when

from wickwatch.functions.columns import alias_columns, any_of
from wickwatch.operators.joins import lookup_join
from wickwatch.sources.sinks import materialise

STANDARD_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Each band (histogram bucket) has a relative width of about 1 / _BAND_RESOLUTION.
_BAND_RESOLUTION = 256


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, float],
    counts: Mapping[str, Column] | None = None,
    identity: str | None = None,
) -> DataFrame:
    """Return one row per group with each named percentile, linearly interpolated; null if the group has no values.

    Spark's built-in `percentile` holds all of a group's values in one task's memory. This instead counts values in
    narrow logarithmic bands, finds the few bands containing the target ranks, and shuffles and sorts only their values.

    Args:
        keys: grouping columns; must not be null.
        value: expression to compute percentiles of; must be finite or null.
        counts: additional conditions to count per group, keyed by output column name.
        identity: ID column to deduplicate on if `df` contains duplicates, so that each record counts once.
    """
    counts = counts or {}
    banded_df = df.select(
        *keys,
        value.alias("_value"),
        *alias_columns(counts),
        *([identity] if identity else []),
    ).withColumn("_band", floor(asinh("_value") * _BAND_RESOLUTION))
    target_ranks = {
        name: quantile * (col("_total") - 1) for name, quantile in percentiles.items()
    }

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return input_df.distinct() if identity else input_df

    def band_covers_rank(rank: Column) -> Column:
        return (ceil(rank) >= col("_below")) & (
            floor(rank) < col("_below") + col("_in_band")
        )

    key_window = Window.partitionBy(*keys)
    target_bands_df = materialise(
        deduplicate(banded_df)
        .groupBy(*keys, "_band")
        .agg(
            count("_value").alias("_in_band"),
            *(count_if(name).alias(name) for name in counts),
        )
        .withColumn(
            "_below",
            F.sum("_in_band").over(key_window.orderBy("_band")) - col("_in_band"),
        )
        .withColumns(
            {
                "_total": F.sum("_in_band").over(key_window),
                **{name: F.sum(name).over(key_window) for name in counts},
            }
        )
        .filter(
            any_of(band_covers_rank(rank) for rank in target_ranks.values())
            | (col("_total") == 0)
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    ranked_df = (
        deduplicate(
            lookup_join(
                banded_df.drop(*counts),
                target_bands_df,
                [*keys, "_band"],
                identity or "_value",
                "inner",
            )
        )
        .groupBy(*target_bands_df.columns, "_value")
        .agg((col("_below") + F.sum(count("*")).over(band_window)).alias("_up_to"))
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_up_to") > rank, col("_value")))

    def interpolate(rank: Column) -> Column:
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    return (
        ranked_df.unionByName(
            target_bands_df.filter(col("_total") == 0), allowMissingColumns=True
        )
        .groupBy(*keys, *counts, "_total")
        .agg(*(interpolate(rank).alias(name) for name, rank in target_ranks.items()))
        .drop("_total")
    )
