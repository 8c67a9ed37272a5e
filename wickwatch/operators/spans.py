"""Operators on spans: intervals of consecutive ticks from `first_tick` to `last_tick`, inclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from wickwatch.functions.clock import TICKS_PER_DAY
from wickwatch.functions.columns import record


def span_length() -> Column:
    """Return the number of ticks in a span."""
    return col("last_tick") - col("first_tick") + 1


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's adjacent spans into maximal runs, summing the `sums` columns. Spans must not overlap.

    Spans are merged within each day first. Only a day's first and last run can continue into another day, so
    only those two go through the key-wide merge.
    """
    daily_df = _merge_adjacent(
        spans_df.withColumn("_group", floor(col("first_tick") / TICKS_PER_DAY)),
        keys,
        sums,
    )
    day_window = Window.partitionBy(*keys, "_group").orderBy("first_tick")
    is_interior = (
        lag("_group").over(day_window).isNotNull()
        & lead("_group").over(day_window).isNotNull()
    )
    regrouped_df = daily_df.withColumn("_group", when(is_interior, col("_group")))
    return _merge_adjacent(regrouped_df, keys, sums).drop("_group")


def compute_overlap_depth(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's overlapping spans into disjoint ones, with the number of spans covering each as `depth`.

    Output spans never cross midnight. Starts and ends are pre-aggregated per tick, so a window partition holds
    at most one row per tick of a day regardless of the number of spans.
    """
    day = col("_day")
    days = sequence(
        floor(col("first_tick") / TICKS_PER_DAY),
        floor(col("last_tick") / TICKS_PER_DAY),
    )
    depth_deltas = array(
        record(tick=greatest("first_tick", day * TICKS_PER_DAY), change=lit(1)),
        record(
            tick=least(col("last_tick") + 1, (day + 1) * TICKS_PER_DAY), change=lit(-1)
        ),
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy("tick")
    return (
        spans_df.withColumn("_day", explode(days))
        .select(*keys, "_day", inline(depth_deltas))
        .groupBy(*keys, "_day", "tick")
        .agg(F.sum("change").alias("change"))
        .select(
            *keys,
            col("tick").alias("first_tick"),
            (lead("tick").over(day_window) - 1).alias("last_tick"),
            F.sum("change").over(day_window).alias("depth"),
        )
        .filter(col("depth") > 0)
    )


def _merge_adjacent(
    spans_df: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Merge adjacent spans (gaps and islands). The count of uncovered ticks before a span identifies its run."""
    group_window = Window.partitionBy(*keys, "_group").orderBy("first_tick")
    covered_ticks = F.sum(span_length()).over(group_window)
    return (
        spans_df.withColumn("_run", col("last_tick") - covered_ticks)
        .groupBy(*keys, "_group", "_run")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_run")
    )
