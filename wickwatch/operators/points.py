"""Metric series as one row per point, for operations that must not collect a series' points into an array."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, max_by, sequence, when, xxhash64

from wickwatch.functions.clock import (
    seconds_between,
    timestamp_to_tick,
    tick_to_timestamp,
)
from wickwatch.functions.metrics import counter_increment, sorted_labels
from wickwatch.functions.numeric import is_finite
from wickwatch.operators.ordered import Ordering, with_lag_lead

# Columns that uniquely identify a series in the output of `series_points`.
SERIES_KEY = ("series", "instance_id")


def series_points(samples_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the maximum finite `value` per series and `ts`. Duplicates are combined before the shuffle.

    `labels` is converted to sorted entries. `series` is a hash of the labels, the name and the `keep` columns,
    and identifies a series within an instance.
    """
    series_cols = [*keep, "name", "labels"]
    return (
        samples_df.filter(is_finite("value"))
        .withColumn("labels", sorted_labels())
        .groupBy(
            xxhash64(*series_cols).alias("series"), "instance_id", *series_cols, "ts"
        )
        .agg(F.max("value").alias("value"))
    )


def point_windows(
    points_df: DataFrame, aggregations: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Compute sliding-window aggregates per series and `tick` with a non-empty window, at any point density.

    `aggregations` maps each output column to a `series_tracks` measure and its window length in ticks.
    """
    series_cols = [name for name in points_df.columns if name not in ("ts", "value")]
    tick = col("tick")
    value = col("value")
    previous = col("previous")
    lagged_df = with_lag_lead(
        points_df.withColumn("first_tick", timestamp_to_tick("ts")),
        Ordering(keys=SERIES_KEY, order=["ts"], block=col("first_tick")),
        previous=("value", -1),
        previous_tick=("first_tick", -1),
    )

    def aggregate(measure: str, window_ticks: int) -> Column:
        in_window = tick < col("first_tick") + window_ticks
        previous_in_window = tick < col("previous_tick") + window_ticks
        window_value = when(in_window, value)
        window_ts = when(in_window, col("ts"))
        return {
            "increase": F.sum(
                when(previous_in_window, counter_increment(value, previous))
            ),
            "resets": F.sum(
                when(previous_in_window, (value < previous).cast("double"))
            ),
            "points": F.sum(when(in_window, 1.0)),
            "max_value": F.max(window_value),
            "avg_value": avg(window_value),
            "latest": max_by(value, window_ts),
            "age": seconds_between(F.max(window_ts), tick_to_timestamp(tick)),
        }[measure]

    max_window_ticks = max(window_ticks for _, window_ticks in aggregations.values())
    return (
        lagged_df.withColumn(
            "tick",
            explode(sequence("first_tick", col("first_tick") + (max_window_ticks - 1))),
        )
        .groupBy(*series_cols, "tick")
        .agg(*(aggregate(*spec).alias(name) for name, spec in aggregations.items()))
    )
