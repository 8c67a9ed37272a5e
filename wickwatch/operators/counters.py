"""Compute point-to-point counter deltas and cumulative increases across counter resets.

Points are sorted within time blocks. Only one summary row per block enters the series-wide window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, min_by

from wickwatch.functions.clock import MINUTE, period
from wickwatch.functions.metrics import counter_increment, is_counter, label_text
from wickwatch.operators.points import SERIES_KEY, series_points

_BLOCK_SECONDS = 10 * MINUTE


def counter_blocks(samples: DataFrame) -> DataFrame:
    """Return counter points with the `previous` value and cumulative increase (`gained`) within each `block`."""
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("ts")
    cumulative_increase = F.sum(counter_increment(col("value"), col("previous"))).over(
        block_window
    )
    return (
        series_points(samples.filter(is_counter()))
        .withColumns(
            {"labels": label_text(col("labels")), "block": period("ts", _BLOCK_SECONDS)}
        )
        .withColumn("previous", lag("value").over(block_window))
        .withColumn("gained", coalesce(cumulative_increase, lit(0.0)))
    )


def summarise_blocks(blocks: DataFrame) -> DataFrame:
    """Aggregate `counter_blocks` output to each block's `first_value`, `last_value` and total increase (`gain`)."""
    return blocks.groupBy(*SERIES_KEY, "block").agg(
        min_by("value", "ts").alias("first_value"),
        max_by("value", "ts").alias("last_value"),
        max_by("gained", "ts").alias("gain"),
    )


def series_ends(block_summaries: DataFrame) -> DataFrame:
    """Merge `summarise_blocks` output into one row per series, with block -1 so it sorts before any later block."""
    return (
        _linked(block_summaries)
        .groupBy(*SERIES_KEY)
        .agg(
            min_by("first_value", "block").alias("first_value"),
            max_by("last_value", "block").alias("last_value"),
            max_by(col("gained_before") + col("gain"), "block").alias("gain"),
        )
        .withColumn("block", lit(-1).cast("long"))
    )


def counter_steps(blocks: DataFrame, block_summaries: DataFrame) -> DataFrame:
    """Return `delta`, `was_reset` and `running_increase` for each point that has a predecessor.

    `block_summaries` is the `summarise_blocks` output for these blocks and all earlier ones.
    """
    block_offsets = _linked(block_summaries).select(
        *SERIES_KEY, "block", "value_before", "gained_before"
    )
    value = col("value")
    previous = coalesce("previous", "value_before")
    return (
        blocks.join(block_offsets, [*SERIES_KEY, "block"])
        .filter(previous.isNotNull())
        .select(
            "instance_id",
            "name",
            "labels",
            "ts",
            counter_increment(value, previous).alias("delta"),
            (value < previous).alias("was_reset"),
            (col("gained_before") + col("gained")).alias("running_increase"),
        )
    )


def _linked(block_summaries: DataFrame) -> DataFrame:
    """Add `value_before` (the previous block's last value) and `gained_before`.

    `gained_before` is the series' cumulative increase up to the block's first point.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("block")
    previous_value = lag("last_value").over(series_window)
    block_increase = lag("gain").over(series_window) + counter_increment(
        col("first_value"), previous_value
    )
    return block_summaries.withColumns(
        {"value_before": previous_value, "gained_before": block_increase}
    ).withColumn(
        "gained_before", coalesce(F.sum("gained_before").over(series_window), lit(0.0))
    )
