"""Streaming jobs for metric samples, which must arrive in timestamp order.

Each `stream_` function replays a stored table through the job defined above it and returns the final result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from wickwatch.functions.clock import TICK, timestamp_to_tick, tick_to_timestamp
from wickwatch.functions.metrics import is_counter
from wickwatch.operators.alerting import (
    ALERT_RULES,
    Rule,
    evaluate_rules,
    state_transitions,
)
from wickwatch.operators.counters import (
    summarise_blocks,
    counter_blocks,
    counter_steps,
    series_ends,
)
from wickwatch.operators.metric_windows import WINDOW
from wickwatch.operators.spans import merge_spans
from wickwatch.sources import files
from wickwatch.sources.loads import DEFAULT_LOADS
from wickwatch.sources.sinks import OutputFolder, cached
from wickwatch.sources.tables import read_table
from wickwatch.streaming.batches import BatchStateStore, append_batch, for_each_batch
from wickwatch.streaming.replay import replay_in_order

_COUNTER_DELTA_SCHEMA = """
    instance_id bigint, name string, labels string, ts timestamp_ntz, delta double, was_reset boolean,
    running_increase double"""
_ALERT_RUN_SCHEMA = "instance_id bigint, rule string, subject string, first_tick bigint, last_tick bigint"
_ALERT_TRANSITION_SCHEMA = (
    "instance_id bigint, rule string, subject string, ts timestamp_ntz, state string"
)


def track_counters(samples: DataFrame, output: OutputFolder) -> DataStreamWriter:
    """Append each counter's deltas and running total to `counter_steps`. The state holds one row per series."""
    state = BatchStateStore(output, "series_ends")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(counter_blocks(batch_df)) as blocks:
            batch_summaries = summarise_blocks(blocks)
            summaries = state.load(batch_id, batch_summaries).union(batch_summaries)
            append_batch(
                counter_steps(blocks, summaries), output, "counter_steps", batch_id
            )
            state.save(batch_id, series_ends(summaries))

    return for_each_batch(samples, output, "counter_steps", process_batch)


def stream_counter_increase(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Convert incoming counter samples into deltas and running totals that account for process restarts.

    Emits a row for every sample except the first in each series. When a counter decreases, `was_reset` is true and
    `delta` is the full sample value. Appends to `counter_steps`.
    """
    output = OutputFolder(spark, output_dir)
    samples = read_table(spark, input_dir, "metric_samples").filter(is_counter())
    replay_in_order(track_counters, samples, "ts", output, loads)
    return output.read("counter_steps", _COUNTER_DELTA_SCHEMA)


def track_alerts(
    samples: DataFrame, output: OutputFolder, rules: Sequence[Rule] = ALERT_RULES
) -> DataStreamWriter:
    """Append alert state transitions (pending, firing, resolved, cancelled) to `alert_changes`.

    The latest sample acts as a global watermark: all earlier ticks are final, even for instances that stopped
    reporting. The state holds the last window of samples and the alert runs, computed assuming no further input.
    """
    sample_state = BatchStateStore(output, "recent_samples")
    run_state = BatchStateStore(output, "runs")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_tick = run_state.load_number(batch_id)
        watermark_tick = max(
            start_tick, batch_df.select(timestamp_to_tick(F.max("ts"))).first()[0] or 0
        )
        recent_samples = sample_state.load(batch_id, batch_df).union(batch_df)
        new_runs = evaluate_rules(recent_samples, rules).filter(
            col("first_tick") >= start_tick
        )
        open_runs = (
            run_state.load(batch_id, new_runs)
            .filter(lit(start_tick - 1).between(col("first_tick"), col("last_tick")))
            .withColumn("last_tick", lit(start_tick - 1))
        )
        runs = run_state.save(
            batch_id,
            merge_spans(new_runs.union(open_runs), ["instance_id", "rule", "subject"]),
        )
        final_transitions = state_transitions(runs, rules).filter(
            col("tick").between(start_tick, watermark_tick - 1)
        )
        append_batch(final_transitions.drop("tick"), output, "alert_changes", batch_id)
        sample_state.save(
            batch_id,
            recent_samples.filter(
                col("ts") > tick_to_timestamp(lit(watermark_tick - WINDOW // TICK))
            ),
        )
        run_state.save_number(batch_id, watermark_tick)
        files.write_marker(
            output.spark, output.path_of("_state", "alert_batches"), str(batch_id + 1)
        )

    return for_each_batch(samples, output, "alert_changes", process_batch)


def close_alerts(output: OutputFolder, rules: Sequence[Rule] = ALERT_RULES) -> None:
    """Flush the remaining transitions of all alert runs after `track_alerts` stops, assuming no further samples.

    The transitions are written under the next batch ID, so they are overwritten if the stream resumes.
    """
    batch_id = int(
        files.read_marker(output.spark, output.path_of("_state", "alert_batches")) or 0
    )
    run_state = BatchStateStore(output, "runs")
    transitions = state_transitions(
        run_state.load(batch_id, output.spark.read.schema(_ALERT_RUN_SCHEMA).parquet()),
        rules,
    )
    remaining_transitions = transitions.filter(
        col("tick") >= run_state.load_number(batch_id)
    )
    append_batch(remaining_transitions.drop("tick"), output, "alert_changes", batch_id)


def stream_alert_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    rules: Sequence[Rule] = ALERT_RULES,
) -> DataFrame:
    """Evaluate alert rules on incoming samples and record every state transition until the last alert ends.

    Unlike `alert_evaluation`, this includes pending alerts that never fired. Appends to `alert_changes`.
    """
    output = OutputFolder(spark, output_dir)
    samples = read_table(spark, input_dir, "metric_samples")
    replay_in_order(partial(track_alerts, rules=rules), samples, "ts", output, loads)
    close_alerts(output, rules)
    return output.read("alert_changes", _ALERT_TRANSITION_SCHEMA)
