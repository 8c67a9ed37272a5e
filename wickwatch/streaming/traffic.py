"""Streaming jobs for API calls and log lines.

Each `stream_` function replays a stored table through the job defined above it and returns the final result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode
from pyspark.sql.streaming import DataStreamWriter

from wickwatch.functions.calls import ERROR, TIMEOUT, answered, is_prediction
from wickwatch.functions.clock import (
    TICK,
    from_instant,
    period,
    seconds,
    timestamp_to_tick,
    tick_to_timestamp,
)
from wickwatch.functions.columns import is_true
from wickwatch.functions.metrics import DURATION_BOUNDS, cumulative_buckets
from wickwatch.operators.calls import rate_limited_calls
from wickwatch.operators.metric_windows import WINDOW
from wickwatch.settings import DEFAULT_POLICY, ServicePolicy
from wickwatch.sources.loads import DEFAULT_LOADS
from wickwatch.sources.logs import (
    COMPLETION_DELAY,
    COMPLETION_MESSAGE,
    is_valid_record,
    may_contain,
    parse_lines,
    unparsed_lines,
)
from wickwatch.sources.sinks import (
    OutputFolder,
    partition_by_date,
    partition_by_hour,
    cached,
)
from wickwatch.sources.tables import read_table
from wickwatch.streaming.batches import (
    EVENT_TIME,
    append_batch,
    deduplicate_stream,
    for_each_batch,
    upsert_aggregates,
)
from wickwatch.streaming.replay import replay

_COMPLETED_MESSAGES = ("single prediction completed", "batch prediction completed")

# API call columns required by the request rate and rate limit jobs.
_RATE_INPUT_COLUMNS = (
    "call_id",
    "service",
    "path",
    "started_at",
    "status_code",
    "latency_ms",
)
_RATE_LIMIT_INPUT_COLUMNS = (
    "call_id",
    "service",
    "container",
    "client_host",
    "started_at",
)

_RATE_SCHEMA = """
    service string, route string, ts timestamp_ntz, calls bigint, rate double, errors bigint, timeouts bigint,
    buckets array<bigint>"""
_BREACH_SCHEMA = "service string, caller string, minute_start timestamp_ntz, calls bigint, call_limit int, excess bigint"
_TRACE_PAIR_SCHEMA = "prediction_line_id bigint, closing_line_id bigint, request_id string, overhead_ms double"


def maintain_rates(
    calls: DataFrame, output: OutputFolder, max_lateness: str | None = None
) -> DataStreamWriter:
    """Upsert sliding five-minute call, failure and latency metrics into `live_rates` by service, route and tick."""
    window = F.window(EVENT_TIME, f"{WINDOW} seconds", f"{TICK} seconds")
    predictions = calls.filter(is_prediction()).select(*_RATE_INPUT_COLUMNS)
    # Spark windows are end-exclusive. Round each call's event time up to a tick so it falls in the correct windows.
    deduped_calls = deduplicate_stream(
        predictions,
        "call_id",
        tick_to_timestamp(timestamp_to_tick("started_at")),
        max_lateness,
    )
    window_metrics = (
        deduped_calls.groupBy("service", col("path").alias("route"), window)
        .agg(
            count("*").alias("calls"),
            (count("*") / WINDOW).alias("rate"),
            count_if(answered(ERROR)).alias("errors"),
            count_if(answered(TIMEOUT)).alias("timeouts"),
            cumulative_buckets(col("latency_ms") / 1000, DURATION_BOUNDS)[
                "count"
            ].alias("buckets"),
        )
        .withColumn("ts", from_instant("window.end") - seconds(TICK))
        .drop("window")
    )
    return upsert_aggregates(
        window_metrics,
        output,
        "live_rates",
        ["service", "route", "ts"],
        partition_by_hour("ts"),
    )


def stream_request_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Maintain sliding-window request rates, failure counts and latency buckets as calls arrive.

    Each row covers the five minutes ending at its tick. `buckets` holds the cumulative count for each duration
    histogram bound. Upserts into `live_rates`.
    """
    output = OutputFolder(spark, output_dir)
    replay(
        maintain_rates,
        input_dir,
        "api_calls",
        "received_at",
        output,
        loads,
        [*_RATE_INPUT_COLUMNS, "received_at"],
    )
    return output.read("live_rates", _RATE_SCHEMA)


def watch_rate_limits(
    calls: DataFrame,
    output: OutputFolder,
    services: DataFrame,
    defaults: ServicePolicy = DEFAULT_POLICY,
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Upsert rate limit breaches and their excess call counts into `limit_breaches` by service, caller and minute."""
    keys = ["service", "caller", "minute_start"]
    calls_with_limits = rate_limited_calls(calls, services, defaults).select(
        "call_id", *keys, "call_limit"
    )
    breaches = (
        deduplicate_stream(calls_with_limits, "call_id", "minute_start", max_lateness)
        .groupBy(*keys, "call_limit", EVENT_TIME)
        .agg(count("*").alias("calls"))
        .select(
            *keys,
            "calls",
            "call_limit",
            (col("calls") - col("call_limit")).alias("excess"),
        )
        .filter(col("excess") > 0)
    )
    return upsert_aggregates(
        breaches, output, "limit_breaches", keys, partition_by_hour("minute_start")
    )


def stream_rate_limit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    defaults: ServicePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Detect callers that exceed their service's per-minute rate limit as calls arrive.

    A late-arriving call counts towards the minute in which it started and can still cause a breach. Upserts into
    `limit_breaches`.
    """
    output = OutputFolder(spark, output_dir)
    job = partial(
        watch_rate_limits,
        services=read_table(spark, input_dir, "services"),
        defaults=defaults,
    )
    replay(
        job,
        input_dir,
        "api_calls",
        "received_at",
        output,
        loads,
        [*_RATE_LIMIT_INPUT_COLUMNS, "received_at"],
    )
    return output.read("limit_breaches", _BREACH_SCHEMA)


def match_traces(
    lines: DataFrame, output: OutputFolder, max_lateness: str | None = None
) -> DataStreamWriter:
    """Join prediction and request completion log lines in any arrival order, appending matches to `trace_pairs`.

    Unparseable lines are quarantined in `unparsed_lines`. The join key includes a time bucket of a few seconds, so a
    heavily reused request ID neither skews the join nor gets compared with lines too far apart to match.
    """
    time_bucket = col("slot")
    predictions = _parse_trace_records(lines, _COMPLETED_MESSAGES, max_lateness)
    bucketed_predictions = predictions.withColumn(
        "slot", explode(array(time_bucket, time_bucket + 1))
    ).alias("early")
    completions = _parse_trace_records(lines, [COMPLETION_MESSAGE], max_lateness).alias(
        "late"
    )
    key_conditions = [
        col(f"early.{key}") == col(f"late.{key}")
        for key in ("instance_id", "request_id", "slot")
    ]

    def is_within_delay(time_col: str) -> Column:
        start = col(f"early.{time_col}")
        return col(f"late.{time_col}").between(start, start + seconds(COMPLETION_DELAY))

    # Leave the event-time range condition unwrapped: Spark uses it to determine when to evict join state.
    pairs = bucketed_predictions.join(
        completions,
        [*key_conditions, is_within_delay(EVENT_TIME), is_true(is_within_delay("ts"))],
    ).select(
        col("early.line_id").alias("prediction_line_id"),
        col("late.line_id").alias("closing_line_id"),
        "early.request_id",
        F.round(col("late.latency_ms") - col("early.latency_ms"), 2).alias(
            "overhead_ms"
        ),
    )
    # Deduplicate these against the target table: a watermark on such rare rows would stall the global watermark.
    unparsed_df = unparsed_lines(lines)
    quarantine = output.table("unparsed_lines", partition_by_date("received_at"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(
                batch_df.filter(is_valid_record()).select(*pairs.columns),
                output,
                "trace_pairs",
                batch_id,
            )
            quarantine.append_new(
                batch_df.filter(~is_valid_record())
                .select(*unparsed_df.columns)
                .distinct(),
                ["line_id"],
            )

    return for_each_batch(
        pairs.unionByName(unparsed_df, allowMissingColumns=True),
        output,
        "trace_pairs",
        process_batch,
    )


def stream_request_traces(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Match prediction log lines to their request completion lines as logs arrive.

    `overhead_ms` is the request latency minus the prediction latency. Appends to `trace_pairs` and
    `unparsed_lines`.
    """
    output = OutputFolder(spark, output_dir)
    replay(match_traces, input_dir, "service_logs", "received_at", output, loads)
    return output.read("trace_pairs", _TRACE_PAIR_SCHEMA)


def _parse_trace_records(
    lines: DataFrame, messages: Sequence[str], max_lateness: str | None
) -> DataFrame:
    """Parse and deduplicate log records that match one of `messages`, adding their time bucket as `slot`."""
    records = (
        parse_lines(lines.filter(may_contain(*messages)), ["request_id", "latency_ms"])
        .filter(
            is_valid_record()
            & col("message").isin(*messages)
            & col("request_id").isNotNull()
        )
        .select(
            "line_id",
            "instance_id",
            "request_id",
            "ts",
            "latency_ms",
            period("ts", COMPLETION_DELAY).alias("slot"),
        )
    )
    return deduplicate_stream(records, "line_id", "ts", max_lateness)
