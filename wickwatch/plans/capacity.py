"""Capacity jobs: host health, resource utilisation, memory leaks and latency analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    ln,
    when,
)

from wickwatch.functions import metrics
from wickwatch.functions.calls import HTTP_OK, UNKNOWN, answered, rate_limit_key
from wickwatch.functions.clock import HOUR, date_of, period, seconds
from wickwatch.functions.columns import alias_columns, all_of, first_match
from wickwatch.functions.numeric import (
    GIGABYTE,
    MEGABYTE,
    clamp,
    correlation,
    is_finite,
    service_level_band,
    slope,
    work_units,
)
from wickwatch.operators.calls import count_in_flight
from wickwatch.operators.joins import asof_join, lookup_join
from wickwatch.operators.metric_windows import WINDOW
from wickwatch.operators.ordered import Ordering, with_lag_lead
from wickwatch.operators.percentiles import STANDARD_PERCENTILES, exact_percentiles
from wickwatch.settings import SINGLE_ROUTE
from wickwatch.sources.inputs import read_calls, read_predictions
from wickwatch.sources.sinks import OutputFolder, materialise
from wickwatch.sources.tables import read_distinct, read_table

# Peak memory thresholds in GB: target below the first, acceptable below the second, critical above the third.
MEMORY_LEVELS = (3, 4, 4.5)

# Mean CPU utilisation in percent: target range, acceptable range and critical threshold.
CPU_TARGET = (70, 90)
CPU_ACCEPTABLE = (50, 95)
CPU_CRITICAL = 98

# Maximum in-flight calls per instance for each load level; anything higher is classified as overload.
LOAD_LEVELS = {"alone": 1, "light": 10, "heavy": 20}

# One in every N calls is held out when training the inference time model.
HOLD_OUT_EVERY = 5


def health_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the service's health statuses for each health report. Memory and disk warn at 90% usage or more.

    The overall `status` depends only on the model: it is degraded until the model has loaded. The memory and disk
    statuses are null when the report is missing the required values.
    """
    model_loaded = col("model_loaded")

    def classify_headroom(free_column: str, total_column: str) -> Column:
        has_headroom = col(free_column).cast("decimal(20,0)") * 10 > col(total_column)
        return when(
            col(total_column) > 0,
            first_match({"healthy": has_headroom, "warning": ~has_headroom}),
        )

    health_columns = {
        "status": when(model_loaded, "healthy").otherwise("degraded"),
        "model_status": when(model_loaded, "healthy").otherwise("loading"),
        "memory_status": classify_headroom(
            "memory.available_bytes", "memory.total_bytes"
        ),
        "disk_status": classify_headroom("disk.free_bytes", "disk.total_bytes"),
        "process_mb": bround(col("memory.process_bytes") / MEGABYTE, 2),
        "available_mb": bround(col("memory.available_bytes") / MEGABYTE, 2),
        "disk_free_gb": bround(col("disk.free_bytes") / GIGABYTE, 2),
    }
    reports = _read_reports(spark, input_dir, "model_loaded", "memory", "disk")
    return reports.select(
        "report_id", "instance_id", "ts", *alias_columns(health_columns)
    )


def resource_slo_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each instance's daily peak memory and mean CPU utilisation against the production SLOs.

    Each band is target, acceptable, degraded or critical. Both idle and saturated CPUs miss the target, since idle
    capacity is paid for but unused.
    """
    peak_memory_gb = F.max("process_bytes") / GIGABYTE
    mean_cpu = avg("cpu_percent")
    rounded_cpu = F.round(mean_cpu, 6)
    cpu_band = first_match(
        {
            "target": rounded_cpu.between(*CPU_TARGET),
            "acceptable": rounded_cpu.between(*CPU_ACCEPTABLE),
            "critical": rounded_cpu > CPU_CRITICAL,
        },
        otherwise="degraded",
    )
    return (
        _read_reports(spark, input_dir, "memory.process_bytes", "cpu_percent")
        .groupBy("instance_id", date_of("ts").alias("report_date"))
        .agg(
            count("*").alias("reports"),
            peak_memory_gb.alias("peak_memory_gb"),
            service_level_band(peak_memory_gb, *MEMORY_LEVELS).alias("memory_band"),
            mean_cpu.alias("mean_cpu"),
            when(mean_cpu.isNotNull(), cpu_band).alias("cpu_band"),
        )
    )


def memory_growth_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect memory leaks by regressing each instance's memory usage on its uptime.

    `mb_per_hour` is the least-squares slope and `correlation` shows how steady the growth is. Reports are pooled by
    uptime across `restarts`, so a leak stays visible even if it repeatedly crashes the process.
    """
    reports = _read_reports(
        spark, input_dir, "uptime_seconds", "memory.process_bytes"
    ).dropna(subset="process_bytes")
    ordering = Ordering(
        keys=["instance_id"], order=["ts", "report_id"], block=period("ts", HOUR)
    )
    memory_mb = col("process_bytes") / MEGABYTE
    uptime_hours = col("uptime_seconds") / HOUR
    return (
        with_lag_lead(reports, ordering, previous_uptime=("uptime_seconds", -1))
        .groupBy("instance_id")
        .agg(
            count("*").alias("reports"),
            slope(memory_mb, uptime_hours).alias("mb_per_hour"),
            correlation(memory_mb, uptime_hours).alias("correlation"),
            F.max(memory_mb).alias("peak_mb"),
            count_if(col("uptime_seconds") < col("previous_uptime")).alias("restarts"),
        )
        .filter(col("mb_per_hour").isNotNull())
    )


def latency_load_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate latency with recent load and with input size, to distinguish insufficient capacity from large inputs.

    A call's load is the latest concurrent request count scraped from its instance in the five minutes up to its
    start; `matched` counts the calls with such a sample. Returns one row per service.
    """
    calls = read_predictions(
        spark,
        input_dir,
        "instance_id",
        "service",
        "started_at",
        "latency_ms",
        "input_rows",
    )
    timed_calls = calls.dropna(subset="latency_ms")
    load_samples = (
        read_table(spark, input_dir, "metric_samples")
        .filter((col("name") == metrics.CONCURRENT_REQUESTS) & is_finite("value"))
        .groupBy("instance_id", "ts")
        .agg(F.max("value").alias("value"))
    )
    load = when(
        col("match.ts") > col("started_at") - seconds(WINDOW), col("match.value")
    )
    return (
        asof_join(
            timed_calls,
            load_samples,
            ["instance_id"],
            "started_at",
            ["ts"],
            WINDOW,
            spread_by="call_id",
        )
        .withColumn("load", load)
        .groupBy("service")
        .agg(
            count("*").alias("calls"),
            count("load").alias("matched"),
            avg("load").alias("mean_load"),
            correlation("latency_ms", "load").alias("load_correlation"),
            correlation("latency_ms", "input_rows").alias("size_correlation"),
        )
    )


def latency_by_concurrency(
    spark: SparkSession, input_dir: str, *, levels: Mapping[str, int] = LOAD_LEVELS
) -> DataFrame:
    """Compute latency percentiles and failure rate per device and concurrency level from production traffic.

    A call's `load` is the first of the `levels` whose limit covers the in-flight calls on its instance at its start,
    or `overload`. Percentiles are exact and in seconds; `failure_rate` includes errors and timeouts. Calls with null
    latency are excluded from in-flight counts and percentiles, but still count towards `calls` and `failure_rate`.
    """
    calls = read_predictions(
        spark, input_dir, "instance_id", "started_at", "latency_ms", "status_code"
    )
    keep_columns = ["call_id", "instance_id", "latency_ms", "status_code"]
    in_flight_counts = count_in_flight(
        calls, {"in_flight": ["instance_id"]}, keep_columns
    )
    enriched_calls = _with_device(
        in_flight_counts, read_table(spark, input_dir, "instances")
    )
    load = first_match(
        {name: col("in_flight") <= limit for name, limit in levels.items()},
        otherwise="overload",
    )
    classified_calls = materialise(
        enriched_calls.select("device", load.alias("load"), "latency_ms", "status_code")
    )
    keys = ["device", "load"]
    counts = {"calls": lit(True), "failures": ~answered(HTTP_OK)}
    return exact_percentiles(
        classified_calls, keys, col("latency_ms") / 1000, STANDARD_PERCENTILES, counts
    ).select(
        *keys,
        "calls",
        (col("failures") / col("calls")).alias("failure_rate"),
        *STANDARD_PERCENTILES,
    )


def batching_opportunities(
    spark: SparkSession, input_dir: str, *, wait: int = 5, batch_size: int = 10
) -> DataFrame:
    """Find callers whose single predictions could have been batched into fewer model calls.

    A caller's successful calls can share a batch if they start in the same tumbling window of `wait` seconds and have
    the same `pred_len` and `sample_count`. `saved_calls` is the number of calls avoided by batches of `batch_size`.
    """
    burst_size = col("count")
    return (
        read_table(spark, input_dir, "api_calls")
        .filter((col("path") == SINGLE_ROUTE) & answered(HTTP_OK))
        .select(
            "call_id",
            "service",
            rate_limit_key().alias("caller"),
            "started_at",
            "pred_len",
            "sample_count",
        )
        .distinct()
        .groupBy(
            "service", "caller", period("started_at", wait), "pred_len", "sample_count"
        )
        .count()
        .groupBy("service", "caller")
        .agg(
            F.sum(burst_size).alias("single_calls"),
            F.sum(burst_size - ceil(burst_size / batch_size)).alias("saved_calls"),
            F.max(burst_size).alias("largest_burst"),
        )
        .filter(col("saved_calls") > 0)
    )


def inference_time_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a log-log regression of inference time on work units per device, and score every successful call.

    A device with insufficient training data falls back to coefficients from the pooled fit across all devices.
    Writes `inference_time_model`, and `inference_time_error` with the holdout error per device.
    """
    output = OutputFolder(spark, output_dir)
    examples = materialise(_read_inference_examples(spark, input_dir))
    log_work, log_time = (
        when(~col("held_out"), value) for value in (col("log_work"), ln("actual_ms"))
    )

    def fit_regression(
        default_exponent: float, default_intercept: float
    ) -> list[Column]:
        # Round for reproducibility: the last digits depend on the order in which partial sums are merged.
        exponent = coalesce(
            F.round(slope(log_time, log_work), 9), lit(default_exponent)
        )
        intercept = F.round(avg(log_time) - exponent * avg(log_work), 9)
        return [
            exponent.alias("exponent"),
            coalesce(intercept, lit(default_intercept)).alias("intercept"),
        ]

    pooled_fit = examples.agg(*fit_regression(0.0, 0.0)).first()
    model = output.table("inference_time_model").overwrite(
        examples.groupBy("device").agg(
            count(log_time).alias("training_calls"), *fit_regression(*pooled_fit)
        )
    )
    log_prediction = clamp(
        col("intercept") + col("exponent") * col("log_work"), -700.0, 700.0
    )
    predictions = lookup_join(examples, model, "device", "call_id").select(
        "call_id",
        "device",
        "held_out",
        "actual_ms",
        exp(log_prediction).alias("predicted_ms"),
    )
    errors = (
        predictions.filter("held_out")
        .groupBy("device")
        .agg(
            count("*").alias("calls"),
            avg(F.abs(ln("predicted_ms") - ln("actual_ms"))).alias(
                "mean_abs_log_error"
            ),
        )
    )
    output.table("inference_time_error").overwrite(errors)
    return predictions


def _read_reports(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    return read_distinct(
        spark, input_dir, "health_reports", "instance_id", "ts", *columns
    )


def _with_device(calls: DataFrame, instances: DataFrame) -> DataFrame:
    devices = instances.select("instance_id", "device")
    return lookup_join(calls, devices, "instance_id", "call_id").fillna(
        {"device": UNKNOWN}
    )


def _read_inference_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    numeric_columns = [
        "model_inference_ms",
        "input_rows",
        "pred_len",
        "sample_count",
        "series_count",
    ]
    calls = (
        read_calls(spark, input_dir, "instance_id", "status_code", *numeric_columns)
        .fillna({"series_count": 1})
        .filter(answered(HTTP_OK) & all_of(col(name) > 0 for name in numeric_columns))
    )
    return _with_device(calls, read_table(spark, input_dir, "instances")).select(
        "call_id",
        "device",
        (col("call_id") % HOLD_OUT_EVERY == 0).alias("held_out"),
        col("model_inference_ms").alias("actual_ms"),
        ln(
            work_units("input_rows", "pred_len", "sample_count") * col("series_count")
        ).alias("log_work"),
    )
