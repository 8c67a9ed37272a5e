"""Jobs that compute traffic and latency metrics from gateway API calls."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    rtrim,
    sequence,
    try_divide,
    when,
)

from wickwatch.functions import metrics
from wickwatch.functions.arrays import last
from wickwatch.functions.calls import (
    ERROR,
    TIMEOUT,
    answered,
    lane,
    routing_reason,
    prediction_status,
    rate_limit_key,
)
from wickwatch.functions.clock import (
    DAY,
    MINUTE,
    TICK,
    date_of,
    format_day,
    format_hour,
    milliseconds,
    period,
    ceil_period,
    period_to_timestamp,
    seconds,
    timestamp_to_tick,
    tick_to_timestamp,
)
from wickwatch.functions.columns import alias_columns, null_if_empty, record, translate
from wickwatch.functions.metrics import bucket_quantile, cumulative_buckets
from wickwatch.functions.numeric import service_level_band
from wickwatch.operators.calls import (
    CALL_BLOCK_SECONDS,
    count_in_flight,
    has_positive_latency,
)
from wickwatch.operators.grouping import gather
from wickwatch.operators.ordered import (
    Ordering,
    top_n_per_key,
    with_row_number,
    with_running_totals,
)
from wickwatch.operators.percentiles import STANDARD_PERCENTILES, exact_percentiles
from wickwatch.sources.inputs import read_raw_predictions, read_calls, read_predictions
from wickwatch.sources.sinks import (
    OutputFolder,
    partition_by_column,
    partition_by_date,
    materialise,
)
from wickwatch.sources.tables import read_table

SCRAPE_INTERVAL = 15
RATE_WINDOWS = {"rate_1m": MINUTE, "rate_5m": 5 * MINUTE, "rate_10m": 10 * MINUTE}
PROFILED_CODES = (200, 403, 422, 429, 500, 503, 504)
GENERATED_ID_PREFIX = "call-"

# (target, acceptable, critical) per indicator. The first two are upper bounds; values above the third are critical.
SLO_THRESHOLDS = {
    "p50": (1, 2, 5),
    "p95": (2, 5, 10),
    "p99": (5, 10, 20),
    "error_rate": (0.001, 0.01, 0.05),
    "timeout_rate": (0.0005, 0.005, 0.02),
}


def request_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct each instance's request counters from its calls, aligned to the scrape interval.

    Writes the counters to `request_samples` using the metric sample schema, and the final counts to `request_totals`.
    """
    output = OutputFolder(spark, output_dir)
    calls = read_predictions(
        spark,
        input_dir,
        "instance_id",
        "service",
        "path",
        "status_code",
        "started_at",
        "latency_ms",
    )
    latency = coalesce("latency_ms", lit(0.0))
    scrape_period = ceil_period(
        col("started_at") + milliseconds(latency), SCRAPE_INTERVAL
    )
    series_keys = {
        "instance_id": col("instance_id"),
        "service": col("service"),
        "route": col("path"),
        "status": prediction_status(),
    }
    deltas = calls.groupBy(
        *alias_columns(series_keys),
        period_to_timestamp(scrape_period, SCRAPE_INTERVAL).alias("ts"),
    ).agg(F.count("*").alias("new_calls"), (F.sum(latency) / 1000).alias("new_seconds"))
    counters = materialise(_compute_cumulative_counters(deltas, list(series_keys)))
    route_keys = ["instance_id", "service", "route"]
    by_route = counters.groupBy(*route_keys, "ts").agg(
        *(F.sum(name).alias(name) for name in ("new_calls", "new_seconds"))
    )
    duration_metrics = {
        metrics.DURATION_SUM: "duration_sum",
        metrics.DURATION_COUNT: "requests_total",
    }
    samples = _to_metric_samples(
        counters, ["route", "status"], {metrics.REQUESTS_TOTAL: "requests_total"}
    ).union(
        _to_metric_samples(
            _compute_cumulative_counters(by_route, route_keys),
            ["route"],
            duration_metrics,
        )
    )
    output.table("request_samples", partition_by_date("ts")).overwrite(samples)
    totals = counters.groupBy("route", "status").agg(
        F.sum("new_calls").alias("requests_total")
    )
    output.table("request_totals").overwrite(totals)
    return counters.drop("service", "new_seconds")


def request_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the cumulative histograms of latency, inference time and input size per service and route.

    Bucket bounds match the service's own histograms, so the two can be compared. Each row counts the
    observations at or below `le`, which is in seconds or candles.
    """
    histogram_specs = {
        "duration": (col("latency_ms") / 1000, metrics.DURATION_BOUNDS),
        "inference": (col("model_inference_ms") / 1000, metrics.INFERENCE_BOUNDS),
        "input_size": (col("input_rows").cast("double"), metrics.INPUT_SIZE_BOUNDS),
    }
    histograms = array(
        *(
            record(
                metric=lit(metric),
                buckets=cumulative_buckets(value, bounds),
                value_sum=F.sum(value),
            )
            for metric, (value, bounds) in histogram_specs.items()
        )
    )
    return (
        read_predictions(
            spark,
            input_dir,
            "service",
            "path",
            "latency_ms",
            "model_inference_ms",
            "input_rows",
        )
        .groupBy("service", col("path").alias("route"))
        .agg(histograms.alias("histograms"))
        .select("service", "route", inline("histograms"))
        .filter(col("value_sum").isNotNull())
        .select(
            "service",
            "route",
            "metric",
            inline("buckets").alias("le", "cumulative"),
            last(col("buckets"))["count"].alias("observations"),
            "value_sum",
        )
    )


def request_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 1-, 5- and 10-minute request rates by route and status, with a per-service rollup labelled `all`.

    Calls are pre-aggregated per tick, so only the counts are exploded across the sliding windows.
    """
    label_sets = array(
        record(route=col("path"), status=prediction_status()),
        record(route=lit("all"), status=lit("all")),
    )
    tick_offsets = sequence(lit(0), lit(max(RATE_WINDOWS.values()) // TICK - 1))
    rates = {
        name: F.sum(when(col("age") < window // TICK, col("count")).otherwise(0))
        / window
        for name, window in RATE_WINDOWS.items()
    }
    return (
        read_predictions(
            spark, input_dir, "service", "path", "status_code", "started_at"
        )
        .groupBy(
            "service",
            "path",
            "status_code",
            timestamp_to_tick("started_at").alias("tick"),
        )
        .count()
        .select("service", "tick", "count", inline(label_sets))
        .withColumn("age", explode(tick_offsets))
        .groupBy("service", "route", "status", (col("tick") + col("age")).alias("ts"))
        .agg(*alias_columns(rates))
        .withColumn("ts", tick_to_timestamp("ts"))
    )


def requests_in_flight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count in-flight predictions at the start of each call, per instance, per service and fleet-wide.

    Unlike the scraped gauge, this captures bursts between scrapes. Each count includes the call itself.
    """
    calls = read_predictions(
        spark, input_dir, "instance_id", "service", "started_at", "latency_ms"
    )
    scopes = {"on_instance": ["instance_id"], "in_service": ["service"], "in_fleet": []}
    return count_in_flight(
        calls.filter(has_positive_latency()), scopes, keep=["call_id"]
    )


def latency_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact latency percentiles in seconds per service and route, plus the histogram-estimated p95.

    The gap between `p95` and `bucket_p95` is the estimation error in dashboards and alerts, which only use buckets.
    """
    keys = ["service", "route"]
    latency = col("latency_ms") / 1000
    calls = (
        read_raw_predictions(spark, input_dir)
        .filter(latency.isNotNull())
        .withColumnRenamed("path", "route")
    )
    bucket_columns = {
        bound: f"bucket_{index}" for index, bound in enumerate(metrics.DURATION_BOUNDS)
    }
    bucket_columns[math.inf] = "calls"
    count_conditions = {
        name: latency <= bound for bound, name in bucket_columns.items()
    }
    bucket_p95 = bucket_quantile(
        lambda bound: col(bucket_columns[bound]), metrics.DURATION_BOUNDS, 0.95
    )
    return exact_percentiles(
        calls, keys, latency, STANDARD_PERCENTILES, count_conditions, identity="call_id"
    ).select(*keys, "calls", *STANDARD_PERCENTILES, bucket_p95.alias("bucket_p95"))


def latency_percentiles_approx(
    spark: SparkSession, input_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate latency percentiles by hour, by day and overall from mergeable sketches of bounded size.

    The relative rank error is at most about `rank_error`; `calls` and `max_ms` are exact. Requires one pass
    over the data, whereas `latency_percentiles` requires two.
    """
    periods = array(format_hour("started_at"), format_day("started_at"), lit("all"))
    calls = (
        read_predictions(
            spark, input_dir, "service", "path", "started_at", "latency_ms"
        )
        .dropna()
        .withColumns({"route": col("path"), "period": explode(periods)})
    )
    estimates = percentile_approx(
        "latency_ms", list(STANDARD_PERCENTILES.values()), round(1 / rank_error)
    )
    return gather(
        calls,
        ["service", "route", "period"],
        calls=F.count("*"),
        max_ms=F.max("latency_ms"),
        **{
            f"{name}_ms": estimates[index]
            for index, name in enumerate(STANDARD_PERCENTILES)
        },
    )


def distinct_callers_approx(
    spark: SparkSession, input_dir: str, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct callers and request ids per service and day, with rollups labelled `*` and `all`.

    HyperLogLog sketches are built once per service and day, then merged for the rollups. Duplicates do not
    affect the sketches, so the input needs no deduplication.
    """
    sketch_inputs = {
        "callers": rate_limit_key(),
        "request_ids": null_if_empty("request_id"),
    }

    def estimate_cardinality(name: str) -> Column:
        # Union the sketch with itself, because an unmerged sketch's estimate also depends on input order.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged))

    return (
        read_table(spark, input_dir, "api_calls")
        .groupBy("service", date_of("started_at").alias("day"))
        .agg(
            *(
                hll_sketch_agg(value, sketch_bits).alias(name)
                for name, value in sketch_inputs.items()
            )
        )
        .withColumn("service", explode(array("service", lit("*"))))
        .withColumn("period", explode(array(format_day("day"), lit("all"))))
        .groupBy("service", "period")
        .agg(*(estimate_cardinality(name).alias(name) for name in sketch_inputs))
    )


def status_code_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count responses by status code per service and path, including rejections that the request counters omit.

    There is a column for each code that the service uses. `no_status` counts client disconnects before a response.
    """
    code = col("status_code")
    return (
        read_calls(spark, input_dir, "service", "path", "status_code")
        .groupBy("service", "path")
        .agg(
            F.count("*").alias("calls"),
            *(
                count_if(answered(status)).alias(f"s{status}")
                for status in PROFILED_CODES
            ),
            count_if(~code.isin(*PROFILED_CODES)).alias("other_status"),
            count_if(code.isNull()).alias("no_status"),
        )
    )


def slowest_requests(
    spark: SparkSession, input_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the `count` slowest predictions per service, with the share of latency spent on inference.

    Queue time and input size are included to distinguish queueing delays from expensive requests.
    """
    detail_columns = [
        "path",
        "status_code",
        "latency_ms",
        "queue_time_ms",
        "model_inference_ms",
        "input_rows",
    ]
    calls = read_predictions(spark, input_dir, "service", *detail_columns).filter(
        col("latency_ms").isNotNull()
    )
    return (
        top_n_per_key(calls, ["service"], [desc("latency_ms"), asc("call_id")], count)
        .select("service", "place", "call_id", *detail_columns)
        .withColumn("inference_share", try_divide("model_inference_ms", "latency_ms"))
    )


def lane_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the calls that the proxy routes to the CPU and GPU lanes, by service and routing reason.

    Probes always go to the CPU lane. Otherwise the device header takes precedence, followed by the batch path,
    which routes to the GPU lane.
    """
    return (
        read_calls(spark, input_dir, "service", "path", "device_header", "latency_ms")
        .withColumn("reason", routing_reason())
        .groupBy("service", lane(col("reason")).alias("lane"), "reason")
        .agg(
            F.count("*").alias("calls"),
            (
                F.count("*") / F.sum(F.count("*")).over(Window.partitionBy("service"))
            ).alias("share"),
            avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def request_id_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each call a trace id, using the caller's request id if present, and number the attempts per id.

    Generated ids are derived from `call_id`, so they are deterministic across reruns. On a collision with a
    caller-supplied id, the generated id is padded with `~` until it is longer than every conflicting id.
    """
    calls = read_calls(spark, input_dir, "request_id", "started_at").withColumn(
        "trace_id", null_if_empty("request_id")
    )
    trace_id = col("trace_id")
    attempt_order = Ordering(
        keys=["trace_id"],
        order=["started_at", "call_id"],
        block=period("started_at", CALL_BLOCK_SECONDS),
    )
    supplied_ids = with_row_number(
        calls.filter(trace_id.isNotNull()), attempt_order, "attempt_no", "attempts"
    ).select(
        "call_id", "trace_id", lit(False).alias("id_created"), "attempt_no", "attempts"
    )
    existing_ids = (
        read_table(spark, input_dir, "api_calls")
        .filter(col("request_id").startswith(GENERATED_ID_PREFIX))
        .groupBy(rtrim("request_id", lit("~")).alias("trace_id"))
        .agg(F.max("request_id").alias("longest"))
    )
    one = lit(1).cast("long")
    generated_ids = (
        calls.filter(trace_id.isNull())
        .select(
            "call_id",
            concat(lit(GENERATED_ID_PREFIX), col("call_id").cast("string")).alias(
                "trace_id"
            ),
        )
        .join(existing_ids, "trace_id", "left")
        .select(
            "call_id",
            coalesce(concat("longest", lit("~")), trace_id),
            lit(True),
            one,
            one,
        )
    )
    return supplied_ids.union(generated_ids)


def slo_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: str | None = None,
) -> DataFrame:
    """Evaluate each service's daily latency percentiles, error rate and timeout rate against the SLO thresholds.

    Writes `slo_report` and returns the stored report. Only the computed date partitions are overwritten: every
    date in the input, or just `day` (yyyy-MM-dd) if given.
    """
    keys = ["service", "report_date"]
    calls = read_raw_predictions(spark, input_dir)
    if day is not None:
        start = lit(day).cast("timestamp_ntz")
        calls = calls.filter(
            (col("started_at") >= start) & (col("started_at") < start + seconds(DAY))
        )
    calls = calls.withColumn("report_date", date_of("started_at"))
    count_conditions = {
        "calls": lit(True),
        "errors": answered(ERROR),
        "timeouts": answered(TIMEOUT),
    }
    rates = {
        "error_rate": col("errors") / col("calls"),
        "timeout_rate": col("timeouts") / col("calls"),
    }
    indicators = (
        exact_percentiles(
            calls,
            keys,
            col("latency_ms") / 1000,
            STANDARD_PERCENTILES,
            count_conditions,
            identity="call_id",
        )
        .withColumns(rates)
        .unpivot(keys, list(SLO_THRESHOLDS), "indicator", "value")
        .dropna()
    )
    bands = {
        name: service_level_band(col("value"), *thresholds)
        for name, thresholds in SLO_THRESHOLDS.items()
    }
    report = indicators.withColumn("band", translate("indicator", bands))
    return (
        OutputFolder(spark, output_dir)
        .table("slo_report", partition_by_column("report_date"))
        .overwrite_partitions(report)
    )


def _compute_cumulative_counters(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Compute running totals of request count and duration per key.

    Durations are summed as decimals so that floating-point rounding cannot decrease a counter at a day boundary.
    """
    running_totals = with_running_totals(
        deltas,
        Ordering(keys=keys, order=["ts"], block=period("ts", DAY)),
        requests_total=col("new_calls"),
        duration_sum=col("new_seconds").cast("decimal(28,12)"),
    )
    return running_totals.withColumn("duration_sum", col("duration_sum").cast("double"))


def _to_metric_samples(
    counters: DataFrame, labels: list[str], metric_columns: dict[str, str]
) -> DataFrame:
    """Unpivot counters into the `metric_samples` schema. `metric_columns` maps metric names to source columns."""
    values = [
        record(name=lit(name), value=col(column).cast("double"))
        for name, column in metric_columns.items()
    ]
    labelled = counters.withColumn(
        "labels", map_from_arrays(lit(labels), array(*labels))
    )
    samples = labelled.select("*", inline(array(*values)))
    return samples.select("instance_id", "service", "name", "labels", "ts", "value")
