"""Precomputed time series for the service dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    first,
    inline,
    lit,
    try_divide,
    when,
)

from wickwatch.functions import metrics
from wickwatch.functions.clock import MINUTE, tick_to_timestamp
from wickwatch.functions.columns import first_match, record, translate
from wickwatch.functions.metrics import bucket_bound, route_label
from wickwatch.operators.grouping import gather
from wickwatch.operators.metric_windows import (
    WINDOW,
    explode_ticks,
    collect_buckets,
    series_tracks,
    sum_tracks,
    with_quantiles,
)
from wickwatch.operators.percentiles import STANDARD_PERCENTILES
from wickwatch.operators.signals import subject_and_kind
from wickwatch.sources.sinks import OutputFolder, partition_by_column
from wickwatch.sources.tables import read_table

# Inclusive (yellow, red) thresholds for each gauge panel.
GAUGE_BANDS = {"total_rate": (50, 100), "p95_latency": (2, 5)}

# Measures required by the panels for each metric.
_MEASURES = {
    metrics.REQUESTS_TOTAL: ["increase", "last_minute"],
    metrics.TIMEOUTS_TOTAL: ["increase"],
    metrics.SECURITY_EVENTS_TOTAL: ["increase"],
    metrics.RATE_LIMIT_HITS_TOTAL: ["increase"],
    metrics.CONCURRENT_REQUESTS: ["latest"],
    metrics.DURATION_BUCKETS: ["increase"],
    metrics.INFERENCE_BUCKETS: ["increase"],
    metrics.INPUT_SIZE_BUCKETS: ["increase"],
}


def dashboard_panels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    routes: Sequence[str] | None = None,
) -> DataFrame:
    """Compute all time series of the nine panels per service and tick, in a single pass over the samples.

    The panels show concurrent requests, one-minute request rates, and five-minute latency, failures, inference time,
    input size and security events. The two gauge panels also include a colour `band`.

    `routes` filters only metrics that have a route label. Overwrites `dashboard`, partitioned by panel.
    """
    samples = read_table(spark, input_dir, "metric_samples")
    if routes is not None:
        samples = samples.filter(
            route_label().isNull() | route_label().isin(list(routes))
        )
    value = col("value")
    colours = {
        panel: first_match({"red": value >= red, "yellow": value >= yellow}, "green")
        for panel, (yellow, red) in GAUGE_BANDS.items()
    }
    panels = (
        _build_panel_series(_service_totals(samples))
        .filter(value.isNotNull())
        .select(
            "service", "panel", "legend", tick_to_timestamp("tick").alias("ts"), "value"
        )
        .withColumn("band", translate("panel", colours))
    )
    return (
        OutputFolder(spark, output_dir)
        .table("dashboard", partition_by_column("panel"))
        .overwrite(panels)
    )


def _service_totals(samples: DataFrame) -> DataFrame:
    """Sum each `measure` across a service's instances into one `track`, or into quantile tracks for histograms."""
    keys = ["service", "subject", "name", "kind", "measure"]
    tracks = series_tracks(
        samples.filter(col("name").isin(*_MEASURES)),
        ["increase", "latest"],
        keep=["service"],
        shorter_increases={"last_minute": MINUTE},
    )
    track_by_measure = {
        measure: col(measure) for measure in ("increase", "latest", "last_minute")
    }
    required_tracks = (
        tracks.withColumns({**subject_and_kind(), "le": bucket_bound()})
        .withColumn(
            "measure",
            explode(
                translate("name", {name: lit(cols) for name, cols in _MEASURES.items()})
            ),
        )
        .withColumn("track", translate("measure", track_by_measure))
    )
    totals = gather(
        sum_tracks(required_tracks, [*keys, "le"], "track"),
        [*keys, "block"],
        track=first("track"),
        buckets=collect_buckets("le", "track"),
    )
    return with_quantiles(totals, STANDARD_PERCENTILES)


def _build_panel_series(totals: DataFrame) -> DataFrame:
    """Map service totals to panel series, computing each value as a sum divided by a panel-specific divisor.

    The `above` and `below` columns flag whether a track contributes to the numerator and denominator, respectively.
    """
    subject, kind, track = map(col, ("subject", "kind", "track"))

    def make_series(
        panel: str,
        *legend: Column | str,
        source: str = "track",
        in_num: Column | bool = True,
        in_denom: bool = False,
    ) -> Column:
        text = concat_ws(" ", *map(lit, legend))
        return record(
            panel=lit(panel),
            legend=text,
            track=col(source),
            above=lit(in_num),
            below=lit(in_denom),
        )

    def make_quantile_series(panel: str, *names: str) -> list[Column]:
        return [make_series(panel, name, subject, source=name) for name in names]

    series_by_metric = {
        metrics.REQUESTS_TOTAL: [
            make_series(
                "failures", "error", subject, in_num=kind == "error", in_denom=True
            ),
            make_series("failures", "timeout", subject, in_num=False, in_denom=True),
        ],
        metrics.TIMEOUTS_TOTAL: [make_series("failures", "timeout", subject)],
        metrics.CONCURRENT_REQUESTS: [make_series("concurrency", "total")],
        metrics.DURATION_BUCKETS: [
            make_series("p95_latency", subject, source="p95"),
            *make_quantile_series("latency", "p50", "p95", "p99"),
        ],
        metrics.INFERENCE_BUCKETS: make_quantile_series("inference", "p50", "p95"),
        metrics.INPUT_SIZE_BUCKETS: make_quantile_series("input_size", "p95"),
        metrics.SECURITY_EVENTS_TOTAL: [make_series("security", kind, subject)],
        metrics.RATE_LIMIT_HITS_TOTAL: [make_series("security", "rate_limit", subject)],
    }
    rate_series = array(
        make_series("request_rate", subject, kind), make_series("total_rate", "total")
    )
    entries = when(col("measure") == "last_minute", rate_series).otherwise(
        translate(
            "name", {name: array(*series) for name, series in series_by_metric.items()}
        )
    )
    numerator = F.sum(when(col("above"), track).otherwise(0.0))
    request_count = F.sum(when(col("below"), track).otherwise(0.0))
    divisors = {
        "request_rate": MINUTE,
        "total_rate": MINUTE,
        "security": WINDOW,
        "failures": request_count,
    }
    partition_keys = ["service", "block", "panel", "legend"]
    return (
        explode_ticks(
            totals.select("service", "block", inline(entries)).repartition(
                *partition_keys
            ),
            ["track"],
        )
        .groupBy(*partition_keys, "tick")
        .agg(try_divide(numerator, translate("panel", divisors, 1)).alias("value"))
    )
