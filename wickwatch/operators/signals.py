"""Signals: derived metrics that alert rules and release checks compare against thresholds.

All signals are computed in one pass over the samples. A signal has one value per instance, tick and subject;
the subject is the route or container it describes, or empty for instance-level signals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, try_divide, when

from wickwatch.functions import metrics
from wickwatch.functions.columns import translate
from wickwatch.functions.metrics import bucket_bound, label, sorted_labels
from wickwatch.operators.grouping import gather
from wickwatch.operators.metric_windows import (
    WINDOW,
    explode_ticks,
    collect_buckets,
    series_tracks,
    sum_metric,
    with_quantiles,
)

SUBJECT_LABELS = {
    metrics.DURATION_BUCKETS: "route",
    metrics.REQUESTS_TOTAL: "route",
    metrics.INFERENCE_BUCKETS: "endpoint",
    metrics.INPUT_SIZE_BUCKETS: "endpoint",
    metrics.TIMEOUTS_TOTAL: "endpoint",
    metrics.SECURITY_EVENTS_TOTAL: "container",
    metrics.RATE_LIMIT_HITS_TOTAL: "container",
    metrics.MEMORY_USAGE: "name",
    metrics.MEMORY_LIMIT: "name",
}
CONTAINER_METRICS = (
    metrics.SECURITY_EVENTS_TOTAL,
    metrics.RATE_LIMIT_HITS_TOTAL,
    metrics.MEMORY_USAGE,
    metrics.MEMORY_LIMIT,
)
KIND_LABELS = {metrics.REQUESTS_TOTAL: "status", metrics.SECURITY_EVENTS_TOTAL: "event"}

# Series sharing these keys must be co-located. Callers choose the containers, so their cardinality per instance is unbounded.
_PARTITION_KEYS = ("instance_id", "block", "container")


@dataclass(frozen=True)
class Signal:
    """A signal's input metrics and its aggregate expression over one subject's series windows."""

    reads: tuple[str, ...]
    measure: Callable[[], Column]


def subject_and_kind() -> dict[str, Column]:
    """Map metric-specific labels to common `subject` and `kind` columns. `kind` is the status or event, if any."""
    return {
        "subject": coalesce(label(translate("name", SUBJECT_LABELS)), lit("")),
        "kind": label(translate("name", KIND_LABELS)),
    }


def increase(metric_name: str, kind: str | None = None) -> Column:
    """Return an aggregate that sums the increase of a metric's series, optionally filtered by `kind`."""
    return sum_metric("increase", metric_name, col("kind") == kind if kind else None)


def _latest(metric_name: str, kind: str | None = None) -> Column:
    return sum_metric("latest", metric_name, col("kind") == kind if kind else None)


def _p95(metric_name: str) -> Column:
    return F.max(when(col("name") == metric_name, col("p95")))


def _sum_over_instance(agg_expr: Column) -> Column:
    """Sum an aggregate over all of an instance's non-container series."""
    return F.sum(agg_expr).over(Window.partitionBy("tick", *_PARTITION_KEYS))


def _memory_usage_ratio() -> Column:
    ratio = try_divide(_latest(metrics.MEMORY_USAGE), _latest(metrics.MEMORY_LIMIT))
    return when(col("subject").contains(metrics.API_CONTAINER), ratio)


def _within_bound_ratio() -> Column:
    return try_divide(
        sum_metric("bounded", metrics.DURATION_BUCKETS),
        sum_metric("unbounded", metrics.DURATION_BUCKETS),
    )


SIGNALS = {
    "up": Signal((metrics.UP,), lambda: _latest(metrics.UP)),
    "concurrency": Signal(
        (metrics.CONCURRENT_REQUESTS,), lambda: _latest(metrics.CONCURRENT_REQUESTS)
    ),
    "memory_share": Signal(
        (metrics.MEMORY_USAGE, metrics.MEMORY_LIMIT), _memory_usage_ratio
    ),
    "request_rate": Signal(
        (metrics.REQUESTS_TOTAL,), lambda: increase(metrics.REQUESTS_TOTAL) / WINDOW
    ),
    "error_rate": Signal(
        (metrics.REQUESTS_TOTAL,),
        lambda: increase(metrics.REQUESTS_TOTAL, "error") / WINDOW,
    ),
    "timeout_rate": Signal(
        (metrics.TIMEOUTS_TOTAL,), lambda: increase(metrics.TIMEOUTS_TOTAL) / WINDOW
    ),
    "rate_limit_rate": Signal(
        (metrics.RATE_LIMIT_HITS_TOTAL,),
        lambda: increase(metrics.RATE_LIMIT_HITS_TOTAL) / WINDOW,
    ),
    "unauthorized_rate": Signal(
        (metrics.SECURITY_EVENTS_TOTAL,),
        lambda: increase(metrics.SECURITY_EVENTS_TOTAL, "unauthorized") / WINDOW,
    ),
    "error_share": Signal(
        (metrics.REQUESTS_TOTAL,),
        lambda: try_divide(
            increase(metrics.REQUESTS_TOTAL, "error"), increase(metrics.REQUESTS_TOTAL)
        ),
    ),
    "instance_error_share": Signal(
        (metrics.REQUESTS_TOTAL,),
        lambda: try_divide(
            _sum_over_instance(increase(metrics.REQUESTS_TOTAL, "error")),
            _sum_over_instance(increase(metrics.REQUESTS_TOTAL)),
        ),
    ),
    "timeout_share": Signal(
        (metrics.TIMEOUTS_TOTAL, metrics.REQUESTS_TOTAL),
        lambda: try_divide(
            increase(metrics.TIMEOUTS_TOTAL), increase(metrics.REQUESTS_TOTAL)
        ),
    ),
    "errors_while_up": Signal(
        (metrics.REQUESTS_TOTAL, metrics.UP),
        lambda: when(
            _sum_over_instance(_latest(metrics.UP)) == 1,
            _latest(metrics.REQUESTS_TOTAL, "error"),
        ),
    ),
    "duration_p95": Signal(
        (metrics.DURATION_BUCKETS,), lambda: _p95(metrics.DURATION_BUCKETS)
    ),
    "inference_p95": Signal(
        (metrics.INFERENCE_BUCKETS,), lambda: _p95(metrics.INFERENCE_BUCKETS)
    ),
    # Histogram quantiles are capped at the largest finite bound, so a p95 above it must be detected with this ratio.
    "share_within_largest_bound": Signal(
        (metrics.DURATION_BUCKETS,), _within_bound_ratio
    ),
}


def required_metrics(signals: Collection[str]) -> list[str]:
    """Return the sorted names of the metrics that the signals depend on."""
    return sorted({name for signal in signals for name in SIGNALS[signal].reads})


def compute_signals(
    samples_df: DataFrame, signals: Collection[str], counts_df: DataFrame | None = None
) -> DataFrame:
    """Compute one column per signal for each instance_id, subject and tick. Containers and routes get separate rows.

    Series are repartitioned before their tracks are exploded, so per-tick rows are never shuffled. The few routes of
    an instance and block are co-located, while its containers are distributed across partitions.
    """
    upper_bound = col("le")
    filtered_df = samples_df.filter(col("name").isin(required_metrics(signals)))
    series_df = series_tracks(filtered_df, ["increase", "latest"], counts=counts_df)
    labels_without_le = F.filter(sorted_labels(), lambda entry: entry["key"] != "le")
    labelled_df = series_df.withColumns(
        {**subject_and_kind(), "le": bucket_bound(), "labels": labels_without_le}
    )
    # Merge each histogram's buckets into one row. Every other series forms its own group.
    tracks = {
        "increase": when(upper_bound.isNull(), col("increase")),
        "latest": when(upper_bound.isNull(), col("latest")),
        "bounded": when(upper_bound == max(metrics.DURATION_BOUNDS), col("increase")),
        "unbounded": when(upper_bound == math.inf, col("increase")),
    }
    merged_df = gather(
        labelled_df,
        ["instance_id", "block", "name", "subject", "kind", "labels"],
        buckets=collect_buckets("le", "increase"),
        **{name: first(track, ignorenulls=True) for name, track in tracks.items()},
    )
    container = when(col("name").isin(*CONTAINER_METRICS), col("subject")).otherwise("")
    partitioned_df = (
        with_quantiles(merged_df, {"p95": 0.95})
        .withColumn("container", container)
        .repartition(*_PARTITION_KEYS)
    )
    return (
        explode_ticks(partitioned_df, [*tracks, "p95"])
        .groupBy(*_PARTITION_KEYS, "subject", "tick")
        .agg(*(SIGNALS[name].measure().alias(name) for name in sorted(signals)))
    )
