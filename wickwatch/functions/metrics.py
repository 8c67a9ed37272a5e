"""Service metric names and helpers for labels and histograms."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    lit,
    map_entries,
    map_keys,
    reverse,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
)

from wickwatch.functions.columns import all_of, record

UP = "up"
REQUESTS_TOTAL = "api_requests_total"
TIMEOUTS_TOTAL = "api_timeouts_total"
SECURITY_EVENTS_TOTAL = "api_security_events_total"
RATE_LIMIT_HITS_TOTAL = "api_rate_limit_hits_total"
CONCURRENT_REQUESTS = "api_concurrent_requests"
DURATION_SUM = "api_request_duration_seconds_sum"
DURATION_COUNT = "api_request_duration_seconds_count"
DURATION_BUCKETS = "api_request_duration_seconds_bucket"
INFERENCE_BUCKETS = "api_model_inference_seconds_bucket"
INPUT_SIZE_BUCKETS = "api_prediction_input_size_bucket"
MEMORY_USAGE = "container_memory_usage_bytes"
MEMORY_LIMIT = "container_spec_memory_limit_bytes"

# Name substring that identifies the service's containers.
API_CONTAINER = "forecast-api"

# Finite bucket upper bounds for the service's three histograms.
DURATION_BOUNDS = (0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0)
INFERENCE_BOUNDS = (0.05, 0.1, 0.5, 1.0, 2.0, 5.0, 10.0)
INPUT_SIZE_BOUNDS = (50, 100, 200, 400, 800, 1600)


def label(key: str | Column) -> Column:
    """Return the value of a sample's label, or null if it is missing."""
    return try_element_at(col("labels"), lit(key))


def route_label() -> Column:
    """Return the `route` label, falling back to `endpoint`, which some metrics use instead."""
    return coalesce(label("route"), label("endpoint"))


def bucket_bound() -> Column:
    """Return the upper bound of a histogram bucket series, or null for other series."""
    return label("le").try_cast("double")


def sorted_labels() -> Column:
    """Return label entries ordered by key for comparison and grouping. Most sets are small enough to skip the sort."""
    keys = map_keys("labels")
    entries = map_entries("labels")
    return (
        when(size(keys) > 2, sort_array(entries))
        .when(get(keys, 0) > get(keys, 1), reverse(entries))
        .otherwise(entries)
    )


def label_text(entries: Column) -> Column:
    """Format `sorted_labels` as comma-separated `key=value` pairs for display."""
    return array_join(
        transform(entries, lambda entry: concat_ws("=", entry["key"], entry["value"])),
        ",",
    )


def is_counter() -> Column:
    """Check whether a sample belongs to a plain counter rather than a gauge or histogram."""
    return col("name").endswith("_total")


def counter_increment(value: Column, previous: Column) -> Column:
    """Return a counter's increase since the previous sample. A decrease is treated as a reset to zero."""
    return when(value < previous, value).otherwise(value - previous)


@dataclass(frozen=True)
class Selector:
    """Selects a metric's series by exact label values and fully anchored label regexes."""

    name: str
    equal: Mapping[str, str] = field(default_factory=dict)
    matching: Mapping[str, str] = field(default_factory=dict)

    def condition(self) -> Column:
        """Return the filter condition for samples that match this selector."""
        return (
            (col("name") == self.name)
            & all_of(label(key) == value for key, value in self.equal.items())
            & all_of(
                label(key).rlike(rf"(?s)\A(?:{pattern})\z")
                for key, pattern in self.matching.items()
            )
        )


def cumulative_buckets(value: Column, bounds: Sequence[float]) -> Column:
    """Aggregate values into a cumulative histogram: an array of (le, count) ending with the +Inf bucket."""
    return array(
        *(
            record(le=lit(float(le)), count=count_if(value <= le))
            for le in (*bounds, math.inf)
        )
    )


def bucket_quantile(
    get_cumulative_count: Callable[[float], Column],
    bounds: Sequence[float],
    quantile: float,
) -> Column:
    """Estimate a quantile from cumulative bucket counts by linear interpolation."""
    rank = get_cumulative_count(math.inf) * quantile
    estimates = []
    lower_bound = 0.0
    lower_count = lit(0)
    for bound in bounds:
        count = get_cumulative_count(bound)
        estimates.append(
            when(
                count >= rank,
                lower_bound
                + (bound - lower_bound)
                * try_divide(rank - lower_count, count - lower_count),
            )
        )
        lower_bound, lower_count = bound, count
    return coalesce(*estimates, lit(float(lower_bound)))
