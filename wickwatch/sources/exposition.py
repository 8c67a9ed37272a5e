"""Parse metric scrapes in the Prometheus text exposition format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    exists,
    instr,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from wickwatch.functions import metrics
from wickwatch.functions.columns import any_of, first_match
from wickwatch.operators.barrier import compute_once

# Scrape failure reasons, in the order they are checked.
SCRAPE_FAILURE_REASONS = ("no_answer", "http_error", "no_body", "unreadable_line")

# Possessive quantifiers keep matching linear and avoid stack overflows on long labels.
_LABEL_PATTERN = r'(\w++)="((?:[^"\\]++|\\[\\"n])*+)"'
_NEXT_LABEL_PATTERN = rf"\G[{{,]{_LABEL_PATTERN}"
_VALUE_PATTERN = r"[+-]?\d++(?:\.\d*+)?(?:[eE][+-]?\d++)?|NaN|[+-]Inf"
_VALID_LINE_PATTERN = rf"\A(?:\z|#|\w++(?:\{{(?:{_LABEL_PATTERN}(?:,{_LABEL_PATTERN})*+)?\}})? (?:{_VALUE_PATTERN})\z)"


@dataclass(frozen=True)
class RelabelConfig:
    """Metric name prefixes to drop, and labels to set on the service's own metrics."""

    drop_prefixes: Sequence[str] = ("process_", "python_")
    label_prefix: str = "api_"
    labels: Mapping[str, str] = field(default_factory=lambda: {"team": "ml-platform"})


def validate_scrapes(scrapes: DataFrame) -> DataFrame:
    """Add a failure `reason` column, null for valid scrapes. One malformed line invalidates the whole scrape."""
    malformed = exists(
        split("body", "\n"), lambda line: ~line.rlike(_VALID_LINE_PATTERN)
    )
    status = col("http_status")
    reason = first_match(
        dict(
            zip(
                SCRAPE_FAILURE_REASONS,
                (status.isNull(), status != 200, col("body").isNull(), malformed),
            )
        )
    )
    return compute_once(scrapes, reason=reason)


def scraped_samples(validated_scrapes: DataFrame) -> DataFrame:
    """Explode valid scrapes into one row per sample, and add an `up` sample as line 0 for every scrape."""
    is_valid = col("reason").isNull()
    text = when(is_valid, concat(lit(f"{metrics.UP} 1\n"), "body")).otherwise(
        f"{metrics.UP} 0"
    )
    line = col("line")
    label_text = substring(line, nullif(instr(line, "{"), lit(0)), octet_length(line))
    keys, values = (
        coalesce(
            regexp_extract_all(label_text, lit(_NEXT_LABEL_PATTERN), group), array()
        )
        for group in (1, 2)
    )
    return (
        validated_scrapes.select(
            "*", posexplode(split(text, "\n")).alias("line_no", "line")
        )
        .filter((line != "") & ~line.startswith("#"))
        .withColumns({"keys": keys, "texts": values})
        .select(
            "scrape_id",
            "line_no",
            "instance_id",
            "service",
            col("scraped_at").alias("ts"),
            substring_index(substring_index(line, "{", 1), " ", 1).alias("name"),
            _build_label_map(col("keys"), col("texts"), line).alias("labels"),
            substring_index(line, " ", -1).cast("double").alias("value"),
        )
    )


def relabel(samples: DataFrame, rules: RelabelConfig) -> DataFrame:
    """Drop metrics by prefix and set the configured labels on service metrics, overwriting conflicting keys."""
    name, labels = col("name"), col("labels")
    new_labels = create_map(
        *(lit(text) for pair in rules.labels.items() for text in pair)
    )
    has_conflict = any_of(map_contains_key(labels, key) for key in rules.labels)
    other_labels = when(
        has_conflict, map_filter(labels, lambda key, _: ~key.isin(list(rules.labels)))
    ).otherwise(labels)
    return samples.filter(
        ~any_of(name.startswith(prefix) for prefix in rules.drop_prefixes)
    ).withColumn(
        "labels",
        when(
            name.startswith(rules.label_prefix), map_concat(other_labels, new_labels)
        ).otherwise(labels),
    )


def _build_label_map(keys: Column, values: Column, line: Column) -> Column:
    """Build a line's label map. Map keys must be unique, so keep the last value of a duplicate key."""
    unique_keys = array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return element_at(values, -array_position(reverse(keys), key).cast("int"))

    use_fast_path = (size(unique_keys) == size(keys)) & ~line.contains("\\")
    return when(use_fast_path, map_from_arrays(keys, values)).otherwise(
        map_from_arrays(
            unique_keys, transform(transform(unique_keys, get_last_value), _unescape)
        )
    )


def _unescape(text: Column) -> Column:
    """Unescape a label value. Split on escaped backslashes first so one followed by `n` does not become a newline."""
    segments = transform(
        split(text, r"\\\\"),
        lambda segment: replace(
            replace(segment, lit(r"\n"), lit("\n")), lit(r"\""), lit('"')
        ),
    )
    return when(text.contains("\\"), array_join(segments, "\\")).otherwise(text)
