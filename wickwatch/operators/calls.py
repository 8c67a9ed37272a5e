"""Operators for gateway calls: service policies, access control and in-flight request counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    floor,
    inline,
    lit,
    split,
    when,
)

from wickwatch.functions.calls import UNKNOWN, rate_limit_key
from wickwatch.functions.clock import (
    MINUTE,
    milliseconds,
    period,
    seconds_between,
    truncate,
)
from wickwatch.functions.columns import first_match, is_true, null_if_empty, record
from wickwatch.operators.joins import (
    HEAVY_BLOCK_MIN_BYTES,
    MAX_SALTED_KEYS,
    broadcast_heavy_hitters,
    lookup_join,
)
from wickwatch.operators.sizing import estimated_bytes
from wickwatch.settings import ServicePolicy

# Addresses treated as localhost, and paths exempt from access control.
LOOPBACK_HOSTS = ("127.0.0.1", "::1", "localhost")
AUTH_EXEMPT_PATHS = ("/v1/healthz", "/v1/readyz", "/metrics", "/v1/metrics")

# Calls are sorted within time blocks of this length. Blocks that exceed BURST_EVENTS are split by millisecond.
CALL_BLOCK_SECONDS = 10
BURST_EVENTS = 1_000_000


def with_policy(
    df: DataFrame,
    services: DataFrame,
    defaults: ServicePolicy,
    setting_names: Sequence[str],
) -> DataFrame:
    """Add the given settings for each row's service, falling back to `defaults` for unknown services and null values.

    `container_whitelist` is returned as an array of names. It is split once per service, not once per row.
    """

    def parse_setting(name: str, value: Column) -> Column:
        return parse_whitelist(value) if name == "container_whitelist" else value

    settings = services.select(
        "service",
        *(parse_setting(name, col(name)).alias(name) for name in setting_names),
    )
    return lookup_join(df, settings, "service", "call_id").withColumns(
        {
            name: coalesce(name, parse_setting(name, lit(getattr(defaults, name))))
            for name in setting_names
        }
    )


def parse_whitelist(text: Column) -> Column:
    """Split a comma-separated list, trimming whitespace and dropping empty entries."""
    return array_remove(split(text, r"(?U)\A\s+|\s*,\s*|\s+\z"), "")


def with_access_decisions(
    calls: DataFrame,
    services: DataFrame,
    dns_records: DataFrame,
    defaults: ServicePolicy,
) -> DataFrame:
    """Add the `caller` identity and the access control `decision`: disabled, bypass, authorized or unauthorized.

    Addresses are resolved by joining to `dns_records`, so tasks make no DNS lookups and reruns are deterministic.
    """
    host = col("client_host")
    identity = coalesce(
        null_if_empty("container"),
        when(host.isin(*LOOPBACK_HOSTS), "localhost"),
        null_if_empty(coalesce("hostname", host)),
    )
    decision = first_match(
        {
            "disabled": ~col("security_enabled"),
            "bypass": col("path").isin(*AUTH_EXEMPT_PATHS),
            "authorized": array_contains("container_whitelist", identity),
        },
        otherwise="unauthorized",
    )
    resolved = lookup_join(
        calls,
        dns_records.withColumnRenamed("ip", "client_host"),
        "client_host",
        "call_id",
    )
    return with_policy(
        resolved, services, defaults, ["security_enabled", "container_whitelist"]
    ).select(
        *calls.columns,
        coalesce(identity, lit(UNKNOWN)).alias("caller"),
        decision.alias("decision"),
    )


def rate_limited_calls(
    calls: DataFrame, services: DataFrame, defaults: ServicePolicy
) -> DataFrame:
    """Return the calls that are subject to a rate limit, with their `caller`, `minute_start` and `call_limit`."""
    return (
        with_policy(
            calls, services, defaults, ["rate_limit_enabled", "rate_limit_per_minute"]
        )
        .filter("rate_limit_enabled")
        .withColumns(
            {"caller": rate_limit_key(), "minute_start": truncate("started_at", MINUTE)}
        )
        .withColumnRenamed("rate_limit_per_minute", "call_limit")
    )


def has_positive_latency() -> Column:
    """Return whether a call's latency rounds to at least one microsecond."""
    return col("latency_ms") * 1000 >= 0.5


def count_in_flight(
    calls: DataFrame, scopes: Mapping[str, Sequence[str]], keep: Sequence[str]
) -> DataFrame:
    """Return each call's `keep` columns, `started_at` and the number of calls in flight at that time in each scope.

    A call is in flight from `started_at` (inclusive) until `latency_ms` later (exclusive), in whole microseconds.
    A call with zero or unknown latency still gets counts, but is never counted as in flight itself.
    `scopes` maps each output column to its grouping columns; an empty sequence means all calls.
    The count is a running sum of +1 start events and -1 end events, partitioned into time blocks. Each block begins
    with carry-over rows for the calls already in flight, so even the widest scope is computed in parallel.
    """
    keys = sorted({key for columns in scopes.values() for key in columns})
    start = col("started_at")
    end = when(has_positive_latency(), col("started_at") + milliseconds("latency_ms"))
    deltas = array(
        record(time=start, change=is_true(has_positive_latency()).cast("int")),
        record(time=end, change=lit(-1)),
    )
    events = calls.select(*dict.fromkeys([*keep, *keys]), inline(deltas)).dropna(
        subset="time"
    )
    events = _with_blocks(
        events, may_have_bursts=estimated_bytes(calls) >= HEAVY_BLOCK_MIN_BYTES
    )
    shared_keys = [
        key for key in keys if all(key in columns for columns in scopes.values())
    ]

    def build_scope_key(name: str) -> Column:
        return record(
            scope=lit(name),
            **{key: when(lit(key in scopes[name]), col(key)) for key in keys},
        )

    preceding_blocks = (
        Window.partitionBy("scope", *keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        events.select("block", "change", inline(array(*map(build_scope_key, scopes))))
        .groupBy("scope", *keys, "block")
        .agg(F.sum(F.sum("change")).over(preceding_blocks).alias("change"))
        .filter(col("change") > 0)
    )

    def running_count(name: str) -> Column:
        in_scope = col("scope").isNull() | (col("scope") == name)
        window = Window.partitionBy("block", *scopes[name]).orderBy(
            asc_nulls_first("time")
        )
        return F.sum(when(in_scope, col("change"))).over(window)

    return (
        events.unionByName(carry_over, allowMissingColumns=True)
        .repartition("block", *shared_keys)
        .withColumns({name: running_count(name) for name in scopes})
        .filter(col("scope").isNull() & (col("change") >= 0))
        .select(*keep, col("time").alias("started_at"), *scopes)
    )


def _with_blocks(events: DataFrame, may_have_bursts: bool) -> DataFrame:
    """Add a `block` id that increases with `time`."""
    events = events.withColumn("block", period("time", CALL_BLOCK_SECONDS))
    if not may_have_bursts:
        return events
    skewed_blocks = events.groupBy("block").count().filter(col("count") > BURST_EVENTS)
    offset_ms = floor(
        seconds_between(truncate("time", CALL_BLOCK_SECONDS), "time") * 1000
    )
    sub_block = col("block") * (CALL_BLOCK_SECONDS * 1000) + when(
        col("count").isNull(), 0
    ).otherwise(offset_ms)
    flagged = events.join(
        broadcast_heavy_hitters(skewed_blocks, "count", MAX_SALTED_KEYS),
        "block",
        "left",
    )
    return flagged.withColumn("block", sub_block).drop("count")
