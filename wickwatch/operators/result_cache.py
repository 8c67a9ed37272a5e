"""Simulate a TTL result cache to determine which requests need a forecast and which can reuse an earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    inline,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from wickwatch.functions.arrays import last
from wickwatch.functions.clock import MINUTE, period, seconds
from wickwatch.operators.joins import asof_join
from wickwatch.operators.ordered import Ordering, with_lag_lead
from wickwatch.operators.validation import is_accepted
from wickwatch.sources.sinks import materialise

CACHE_TTL_SECONDS = 10 * MINUTE

# An input with more distinct request times than this is a hot key and is never collected into one task.
SEQUENTIAL_SCAN_LIMIT = 20_000


def fingerprint_requests(validated_df: DataFrame) -> DataFrame:
    """Return each accepted request's identifying columns and its cache key, `input`: a hash of all forecast inputs.

    The hash is computed over parsed values, so JSON formatting, key order and series ids do not affect it.
    """
    inputs = transform(
        "items", lambda item: item.dropFields("series_id", "overridden", "header_valid")
    )
    hash_input = concat(to_json(array("service", "route")), inputs.cast("string"))
    return validated_df.filter(is_accepted()).select(
        "request_no",
        "service",
        "route",
        "sent_at",
        unhex(sha2(hash_input, 256)).alias("input"),
    )


def find_cache_misses(
    requests_df: DataFrame,
    lifetime: int = CACHE_TTL_SECONDS,
    walk_limit: int = SEQUENTIAL_SCAN_LIMIT,
) -> DataFrame:
    """Return (input, sent_at, request_no) for each request sent at least `lifetime` seconds after the previous miss.

    Each miss depends on the previous one. Most inputs are scanned sequentially as one short array each;
    hot keys are resolved across the cluster by pointer jumping.
    """
    arrivals_df = requests_df.groupBy("input", "sent_at").agg(
        F.min("request_no").alias("request_no")
    )
    hot_keys_df = (
        arrivals_df.groupBy("input")
        .count()
        .filter(col("count") > walk_limit)
        .select("input")
    )
    if hot_keys_df.isEmpty():
        return _find_misses_sequentially(arrivals_df, lifetime)
    hot_keys_df = materialise(hot_keys_df)
    return _find_misses_sequentially(
        arrivals_df.join(hot_keys_df, "input", "left_anti"), lifetime
    ).unionByName(
        _find_misses_by_pointer_jumping(
            materialise(arrivals_df.join(hot_keys_df, "input", "left_semi")), lifetime
        )
    )


def with_serving_miss(
    requests_df: DataFrame, misses_df: DataFrame, lifetime: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Add `served_by` and `served_at`: the miss whose result is cached when the request arrives.

    A time bucket one TTL wide holds at most one miss per input, so each request joins to at most two candidates.
    """
    time_bucket = period("sent_at", lifetime)
    cache_entries_df = misses_df.select(
        "input",
        explode(array(time_bucket, time_bucket + 1)).alias("_slot"),
        col("request_no").alias("served_by"),
        col("sent_at").alias("served_at"),
    )
    age = col("sent_at") - col("served_at")
    return (
        requests_df.withColumn("_slot", time_bucket)
        .join(cache_entries_df, ["input", "_slot"])
        .filter((age >= seconds(0)) & (age < seconds(lifetime)))
        .drop("_slot")
    )


def _find_misses_sequentially(arrivals_df: DataFrame, lifetime: int) -> DataFrame:
    def append_if_expired(misses: Column, arrival: Column) -> Column:
        is_expired = arrival["sent_at"] >= last(misses)["sent_at"] + seconds(lifetime)
        return when(is_expired, concat(misses, array(arrival))).otherwise(misses)

    return (
        arrivals_df.groupBy("input")
        .agg(
            sort_array(collect_list(struct("sent_at", "request_no"))).alias("arrivals")
        )
        .select(
            "input",
            inline(aggregate("arrivals", F.slice("arrivals", 1, 1), append_if_expired)),
        )
    )


def _find_misses_by_pointer_jumping(arrivals_df: DataFrame, lifetime: int) -> DataFrame:
    """Find cache misses in O(log n) iterations, where n is the length of the longest unbroken chain of misses.

    An arrival after a gap of at least one TTL is always a miss. Each arrival points to the one that would be
    the next miss if it were a miss itself. Each iteration follows these pointers from the known misses and
    then doubles the jump distance.
    """
    keys = ["input", "sent_at"]
    times_df = arrivals_df.select(*keys)
    ordering = Ordering(
        keys=["input"], order=["sent_at"], block=period("sent_at", 4 * lifetime)
    )
    gap = col("sent_at") - col("previous")
    misses_df = materialise(
        with_lag_lead(times_df, ordering, previous=("sent_at", -1))
        .filter(gap.isNull() | (gap >= seconds(lifetime)))
        .select(*keys)
    )
    expiry_df = times_df.withColumn("expires_at", col("sent_at") + seconds(lifetime))
    pointers_df = materialise(
        asof_join(
            expiry_df,
            times_df,
            ["input"],
            "expires_at",
            ["sent_at"],
            lifetime,
            forward=True,
        )
        .select(*keys, col("match.sent_at").alias("target"))
        .dropna()
    )
    while not pointers_df.isEmpty():
        next_misses_df = misses_df.join(pointers_df, keys).select(
            "input", col("target").alias("sent_at")
        )
        misses_df = materialise(misses_df.union(next_misses_df).distinct())
        two_hop_df = pointers_df.join(
            pointers_df.toDF("input", "target", "beyond"), ["input", "target"]
        )
        pointers_df = materialise(
            two_hop_df.select(*keys, col("beyond").alias("target"))
        )
    return arrivals_df.join(misses_df, keys, "left_semi")
