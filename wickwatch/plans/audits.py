"""Jobs that replay the service's policies over recorded calls and report enforcement mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wickwatch.functions.calls import (
    HTTP_FORBIDDEN,
    TIMEOUT,
    HTTP_PAYLOAD_TOO_LARGE,
    HTTP_TOO_MANY_REQUESTS,
    answered,
    rate_limit_key,
)
from wickwatch.functions.clock import period
from wickwatch.functions.columns import is_true
from wickwatch.functions.numeric import MEGABYTE
from wickwatch.operators.calls import (
    with_access_decisions,
    rate_limited_calls,
    with_policy,
)
from wickwatch.operators.joins import lookup_join
from wickwatch.operators.ordered import Ordering, with_running_totals
from wickwatch.settings import DEFAULT_POLICY, ServicePolicy
from wickwatch.sources.inputs import read_calls, read_predictions
from wickwatch.sources.sinks import OutputFolder, materialise
from wickwatch.sources.tables import read_table


def access_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    defaults: ServicePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Replay access control over all calls and flag those whose response contradicts the expected decision.

    Writes `access_audit`, and `security_events` with the counts of checked calls by service and caller.
    """
    output = OutputFolder(spark, output_dir)
    calls = read_calls(
        spark, input_dir, "service", "container", "client_host", "path", "status_code"
    )
    access_decisions = with_access_decisions(
        calls,
        read_table(spark, input_dir, "services"),
        read_table(spark, input_dir, "dns_records"),
        defaults,
    )
    decision = col("decision")
    mismatch = (decision == "unauthorized") != answered(HTTP_FORBIDDEN)
    audit = output.table("access_audit").overwrite(
        access_decisions.select(
            "call_id", "service", "caller", "decision", mismatch.alias("mismatch")
        )
    )
    events = (
        audit.filter(decision.isin("authorized", "unauthorized"))
        .groupBy("service", "caller", decision.alias("event"))
        .agg(count("*").alias("events"))
    )
    output.table("security_events").overwrite(events)
    return audit


def rate_limit_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    defaults: ServicePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each call that exceeded its caller's rate limit for that clock minute, and whether it was rejected.

    A count-only first pass finds the minutes in which a caller may be over the limit. Only those calls are shuffled
    and numbered, in one-second blocks, so a burst from one caller does not skew a single task.

    Writes `calls_over_limit`, and `rate_limit_hits` with their counts by service and caller.
    """
    output = OutputFolder(spark, output_dir)
    keys = ["service", "caller", "minute_start"]
    raw_calls = rate_limited_calls(
        read_table(spark, input_dir, "api_calls"),
        read_table(spark, input_dir, "services"),
        defaults,
    ).select(
        "call_id",
        *keys,
        "started_at",
        "call_limit",
        is_true(answered(HTTP_TOO_MANY_REQUESTS)).alias("enforced"),
    )
    candidate_minutes = materialise(
        raw_calls.groupBy(*keys, "call_limit")
        .count()
        .filter(col("count") > col("call_limit"))
        .select(*keys)
    )
    calls = lookup_join(
        raw_calls, candidate_minutes, keys, "call_id", "inner"
    ).distinct()
    ordering = Ordering(
        keys=keys, order=["started_at", "call_id"], block=period("started_at", 1)
    )
    over_limit = (
        with_running_totals(calls, ordering, call_no=lit(1))
        .filter(col("call_no") > col("call_limit"))
        .select("call_id", *keys, "call_no", "call_limit", "enforced")
    )
    audit = output.table("calls_over_limit").overwrite(over_limit)
    output.table("rate_limit_hits").overwrite(
        audit.groupBy("service", "caller").agg(count("*").alias("hits"))
    )
    return audit


def timeout_audit(
    spark: SparkSession, input_dir: str, *, defaults: ServicePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count timeouts per endpoint, along with calls whose latency is inconsistent with the configured timeout.

    `over_limit` counts calls that ran longer than the current limit, and `cut_early` counts timeouts that occurred
    before it. Either indicates that the enforced limit differed from the configured one.
    """
    calls = read_predictions(
        spark, input_dir, "service", "path", "status_code", "latency_ms"
    )
    latency = col("latency_ms")
    limit_ms = col("inference_timeout_s") * 1000.0
    return (
        with_policy(
            calls,
            read_table(spark, input_dir, "services"),
            defaults,
            ["inference_timeout_s"],
        )
        .groupBy(
            "service",
            col("path").alias("endpoint"),
            col("inference_timeout_s").alias("limit_seconds"),
        )
        .agg(
            count("*").alias("calls"),
            count_if(answered(TIMEOUT)).alias("timeouts"),
            (100 * count_if(answered(TIMEOUT)) / count("*")).alias("timeout_percent"),
            count_if(latency > limit_ms).alias("over_limit"),
            count_if(answered(TIMEOUT) & (latency < limit_ms)).alias("cut_early"),
        )
    )


def size_limit_audit(
    spark: SparkSession, input_dir: str, *, defaults: ServicePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count each caller's requests that exceeded the service's body size limit, and how many were rejected.

    Few calls are oversized, so deduplication runs after the filter.
    """
    calls = read_table(spark, input_dir, "api_calls")
    size = col("request_size_bytes")
    return (
        with_policy(
            calls,
            read_table(spark, input_dir, "services"),
            defaults,
            ["max_request_size_mb"],
        )
        .withColumn("limit_bytes", col("max_request_size_mb").cast("long") * MEGABYTE)
        .filter(size > col("limit_bytes"))
        .select(
            "call_id",
            "service",
            rate_limit_key().alias("caller"),
            "limit_bytes",
            size,
            "status_code",
        )
        .distinct()
        .groupBy("service", "caller", "limit_bytes")
        .agg(
            count("*").alias("oversized"),
            count_if(answered(HTTP_PAYLOAD_TOO_LARGE)).alias("refused"),
            F.max(size).alias("largest_bytes"),
        )
    )
