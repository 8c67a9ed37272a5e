"""Jobs that evaluate releases: the post-rollout gate, rollback conditions and canary comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from wickwatch.functions.calls import ERROR, answered
from wickwatch.functions.clock import (
    DAY,
    MINUTE,
    TICK,
    TICKS_PER_MINUTE,
    period,
    seconds,
    tick_to_timestamp,
)
from wickwatch.operators.alerting import Rule, firing_tick, evaluate_rules
from wickwatch.operators.joins import lookup_join
from wickwatch.operators.metric_windows import WINDOW
from wickwatch.operators.ordered import Ordering, with_lag_lead
from wickwatch.operators.percentiles import exact_percentiles
from wickwatch.operators.spans import merge_spans
from wickwatch.sources.inputs import read_raw_predictions, read_predictions
from wickwatch.sources.sinks import materialise
from wickwatch.sources.tables import read_table

# A new instance is monitored from the end of its grace period to the end of its trial period.
GRACE_MINUTES = 1
TRIAL_MINUTES = 30

# Failure conditions for the trial period. Each rule is named after the column that counts its violations.
RELEASE_GATE_RULES = (
    Rule("error_checks", "error_rate", ">=", 0.01),
    Rule("latency_checks", "duration_p95", ">=", 5),
    Rule("timeout_checks", "timeout_rate", ">=", 0.005),
)

# The conditions under which a release is rolled back.
ROLLBACK_RULES = (
    Rule("errors", "instance_error_share", ">", 0.05, hold_minutes=2),
    Rule("latency", "share_within_largest_bound", "<", 0.95, hold_minutes=5),
    Rule("down", "up", "==", 0, hold_minutes=1),
    Rule("memory", "memory_share", ">", 0.95, hold_minutes=5),
)

# Minimum error rate that counts as a spike, regardless of the previous release's rate.
ERROR_SPIKE_THRESHOLD = 0.01

VARIANTS = ("stable", "canary")


def release_gate(
    spark: SparkSession, input_dir: str, *, rules: Sequence[Rule] = RELEASE_GATE_RULES
) -> DataFrame:
    """Evaluate the gate rules at every tick of each new instance's trial period and aggregate the results by release.

    Samples outside the trial period are dropped before the first shuffle. A tick without `up == 1` counts as down.
    """
    instances = read_table(spark, input_dir, "instances")
    start_times = instances.select("instance_id", "started_at")
    started_at = col("started_at")
    start_tick = period("started_at", TICK)
    samples = lookup_join(
        read_table(spark, input_dir, "metric_samples"), start_times, "instance_id", "ts"
    ).filter(
        col("ts").between(
            started_at - seconds(WINDOW), started_at + seconds(TRIAL_MINUTES * MINUTE)
        )
    )
    all_rules = [*rules, Rule("up_checks", "up", "==", 1)]
    first_check = GRACE_MINUTES * TICKS_PER_MINUTE + 1
    last_check = TRIAL_MINUTES * TICKS_PER_MINUTE
    match_counts = (
        evaluate_rules(samples, all_rules)
        .select("instance_id", "rule", "first_tick")
        .distinct()
        .join(instances, "instance_id")
        .filter(
            col("first_tick").between(start_tick + first_check, start_tick + last_check)
        )
        .groupBy("release_id")
        .agg(
            *(count_if(col("rule") == rule.name).alias(rule.name) for rule in all_rules)
        )
    )
    failure_columns = [*(rule.name for rule in rules), "down_checks"]
    return (
        instances.groupBy("release_id")
        .agg((count("*") * (last_check - first_check + 1)).alias("checks"))
        .join(match_counts, "release_id", "left")
        .fillna(0)
        .withColumn("down_checks", col("checks") - col("up_checks"))
        .select(
            "release_id",
            "checks",
            *failure_columns,
            (sum(map(col, failure_columns)) == 0).alias("passed"),
        )
    )


def rollback_triggers(
    spark: SparkSession, input_dir: str, *, rules: Sequence[Rule] = ROLLBACK_RULES
) -> DataFrame:
    """Find when, and on which instance, each release first triggered each automatic rollback rule.

    A rule triggers once its condition has held on one instance, for any of its routes or containers, for the full hold
    duration. Ties at the same tick are broken by the lowest instance ID.
    """
    rule_matches = evaluate_rules(read_table(spark, input_dir, "metric_samples"), rules)
    return (
        merge_spans(rule_matches.drop("subject").distinct(), ["instance_id", "rule"])
        .filter(firing_tick(rules) <= col("last_tick"))
        .groupBy("instance_id", "rule")
        .agg(F.min(firing_tick(rules)).alias("tick"))
        .join(read_table(spark, input_dir, "instances"), "instance_id")
        .groupBy("release_id", col("rule").alias("reason"))
        .agg(F.min(struct("tick", "instance_id")).alias("first"))
        .select(
            "release_id",
            "reason",
            tick_to_timestamp("first.tick").alias("triggered_at"),
            "first.instance_id",
        )
    )


def canary_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each release's canary and stable instances by traffic share, error rate and p95 latency.

    Only releases with predictions on both variants are included. `canary_worse` is based on error rate only.
    """
    keys = ["release_id", "variant"]
    instances = read_table(spark, input_dir, "instances").select("instance_id", *keys)
    calls = lookup_join(
        read_raw_predictions(spark, input_dir),
        instances,
        "instance_id",
        "call_id",
        "inner",
    )
    count_conditions = {"calls": lit(True), "errors": answered(ERROR)}
    metrics = exact_percentiles(
        calls,
        keys,
        col("latency_ms"),
        {"p95_ms": 0.95},
        count_conditions,
        identity="call_id",
    )

    def get_metric(variant: str, metric: str) -> Column:
        return F.max(when(col("variant") == variant, col(metric)))

    def pivot_by_variant(metric: str) -> list[Column]:
        return [
            get_metric(variant, metric).alias(f"{variant}_{metric}")
            for variant in VARIANTS
        ]

    return (
        metrics.withColumn("error_rate", col("errors") / col("calls"))
        .groupBy("release_id")
        .agg(
            *pivot_by_variant("calls"),
            (
                get_metric("canary", "calls")
                / (get_metric("canary", "calls") + get_metric("stable", "calls"))
            ).alias("canary_share"),
            *pivot_by_variant("error_rate"),
            *pivot_by_variant("p95_ms"),
            (
                get_metric("canary", "error_rate") > get_metric("stable", "error_rate")
            ).alias("canary_worse"),
        )
        .filter(col("canary_share").isNotNull())
    )


def release_error_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each release's early error rate with that of the service's previous release up to the deployment.

    The early window is the first `TRIAL_MINUTES` after the release's first instance started. `spike` is true if the
    early rate reaches `ERROR_SPIKE_THRESHOLD` and exceeds the previous rate, and null if either side has no calls.
    """
    keys = ["service", "release_id"]
    instances = read_table(spark, input_dir, "instances")
    releases = materialise(
        with_lag_lead(
            instances.groupBy(*keys).agg(F.min("started_at").alias("deployed_at")),
            Ordering(
                keys=["service"],
                order=["deployed_at", "release_id"],
                block=period("deployed_at", DAY),
            ),
            previous_release_id=("release_id", -1),
            next_release_id=("release_id", 1),
            replaced_at=("deployed_at", 1),
        )
    )
    calls = lookup_join(
        read_predictions(spark, input_dir, "instance_id", "started_at", "status_code"),
        instances.select("instance_id", *keys).join(releases, keys),
        "instance_id",
        "call_id",
    )
    release_age = col("started_at") - col("deployed_at")
    is_early = (release_age >= seconds(0)) & (
        release_age < seconds(TRIAL_MINUTES * MINUTE)
    )

    def error_rate(condition: Column) -> Column:
        return try_divide(count_if(condition & answered(ERROR)), count_if(condition))

    # A call counts toward its own release if it is early, and toward the next release's baseline if it precedes
    # that deployment.
    attributed_releases = array(
        when(is_early, col("release_id")),
        when(col("started_at") < col("replaced_at"), col("next_release_id")),
    )
    is_own_release = col("role") == 0
    rates = (
        calls.select(
            "service",
            "status_code",
            posexplode(attributed_releases).alias("role", "release_id"),
        )
        .groupBy(*keys)
        .agg(
            count_if(is_own_release).alias("early_calls"),
            error_rate(is_own_release).alias("early_error_rate"),
            error_rate(~is_own_release).alias("previous_error_rate"),
        )
    )
    early_rate = col("early_error_rate")
    previous_rate = col("previous_error_rate")
    return (
        releases.drop("next_release_id", "replaced_at")
        .join(rates, keys, "left")
        .fillna({"early_calls": 0})
        .withColumn(
            "spike",
            when(
                previous_rate.isNotNull(),
                (early_rate >= ERROR_SPIKE_THRESHOLD) & (early_rate > previous_rate),
            ),
        )
    )
