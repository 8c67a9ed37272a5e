"""Jobs that evaluate alert rules over stored samples to build episodes, notifications, incidents and rule statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from wickwatch.functions.calls import rate_limit_key
from wickwatch.functions.clock import (
    HOUR,
    TICK,
    TICKS_PER_DAY,
    TICKS_PER_MINUTE,
    seconds,
    timestamp_to_tick,
    tick_to_timestamp,
)
from wickwatch.functions.columns import alias_columns, translate
from wickwatch.operators.alerting import ALERT_RULES, Rule, firing_tick, evaluate_rules
from wickwatch.operators.metric_windows import WINDOW, sample_counts
from wickwatch.operators.ordered import Ordering, with_lag_lead
from wickwatch.operators.spans import compute_overlap_depth, merge_spans
from wickwatch.sources.inputs import read_calls
from wickwatch.sources.logs import LEVELS, is_valid_record, may_contain, parse_lines
from wickwatch.sources.sinks import OutputFolder, materialise
from wickwatch.sources.tables import read_documents, read_table

# Notification routing: the receiver per severity, the initial delay for a new alert group, and the repeat interval.
RECEIVERS = {"critical": "critical-alerts", "warning": "warning-alerts"}
DEFAULT_RECEIVER = "default"
GROUP_WAIT = 10
REPEAT_INTERVAL = 12 * HOUR

PROBLEM_LEVELS = LEVELS[LEVELS.index("WARNING") :]

_ALERT_KEY = ["instance_id", "rule", "subject"]


def alert_evaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Sequence[Rule] = ALERT_RULES,
) -> DataFrame:
    """Return one row per fired alert episode, with its pending, firing and last-tick timestamps.

    Overwrites `alert_episodes`.
    """
    runs, services = _load_runs_and_services(spark, input_dir, rules)
    episodes = (
        runs.filter(firing_tick(rules) <= col("last_tick"))
        .join(services, "instance_id")
        .select(
            "instance_id",
            "rule",
            "subject",
            tick_to_timestamp("first_tick").alias("pending_at"),
            "service",
            translate("rule", {rule.name: rule.severity for rule in rules}).alias(
                "severity"
            ),
            tick_to_timestamp(firing_tick(rules)).alias("firing_at"),
            tick_to_timestamp("last_tick").alias("last_at"),
        )
    )
    return OutputFolder(spark, output_dir).table("alert_episodes").overwrite(episodes)


def alert_notifications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Sequence[Rule] = ALERT_RULES,
    receivers: Mapping[str, str] = RECEIVERS,
) -> DataFrame:
    """Return the notifications to send: one when a rule starts firing for a service, then repeats while it fires.

    Writes `alert_episodes` and `notification_outbox`. Delivery is handled by the outbox consumer.
    """
    output = OutputFolder(spark, output_dir)
    group_keys = ["service", "rule", "severity"]
    firing_spans = alert_evaluation(spark, input_dir, output.path, rules=rules).select(
        *group_keys,
        timestamp_to_tick("firing_at").alias("first_tick"),
        timestamp_to_tick("last_at").alias("last_tick"),
    )
    overlap_spans = compute_overlap_depth(firing_spans, group_keys)
    repeat_ticks = sequence(
        "first_tick", "last_tick", lit(REPEAT_INTERVAL // TICK).cast("long")
    )
    schedule = merge_spans(overlap_spans, group_keys).select(
        *group_keys, posexplode(repeat_ticks).alias("repeat_no", "tick")
    )
    alerts_by_tick = overlap_spans.select(
        *group_keys,
        explode(sequence("first_tick", "last_tick")).alias("tick"),
        col("depth").alias("alerts"),
    )
    notifications = schedule.join(alerts_by_tick, [*group_keys, "tick"]).select(
        "service",
        "rule",
        (tick_to_timestamp("tick") + seconds(GROUP_WAIT)).alias("notify_at"),
        translate("severity", receivers, DEFAULT_RECEIVER).alias("receiver"),
        "repeat_no",
        "alerts",
    )
    return output.table("notification_outbox").overwrite(notifications)


def incident_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Sequence[Rule] = ALERT_RULES,
) -> DataFrame:
    """Summarise the instance's calls and logs for each fired alert, from one window before the episode to its end.

    A report counts calls, failures (status 500+), rejections (4xx) and log lines at WARNING or above, and identifies
    the slowest call, the top caller and the most frequent of those messages. Ties resolve to the smallest ID or string.
    Calls and logs are pre-aggregated per tick before joining to episodes. Overwrites `alert_episodes` and `incidents`.
    """
    output = OutputFolder(spark, output_dir)
    episode_keys = [*_ALERT_KEY, "pending_at"]
    join_keys = ["instance_id", "tick"]
    episodes = alert_evaluation(spark, input_dir, output.path, rules=rules).select(
        *episode_keys, "last_at", "severity"
    )
    tick_range = sequence(
        timestamp_to_tick("pending_at") - WINDOW // TICK + 1,
        timestamp_to_tick("last_at"),
    )
    episode_ticks = episodes.select(*episode_keys, explode(tick_range).alias("tick"))

    def most_frequent(value_col: str, count_col: str) -> Column:
        return F.min(struct(-col(count_col), value_col))[value_col].alias(
            f"top_{value_col}"
        )

    status_code = col("status_code")
    latency = col("latency_ms")
    count_conditions = {
        "calls": lit(True),
        "failed_calls": status_code >= 500,
        "refused_calls": status_code.between(400, 499),
    }
    call_aggs = [
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("slowest").alias("slowest"),
    ]
    call_columns = (
        "instance_id",
        "started_at",
        "container",
        "client_host",
        "status_code",
        "latency_ms",
    )
    calls_by_tick = (
        read_calls(spark, input_dir, *call_columns)
        .groupBy(
            "instance_id",
            timestamp_to_tick("started_at").alias("tick"),
            rate_limit_key().alias("caller"),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(when(latency.isNotNull(), struct(-latency, "call_id"))).alias(
                "slowest"
            ),
        )
    )
    by_caller = (
        calls_by_tick.join(episode_ticks, join_keys)
        .groupBy(*episode_keys, "caller")
        .agg(*call_aggs)
    )
    call_stats = by_caller.groupBy(*episode_keys).agg(
        *call_aggs, most_frequent("caller", "calls")
    )

    lines = parse_lines(
        read_documents(spark, input_dir, "service_logs", may_contain(*PROBLEM_LEVELS)),
        keys=(),
    )
    problem_lines = lines.filter(is_valid_record() & col("level").isin(*PROBLEM_LEVELS))
    lines_by_tick = problem_lines.groupBy(
        "instance_id", timestamp_to_tick("ts").alias("tick"), "message"
    ).count()
    by_message = (
        lines_by_tick.join(episode_ticks, join_keys)
        .groupBy(*episode_keys, "message")
        .agg(F.sum("count").alias("lines"))
    )
    log_stats = by_message.groupBy(*episode_keys).agg(
        F.sum("lines").alias("problem_lines"), most_frequent("message", "lines")
    )

    reports = (
        episodes.join(call_stats, episode_keys, "left")
        .join(log_stats, episode_keys, "left")
        .fillna(0)
    )
    slowest_call_id = col("slowest.call_id").alias("slowest_call_id")
    return output.table("incidents").overwrite(
        reports.select(
            *episodes.columns,
            *count_conditions,
            slowest_call_id,
            "top_caller",
            "problem_lines",
            "top_message",
        )
    )


def alert_review(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Sequence[Rule] = ALERT_RULES,
    flap_minutes: int = 10,
) -> DataFrame:
    """Compute alert statistics per service and rule, for tuning thresholds and hold times.

    `runs` counts the spans in which a rule's condition was true: `suppressed` if they ended within its hold time,
    otherwise `fired`. `flaps` counts runs that started at most `flap_minutes` after the same alert's previous run
    ended, which suggests a threshold too close to normal values. Pass different `rules` to backtest them.
    """
    runs, services = _load_runs_and_services(spark, input_dir, rules)
    ordering = Ordering(
        keys=_ALERT_KEY,
        order=["first_tick"],
        block=floor(col("first_tick") / TICKS_PER_DAY),
    )
    firing_ticks = greatest(col("last_tick") - firing_tick(rules) + 1, lit(0))
    aggregations = {
        "runs": count("*"),
        "suppressed": count_if(firing_ticks == 0),
        "fired": count_if(firing_ticks > 0),
        "firing_minutes": F.sum(firing_ticks) / TICKS_PER_MINUTE,
        "flaps": count_if(
            col("first_tick") - col("held_until") <= flap_minutes * TICKS_PER_MINUTE
        ),
    }
    return (
        with_lag_lead(materialise(runs), ordering, held_until=("last_tick", -1))
        .groupBy("instance_id", "rule")
        .agg(*alias_columns(aggregations))
        .join(services, "instance_id")
        .groupBy("service", "rule")
        .agg(
            count("*").alias("instances"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
    )


def _load_runs_and_services(
    spark: SparkSession, input_dir: str, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Return the runs of consecutive ticks in which each rule's condition was true, and each instance's service.

    An instance maps to the most frequent service in its samples (smallest name on ties), so a mislabelled row cannot
    split an episode. A single count over a few columns identifies both the services and the series that are too dense
    to pack, so labels and values are read only once.
    """
    samples = read_table(spark, input_dir, "metric_samples")
    counts = materialise(sample_counts(samples, "service"))
    services = (
        counts.groupBy("instance_id", "service")
        .agg(F.sum("count").alias("count"))
        .groupBy("instance_id")
        .agg(F.min(struct(-col("count"), "service"))["service"].alias("service"))
    )
    return merge_spans(evaluate_rules(samples, rules, counts), _ALERT_KEY), services
