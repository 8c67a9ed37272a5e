"""Alert rule definitions, evaluation and state transitions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, when

from wickwatch.functions.clock import TICKS_PER_MINUTE, tick_to_timestamp
from wickwatch.functions.columns import record, translate
from wickwatch.operators.signals import SIGNALS, compute_signals

COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
}


@dataclass(frozen=True)
class Rule:
    """An alert rule that is active while `signal comparison threshold` is true, and fires after `hold_minutes`.

    Signals are listed in `wickwatch.operators.signals`. A rule is inactive at ticks where its signal is null.
    """

    name: str
    signal: str
    comparison: str
    threshold: float
    hold_minutes: int = 0
    severity: str = "info"

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS:
            raise ValueError(
                f"rule {self.name}: unknown signal {self.signal!r}; choose from {', '.join(SIGNALS)}"
            )
        if self.comparison not in COMPARISONS or self.hold_minutes < 0:
            raise ValueError(
                f"rule {self.name}: needs one of {', '.join(COMPARISONS)} and a hold of 0 or more"
            )

    def holds(self) -> Column:
        """Return the rule's condition as a predicate on the signal column."""
        return COMPARISONS[self.comparison](col(self.signal), self.threshold)


# The service's standard alerts: thresholds, hold times and severities.
ALERT_RULES = (
    Rule("service_down", "up", "==", 0, 1, "critical"),
    Rule("high_error_rate", "error_share", ">", 0.05, 2, "critical"),
    Rule("model_not_loaded", "errors_while_up", ">", 0, 5, "critical"),
    Rule("high_latency", "duration_p95", ">", 5, 5, "warning"),
    Rule("high_timeout_rate", "timeout_share", ">", 0.005, 3, "warning"),
    Rule("high_memory", "memory_share", ">", 0.9, 5, "warning"),
    Rule("high_concurrency", "concurrency", ">", 20, 5, "warning"),
    Rule("rate_limiting", "rate_limit_rate", ">", 1, 5, "warning"),
    Rule("slow_inference", "inference_p95", ">", 3, 10, "info"),
    Rule("low_throughput", "request_rate", "<", 0.1, 15, "info"),
    Rule("security_events", "unauthorized_rate", ">", 0.1, 5, "info"),
)


def required_signals(rules: Sequence[Rule]) -> set[str]:
    """Return the names of the signals that `rules` depend on."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and no two the same name")
    return {rule.signal for rule in rules}


def evaluate_rules(
    samples: DataFrame, rules: Sequence[Rule], counts: DataFrame | None = None
) -> DataFrame:
    """Return a single-tick span for each instance_id, rule, subject and tick where the rule is active."""
    active_rules = array(*(when(rule.holds(), rule.name) for rule in rules))
    return (
        compute_signals(samples, required_signals(rules), counts)
        .select(
            "instance_id",
            explode(active_rules).alias("rule"),
            "subject",
            col("tick").alias("first_tick"),
            col("tick").alias("last_tick"),
        )
        .filter(col("rule").isNotNull())
    )


def firing_tick(rules: Sequence[Rule]) -> Column:
    """Return the tick at which a run starts firing, provided its rule stays active that long."""
    return col("first_tick") + translate(
        "rule", {rule.name: rule.hold_minutes * TICKS_PER_MINUTE for rule in rules}
    )


def state_transitions(runs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Expand each run of active ticks into one row per `state` transition, with its `tick` and `ts`.

    Every run starts as pending. It ends as resolved if it reached firing, and as cancelled otherwise.
    """
    fired = firing_tick(rules) <= col("last_tick")
    transitions = array(
        record(tick=col("first_tick"), state=lit("pending")),
        record(tick=when(fired, firing_tick(rules)), state=lit("firing")),
        record(
            tick=col("last_tick") + 1,
            state=when(fired, "resolved").otherwise("cancelled"),
        ),
    )
    return (
        runs.select("instance_id", "rule", "subject", inline(transitions))
        .filter(col("tick").isNotNull())
        .select(
            "instance_id",
            "rule",
            "subject",
            "tick",
            tick_to_timestamp("tick").alias("ts"),
            "state",
        )
    )
