"""Jobs that compute service outages and availability from the `up` sample of each scrape.

An instance is monitored at every tick from its first scrape to its last. It is down at a monitored tick if the
latest scrape in the preceding 30 seconds failed, or if there was no scrape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, max_by, trunc, when

from wickwatch.functions import metrics
from wickwatch.functions.clock import (
    TICK,
    TICKS_PER_DAY,
    TICKS_PER_MINUTE,
    date_of,
    period,
    timestamp_to_tick,
    tick_to_timestamp,
)
from wickwatch.functions.columns import is_true
from wickwatch.functions.numeric import is_finite
from wickwatch.operators.ordered import Ordering, with_lag_lead
from wickwatch.operators.spans import compute_overlap_depth, merge_spans, span_length
from wickwatch.sources.tables import read_table

# Availability SLO: at most one down tick per this many ticks, and the resulting monthly error budget in minutes.
TICKS_PER_ALLOWED_FAILURE = 1000
MONTHLY_BUDGET_MINUTES = 43


def service_outages(
    spark: SparkSession, input_dir: str, *, min_minutes: int = 1
) -> DataFrame:
    """List each instance's outages, treating both missing and failed scrapes as downtime.

    An outage is a run of down ticks that spans at least `min_minutes`. It is marked `recovered` unless it lasted to
    the end of monitoring. A scrape gap is stored as one span, not one row per tick, so long gaps add no cost.
    """
    scraped_ticks = with_lag_lead(
        _read_scraped_ticks(spark, input_dir),
        Ordering(
            keys=["instance_id"],
            order=["tick"],
            block=floor(col("tick") / TICKS_PER_DAY),
        ),
        next_tick=("tick", 1),
        next_on_tick=("on_tick", 1),
        later_tick=("tick", 2),
    )
    tick = col("tick")
    next_tick = col("next_tick")
    failed = col("failed")
    is_monitored = next_tick.isNotNull() | col("on_tick")
    is_next_monitored = col("later_tick").isNotNull() | is_true(col("next_on_tick"))
    down_spans = (
        scraped_ticks.filter(is_monitored)
        .select(
            "instance_id",
            when(failed, tick).otherwise(tick + 1).alias("first_tick"),
            coalesce(next_tick - 1, tick).alias("last_tick"),
            failed.cast("long").alias("failed_ticks"),
            (~is_next_monitored).cast("long").alias("ends_watch"),
        )
        .filter(span_length() > 0)
    )
    return (
        merge_spans(down_spans, ["instance_id"], sums=["failed_ticks", "ends_watch"])
        .filter(span_length() > min_minutes * TICKS_PER_MINUTE)
        .select(
            "instance_id",
            tick_to_timestamp("first_tick").alias("down_from"),
            tick_to_timestamp("last_tick").alias("down_to"),
            "failed_ticks",
            (span_length() - col("failed_ticks")).alias("absent_ticks"),
            (col("ends_watch") == 0).alias("recovered"),
        )
    )


def error_budget(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each service's monthly availability and remaining error budget.

    A service is monitored while any of its instances is, and is down at a tick if no monitored instance is available.
    """
    scraped_ticks = _read_scraped_ticks(spark, input_dir, "service").withColumn(
        "votes", (~col("failed")).cast("long")
    )
    tick = col("tick")
    instances = scraped_ticks.groupBy("service", "instance_id").agg(
        F.min(tick).alias("first_tick"),
        F.max(when(col("on_tick"), tick).otherwise(tick - 1)).alias("last_tick"),
        F.max(tick).alias("tick"),
        max_by("votes", tick).alias("votes"),
    )
    # An instance's last scrape may round up to a tick after its monitoring ends. Negate its `votes` to cancel it out.
    corrections = instances.filter(tick > col("last_tick")).select(
        "service", "tick", (-col("votes")).alias("votes")
    )
    up_ticks = (
        scraped_ticks.select("service", "tick", "votes")
        .unionByName(corrections)
        .groupBy("service", "tick")
        .agg((F.sum("votes") > 0).cast("long").alias("up"))
        .filter(col("up") > 0)
    )
    monitored_ticks = compute_overlap_depth(
        instances.filter(span_length() > 0), ["service"]
    ).select(
        "service",
        col("first_tick").alias("tick"),
        lit(0).alias("up"),
        span_length().alias("watched"),
    )
    monitored_count = F.sum("watched")
    down_count = F.sum("watched") - F.sum("up")
    return (
        monitored_ticks.unionByName(up_ticks, allowMissingColumns=True)
        .groupBy(
            "service",
            trunc(date_of(tick_to_timestamp(tick)), "month").alias("month_start"),
        )
        .agg(
            (monitored_count / TICKS_PER_MINUTE).alias("watched_minutes"),
            (down_count / TICKS_PER_MINUTE).alias("down_minutes"),
            (1 - down_count / monitored_count).alias("availability"),
            (MONTHLY_BUDGET_MINUTES - down_count / TICKS_PER_MINUTE).alias(
                "budget_left_minutes"
            ),
            (down_count * TICKS_PER_ALLOWED_FAILURE <= monitored_count).alias(
                "target_met"
            ),
        )
    )


def _read_scraped_ticks(
    spark: SparkSession, input_dir: str, *extra_keys: str
) -> DataFrame:
    """Group scrapes by instance and 30-second tick (rounded up), flagging if the latest `failed` or was `on_tick`."""
    samples = read_table(spark, input_dir, "metric_samples").filter(
        (col("name") == metrics.UP) & is_finite("value")
    )
    ts = col("ts")
    value = col("value")
    latest_ts = F.max("ts")

    def latest_scrape_matches(condition: Column) -> Column:
        return F.max(when(condition, ts)).eqNullSafe(latest_ts)

    return samples.groupBy(
        *extra_keys, "instance_id", timestamp_to_tick(ts).alias("tick")
    ).agg(
        (latest_scrape_matches(value == 0) & ~latest_scrape_matches(value > 0)).alias(
            "failed"
        ),
        (period(latest_ts, TICK) == timestamp_to_tick(latest_ts)).alias("on_tick"),
    )
