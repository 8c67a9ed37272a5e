"""Jobs that ingest scraped metrics and compute rates, ratios and quantiles for monitoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    substring_index,
    try_divide,
    when,
)

from wickwatch.functions import metrics
from wickwatch.functions.clock import MINUTE, date_of, milliseconds, tick_to_timestamp
from wickwatch.functions.columns import ColumnOrName, any_of
from wickwatch.functions.metrics import (
    Selector,
    bucket_bound,
    is_counter,
    label,
    label_text,
    route_label,
    sorted_labels,
)
from wickwatch.operators.grouping import gather
from wickwatch.operators.metric_windows import (
    WINDOW,
    explode_ticks,
    collect_buckets,
    series_tracks,
    series_windows,
    sum_metric,
    with_quantiles,
)
from wickwatch.operators.ordered import top_n_per_key
from wickwatch.operators.percentiles import STANDARD_PERCENTILES
from wickwatch.operators.signals import increase, subject_and_kind
from wickwatch.operators.sizing import repartition_if_small
from wickwatch.sources.exposition import (
    SCRAPE_FAILURE_REASONS,
    RelabelConfig,
    validate_scrapes,
    relabel,
    scraped_samples,
)
from wickwatch.sources.sinks import OutputFolder, partition_by_date, cached
from wickwatch.sources.tables import read_documents, read_table

# Scrape timeout in seconds.
SCRAPE_TIMEOUT = 10

DEFAULT_RELABELING = RelabelConfig()
DEFAULT_SELECTORS = {
    "errors": Selector(metrics.REQUESTS_TOTAL, equal={"status": "error"}),
    "intruders": Selector(
        metrics.SECURITY_EVENTS_TOTAL, equal={"event": "unauthorized"}
    ),
    "api_memory": Selector(
        metrics.MEMORY_USAGE, matching={"name": f".*{metrics.API_CONTAINER}.*"}
    ),
}


def scrape_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    relabeling: RelabelConfig = DEFAULT_RELABELING,
) -> DataFrame:
    """Ingest text-format scrapes into the sample table, adding an `up` sample per scrape, and return that table.

    Appends to `scraped_samples` and `bad_scrapes` (with failure reasons). Previously ingested scrapes are skipped.
    """
    output = OutputFolder(spark, output_dir)
    with cached(
        validate_scrapes(read_documents(spark, input_dir, "scrapes"))
    ) as validated:
        output.table("bad_scrapes").append_new(
            validated.filter(col("reason").isNotNull()), ["scrape_id"]
        )
        samples = relabel(scraped_samples(validated), relabeling)
        stored = output.table("scraped_samples", partition_by_date("ts")).append_new(
            samples, ["scrape_id", "line_no"]
        )
    return stored.withColumn("labels", label_text(sorted_labels())).drop("service")


def scrape_health(
    spark: SparkSession, input_dir: str, *, timeout: int = SCRAPE_TIMEOUT
) -> DataFrame:
    """Summarize scrape failures and durations per instance and day, to help diagnose gaps in metrics.

    Each scrape counts as `good` or under one failure reason. `timed_out` counts those taking at least `timeout` seconds.
    """
    reason = col("reason")
    duration = col("duration_ms")
    return (
        validate_scrapes(repartition_if_small(read_table(spark, input_dir, "scrapes")))
        .select("scrape_id", "instance_id", "scraped_at", duration, reason)
        .distinct()
        .groupBy("instance_id", date_of("scraped_at").alias("report_date"))
        .agg(
            F.count("*").alias("scrapes"),
            count_if(reason.isNull()).alias("good"),
            *(count_if(reason == name).alias(name) for name in SCRAPE_FAILURE_REASONS),
            count_if(duration >= timeout * 1000).alias("timed_out"),
            avg(duration).alias("mean_duration_ms"),
            F.max(duration).alias("max_duration_ms"),
        )
    )


def counter_rates(
    spark: SparkSession, input_dir: str, *, window: int = WINDOW
) -> DataFrame:
    """Compute each counter's increase and per-second rate at each tick, adjusting for counter resets.

    A tick needs at least two samples in its window. A decrease is treated as a reset: it is counted in `resets`,
    and the entire new value is added to the increase.
    """
    counters = _read_samples(spark, input_dir, is_counter())
    return series_windows(
        counters, ["increase", "resets"], window, labels=label_text(sorted_labels())
    ).select(
        "instance_id",
        "name",
        "labels",
        _tick_time(),
        "increase",
        (col("increase") / window).alias("rate"),
        col("resets").cast("int"),
    )


def failure_ratios(
    spark: SparkSession, input_dir: str, *, window: int = WINDOW
) -> DataFrame:
    """Compute success, error and timeout ratios per service, route and tick.

    The counters have different labels, so the numerator and denominator are aggregated by route before dividing.
    """
    counters = _read_samples(
        spark,
        input_dir,
        col("name").isin(metrics.REQUESTS_TOTAL, metrics.TIMEOUTS_TOTAL),
    )
    requests = increase(metrics.REQUESTS_TOTAL)

    def ratio(numerator: Column) -> Column:
        return try_divide(coalesce(numerator, lit(0.0)), requests)

    return (
        series_windows(
            counters, ["increase"], window, ["service"], **subject_and_kind()
        )
        .groupBy("service", col("subject").alias("route"), _tick_time())
        .agg(
            requests.alias("requests"),
            ratio(increase(metrics.REQUESTS_TOTAL, "success")).alias("success_ratio"),
            ratio(increase(metrics.REQUESTS_TOTAL, "error")).alias("error_ratio"),
            ratio(increase(metrics.TIMEOUTS_TOTAL)).alias("timeout_ratio"),
        )
        .filter(col("requests").isNotNull())
    )


def histogram_quantiles(
    spark: SparkSession, input_dir: str, *, window: int = WINDOW
) -> DataFrame:
    """Estimate p50, p95 and p99 of every scraped histogram per instance, route and tick.

    Quantiles are interpolated from the bucket increases over the window and are capped at the largest finite
    bucket bound. `total` is the largest bucket increase.
    """
    keys = ["instance_id", "metric", "route"]
    tracks = series_tracks(
        _read_samples(spark, input_dir, col("name").endswith("_bucket")),
        ["increase"],
        window,
    )
    buckets = tracks.withColumns(
        {"metric": _strip_suffix("name"), "route": route_label(), "le": bucket_bound()}
    )
    histograms = gather(
        buckets, [*keys, "block"], buckets=collect_buckets("le", "increase")
    )
    measures = ["total", *STANDARD_PERCENTILES]
    estimates = explode_ticks(
        with_quantiles(histograms, STANDARD_PERCENTILES, window), measures
    )
    return estimates.select(*keys, _tick_time(), *measures)


def histogram_means(
    spark: SparkSession, input_dir: str, *, window: int = WINDOW
) -> DataFrame:
    """Compute each histogram's mean per service, route and tick, using instances that report both sum and count.

    The mean is the increase in `_sum` divided by the increase in `_count` (returned as `observations`). Unlike a
    quantile estimate, it is exact and independent of the bucket bounds.
    """
    name = col("name")
    increases = series_windows(
        _read_samples(
            spark, input_dir, name.endswith("_sum") | name.endswith("_count")
        ),
        ["increase"],
        window,
        keep=["service"],
        metric=_strip_suffix(name),
        name=substring_index(name, "_", -1),
        route=route_label(),
    )
    return (
        increases.groupBy("service", "metric", "route", "tick", "instance_id")
        .agg(
            sum_metric("increase", "sum").alias("total"),
            sum_metric("increase", "count").alias("observations"),
        )
        .dropna(subset=["total", "observations"])
        .groupBy("service", "metric", "route", _tick_time())
        .agg(
            F.sum("observations").alias("observations"),
            try_divide(F.sum("total"), F.sum("observations")).alias("mean_value"),
        )
    )


def instant_values(
    spark: SparkSession,
    input_dir: str,
    *,
    selectors: Mapping[str, Selector] = DEFAULT_SELECTORS,
    window: int = WINDOW,
) -> DataFrame:
    """Return the latest value and sample timestamp of each selected series at every tick.

    A series appears once per matching selector. Series with no samples within `window` are dropped as stale.
    """
    conditions = {name: selector.condition() for name, selector in selectors.items()}
    matched_selectors = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    samples = _read_samples(spark, input_dir, any_of(conditions.values()))
    return (
        series_windows(
            samples,
            ["latest", "age"],
            window,
            matched=matched_selectors,
            labels=label_text(sorted_labels()),
        )
        .select(
            explode("matched").alias("selector"),
            "instance_id",
            "labels",
            _tick_time(),
            col("latest").alias("value"),
            (tick_to_timestamp("tick") - milliseconds(col("age") * 1000)).alias(
                "sampled_at"
            ),
        )
        .filter(col("selector").isNotNull())
    )


def gauge_windows(
    spark: SparkSession,
    input_dir: str,
    *,
    name: str = metrics.CONCURRENT_REQUESTS,
    window: int = WINDOW,
) -> DataFrame:
    """Compute the rolling maximum and mean of an unlabeled gauge, by default concurrent requests per instance.

    Returns a row for each tick with at least one sample in its window. The mean is per sample, not time-weighted.
    """
    gauge = _read_samples(spark, input_dir, col("name") == name)
    return series_windows(
        gauge, ["points", "max_value", "avg_value", "latest"], window
    ).select(
        "instance_id",
        _tick_time(),
        col("points").cast("long"),
        "max_value",
        "avg_value",
        col("latest").alias("latest_value"),
    )


def top_rate_limited(
    spark: SparkSession, input_dir: str, *, count: int = 5, window: int = 10 * MINUTE
) -> DataFrame:
    """Return the top `count` callers by rate limit hits for each service and tick.

    Hits are summed across instances, and `rate` is hits per second over the window. Ties are broken by container name.
    """
    hits = _read_samples(spark, input_dir, col("name") == metrics.RATE_LIMIT_HITS_TOTAL)
    hits_by_caller = (
        series_windows(
            hits, ["increase"], window, ["service"], container=label("container")
        )
        .groupBy("service", "tick", "container")
        .agg(F.sum("increase").alias("hits"))
    )
    return top_n_per_key(
        hits_by_caller, ["service", "tick"], [desc("hits"), asc("container")], count
    ).select(
        "service",
        _tick_time(),
        "place",
        "container",
        (col("hits") / window).alias("rate"),
    )


def label_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each metric's label values with their series counts, to identify high-cardinality labels.

    The values can also populate dashboard filters. All samples are included, even those with a null value.
    """
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        read_table(spark, input_dir, "metric_samples")
        .groupBy("name", "instance_id", sorted_labels().alias("labels"))
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .select("*", inline("labels").alias("label_key", "label_value"))
        .groupBy("name", "label_key", "label_value")
        .agg(
            F.count("*").alias("series"),
            count_distinct("instance_id").alias("instances"),
            *time_range_aggs,
        )
    )


def _read_samples(spark: SparkSession, input_dir: str, condition: Column) -> DataFrame:
    return read_table(spark, input_dir, "metric_samples").filter(condition)


def _tick_time() -> Column:
    return tick_to_timestamp("tick").alias("ts")


def _strip_suffix(name: ColumnOrName) -> Column:
    return left(name, length(name) - length(substring_index(name, "_", -1)) - 1)
