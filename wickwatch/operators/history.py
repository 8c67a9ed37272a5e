"""Build histories, forecast contexts and resampled bars from the raw candle feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wickwatch.functions.arrays import one_based_range, last, map_adjacent_pairs, tail
from wickwatch.functions.candles import (
    SIZE_COLUMNS,
    VALUE_COLUMNS,
    rule_violations,
    has_infinite_value,
    is_valid,
    mean_and_stddev,
)
from wickwatch.functions.clock import DAY, MINUTE, date_of, period, seconds, truncate
from wickwatch.functions.columns import alias_columns, is_true, let, record
from wickwatch.functions.numeric import GIGABYTE
from wickwatch.operators.barrier import compute_once
from wickwatch.operators.joins import broadcast_heavy_hitters
from wickwatch.operators.ordered import Ordering, top_n_per_key
from wickwatch.operators.sizing import estimated_bytes, repartition_if_small
from wickwatch.settings import ForecastSettings
from wickwatch.sources.requests import default_parameters

# In feeds of at least this size, old candles are pruned before the shuffle, for up to MAX_TRIMMED_SERIES series.
TRIMMED_FEED_BYTES = 4 * GIGABYTE
MAX_TRIMMED_SERIES = 500_000


def time_ordering() -> Ordering:
    """Return the per-series timestamp ordering, partitioned into daily blocks."""
    return Ordering(keys=["series_id"], order=["ts"], block=period("ts", DAY))


def deduplicate_candles(
    feed: DataFrame,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    keys: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Keep the row with the highest `feed_seq` per `keys` and timestamp.

    Partial aggregation merges duplicates and corrections before the shuffle.
    """
    return feed.groupBy(*keys, "ts").agg(
        *(max_by(name, "feed_seq").alias(name) for name in value_cols),
        F.max("feed_seq").alias("feed_seq"),
    )


def filter_usable_candles(feed: DataFrame) -> DataFrame:
    """Keep valid, finite candles for model input, filling a null volume or amount with 0."""
    return feed.filter(is_valid() & ~has_infinite_value()).fillna(
        0.0, list(SIZE_COLUMNS)
    )


def history(feed: DataFrame, latest: int | None = None) -> DataFrame:
    """Return the latest usable candle per series and timestamp. Invalid corrections do not replace earlier versions.

    If `latest` is set, only that many recent candles per series are needed and older ones may be pruned.
    """
    usable_df = filter_usable_candles(feed)
    if latest is not None and estimated_bytes(feed) >= TRIMMED_FEED_BYTES:
        usable_df = _prune_old_days(usable_df, latest)
    return deduplicate_candles(usable_df)


def build_nightly_contexts(
    feed: DataFrame, count: int, as_of_filter: Column
) -> DataFrame:
    """Build point-in-time contexts as of the midnight after each day on which a series received a usable candle.

    Returns one row per series and `as_of` matching `as_of_filter`, with the last `count` candles, oldest first, in
    `candles`.

    No snapshot scans a series' full history. Only the last `count` candles of a day can appear in a context, and
    none can once later days have extended the series by `count` candles. A candle can appear in hundreds of
    contexts, so each context is assembled within its row after the final shuffle.
    """
    snapshot_keys = ["series_id", "as_of"]
    usable_df = filter_usable_candles(feed).withColumn(
        "as_of", truncate("received_at", DAY) + seconds(DAY)
    )
    daily_df = (
        top_n_per_key(
            deduplicate_candles(usable_df, keys=snapshot_keys),
            snapshot_keys,
            [desc("ts")],
            count,
        )
        .groupBy(*snapshot_keys)
        .agg(
            collect_list(struct("ts", "feed_seq", *VALUE_COLUMNS)).alias("candles"),
            F.max("ts").alias("end"),
        )
    )
    series_window = Window.partitionBy("series_id")
    previous_max_ts = F.max("end").over(
        series_window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    )
    num_appended = size(
        F.filter("candles", lambda candle: ~is_true(candle["ts"] <= col("old_end")))
    )
    lookback_days = collect_list(record(night=col("as_of"), candles=col("candles")))
    received_candles = flatten(
        F.filter("days", lambda day: day["night"] <= col("as_of"))["candles"]
    )
    context = let(
        let(sort_array(received_candles), _last_per_timestamp),
        lambda candles: tail(candles, count),
    )
    return (
        daily_df.withColumn("old_end", previous_max_ts)
        .withColumn("moved", F.sum(num_appended).over(series_window.orderBy("as_of")))
        .withColumn(
            "days",
            lookback_days.over(
                series_window.orderBy("moved").rangeBetween(1 - count, 0)
            ),
        )
        .filter(as_of_filter)
        .drop("candles")
        .transform(
            compute_once,
            candles=transform(context, lambda candle: candle.dropFields("feed_seq")),
        )
        .select(*snapshot_keys, "candles")
    )


def get_following_closes(
    origins: DataFrame, closes: DataFrame, count: int
) -> DataFrame:
    """Return up to `count` subsequent closes as `following` for each series_id and origin_ts in `origins`.

    `closes` holds a history's series_id, ts and close with a consecutive row number, `place`. Closes are grouped
    into pages of `count`, so each origin reads two pages regardless of series length.
    """
    origin_keys = ["series_id", "origin_ts"]
    page_keys = ["series_id", "page"]
    position = col("place")
    page_index = floor(position / count)
    pages = (
        closes.withColumn("page", page_index)
        .groupBy(*page_keys)
        .agg(
            F.min(position).alias("first"),
            sort_array(collect_list(struct(position, "close")))["close"].alias("part"),
        )
    )
    offset = greatest(position + 1 - col("first"), lit(0))
    page_slices = (
        origins.select(*origin_keys)
        .distinct()
        .join(
            closes.select("series_id", col("ts").alias("origin_ts"), position),
            origin_keys,
        )
        .withColumn("page", explode(array(page_index, page_index + 1)))
        .join(pages, page_keys)
        .withColumn(
            "part",
            F.slice("part", offset + 1, position + count + 1 - col("first") - offset),
        )
    )
    sorted_slices = sort_array(collect_list(struct("page", "part")))
    return page_slices.groupBy(*origin_keys).agg(
        flatten(sorted_slices["part"]).alias("following")
    )


def daily_feed_profile(feed: DataFrame) -> DataFrame:
    """Count duplicates, invalid rows and corrections per series and `day`, with the history's time range and max gap."""
    violations = rule_violations()
    is_valid_row = is_true(is_valid())
    error_flags = {
        "bad_price": violations["bad_price"],
        "bad_size": violations["bad_size"],
        "bad_shape": ~(violations["bad_price"] | violations["bad_size"] | is_valid_row),
        "infinite": is_valid_row & has_infinite_value(),
    }
    columns = {
        "day": date_of("ts"),
        "usable_ts": when(is_valid_row & ~has_infinite_value(), col("ts")),
        **error_flags,
    }
    ts, gap = col("usable_ts"), col("gap")
    num_superseded = count_if(gap == seconds(0))
    return (
        feed.groupBy("series_id", "feed_seq", *alias_columns(columns))
        .count()
        .withColumn(
            "gap", ts - lag(ts).over(Window.partitionBy("series_id", "day").orderBy(ts))
        )
        .groupBy("series_id", "day")
        .agg(
            F.sum("count").alias("delivered"),
            F.sum(col("count") - 1).alias("redelivered"),
            *(count_if(name).alias(name) for name in error_flags),
            (F.count(ts) - num_superseded).alias("history_rows"),
            num_superseded.alias("superseded"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.max(when(gap > seconds(0), gap)).alias("max_gap"),
        )
    )


def get_latest_candles(candles: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` candles per series, ranked by `place` with 1 as the newest."""
    return top_n_per_key(candles, ["series_id"], [desc("ts")], count)


def build_contexts(
    candles: DataFrame, count: int, value_cols: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return one row per series with its last `count` candles, oldest first, in the array `candles`.

    Includes each value column's mean and standard deviation over those candles, as named by `mean_and_stddev`.
    """
    return (
        get_latest_candles(candles.select("series_id", "ts", *value_cols), count)
        .groupBy("series_id")
        .agg(
            sort_array(collect_list(struct("ts", *value_cols))).alias("candles"),
            *(stat for name in value_cols for stat in mean_and_stddev(name)),
        )
    )


def build_close_contexts(candles: DataFrame, count: int) -> DataFrame:
    """Return one row per series with its last `count` `closes`, oldest first, and their `timestamps`."""
    contexts = build_contexts(candles, count, ["close"])
    return compute_once(
        contexts, closes=col("candles.close"), timestamps=col("candles.ts")
    ).select("series_id", "closes", "timestamps")


def with_horizon(series: DataFrame, steps: int) -> DataFrame:
    """Add `horizon`: the next `steps` timestamps, spaced by the smallest gap in `timestamps` (default one minute)."""
    timestamps = col("timestamps")
    bar_interval = coalesce(
        array_min(map_adjacent_pairs(timestamps, lambda ts, previous: ts - previous)),
        seconds(MINUTE),
    )
    horizon = let(
        bar_interval,
        lambda interval: transform(
            one_based_range(steps), lambda step: last(timestamps) + interval * step
        ),
    )
    return compute_once(series, horizon=horizon)


def build_series_inputs(
    candles: DataFrame, count: int, settings: ForecastSettings
) -> DataFrame:
    """Build forecaster inputs, including the horizon, from the last `count` candles of each series."""
    return build_context_inputs(
        build_contexts(candles, min(count, settings.max_context)), settings
    )


def build_context_inputs(contexts: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Like `build_series_inputs`, for rows that already hold their context in the array `candles`."""
    series = compute_once(repartition_if_small(contexts), timestamps=col("candles.ts"))
    return with_horizon(series, settings.pred_len).withColumns(
        {
            "parameters": default_parameters(settings),
            "origin_ts": last(col("timestamps")),
            "context_rows": size("timestamps"),
        }
    )


def with_series_moments(candles: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Join the series-wide `mean_and_stddev` of each value column onto every candle.

    The statistics are replicated for each day in the series, so the join for a long series spans many tasks.
    """
    # A non-nullable day avoids an inferred null filter on one join side, so both sides reuse one scan and shuffle.
    dated_candles = candles.select(
        "series_id",
        "ts",
        *value_cols,
        coalesce(period("ts", DAY), lit(0)).alias("_day"),
    )
    replicated_stats = (
        dated_candles.groupBy("series_id")
        .agg(
            collect_set("_day").alias("_day"),
            *(stat for name in value_cols for stat in mean_and_stddev(name)),
        )
        .withColumn("_day", explode("_day"))
    )
    return dated_candles.join(replicated_stats, ["series_id", "_day"]).drop("_day")


def resample(bars: DataFrame, interval_seconds: int) -> DataFrame:
    """Resample candles to periods of `interval_seconds`. The `bars` column counts the source bars in each candle."""
    return (
        bars.groupBy("series_id", truncate("ts", interval_seconds).alias("period"))
        .agg(
            min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "ts").alias("close"),
            *(F.sum(name).alias(name) for name in (*SIZE_COLUMNS, "bars")),
        )
        .withColumnRenamed("period", "ts")
    )


def _last_per_timestamp(candles: Column) -> Column:
    """Deduplicate a time-sorted array of candles, keeping the last one per timestamp."""

    def is_last(candle: Column, index: Column) -> Column:
        return (index == size(candles) - 1) | ~candle["ts"].eqNullSafe(
            get(candles, index + 1)["ts"]
        )

    return F.filter(candles, is_last)


def _prune_old_days(usable_df: DataFrame, latest: int) -> DataFrame:
    """Drop days known to be followed by at least `latest` candles in their series, without shuffling the candles.

    Each timestamp is hashed into a 64-bit bitmap per day, whose bit count is a lower bound on the distinct timestamps
    regardless of duplicates. Only the series with the most rows to drop are pruned, which bounds the broadcast size.
    """
    later_days_window = (
        Window.partitionBy("series_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_lower_bound = bit_count(bit_or(expr("shiftleft(1L, hash(ts) & 63)")))
    cutoffs = (
        usable_df.groupBy("series_id", date_of("ts").alias("day"))
        .agg(F.count("*").alias("rows"), distinct_lower_bound.alias("times"))
        .withColumn("later_times", F.sum("times").over(later_days_window))
        .filter(col("later_times") >= latest)
        .groupBy("series_id")
        .agg(F.max("day").alias("_last_old_day"), F.sum("rows").alias("rows"))
    )
    broadcast_cutoffs = broadcast_heavy_hitters(
        cutoffs, "rows", MAX_TRIMMED_SERIES
    ).drop("rows")
    is_old = is_true(date_of("ts") <= col("_last_old_day"))
    return (
        usable_df.join(broadcast_cutoffs, "series_id", "left")
        .filter(~is_old)
        .drop("_last_old_day")
    )
