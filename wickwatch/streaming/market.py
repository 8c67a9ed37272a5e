"""Streaming jobs for trades and candles.

Each `stream_` function replays a stored table through the job defined above it and returns the final result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, size, when
from pyspark.sql.streaming import DataStreamWriter

from wickwatch.functions.arrays import last
from wickwatch.functions.candles import first_violated_rule, is_valid
from wickwatch.functions.clock import MINUTE, truncate
from wickwatch.functions.columns import is_true
from wickwatch.functions.forecasters import drift
from wickwatch.functions.numeric import GIGABYTE
from wickwatch.operators.forecasting import explode_horizon
from wickwatch.operators.history import (
    build_close_contexts,
    get_latest_candles,
    deduplicate_candles,
    filter_usable_candles,
    with_horizon,
)
from wickwatch.operators.ordered import Ordering, with_preceding_max
from wickwatch.operators.sizing import estimated_bytes
from wickwatch.operators.trades import aggregate_to_candles, filter_usable_trades
from wickwatch.settings import DEFAULT_FORECAST, ForecastSettings
from wickwatch.sources import files
from wickwatch.sources.loads import DEFAULT_LOADS
from wickwatch.sources.sinks import (
    OutputFolder,
    partition_by_hash,
    partition_by_hour,
    cached,
)
from wickwatch.sources.tables import read_table
from wickwatch.streaming.batches import (
    EVENT_TIME,
    BatchStateStore,
    append_batch,
    deduplicate_stream,
    for_each_batch,
    upsert_aggregates,
)
from wickwatch.streaming.replay import replay, replay_in_order

FORECAST_BUCKETS = 8
_FEED_BYTES_PER_BUCKET = 4 * GIGABYTE

# Number of blocks to split each batch's `feed_seq` range into.
_FEED_BLOCKS = 1024

_CANDLE_SCHEMA = """
    series_id string, ts timestamp_ntz, open double, high double, low double, close double, volume double,
    amount double, trades bigint"""
_VALIDATION_RESULT_SCHEMA = "feed_seq bigint, series_id string, ts timestamp_ntz, verdict string, last_ts timestamp_ntz"
_FORECAST_SCHEMA = "series_id string, step int, origin_ts timestamp_ntz, ts timestamp_ntz, context_rows int, close double"


def maintain_candles(
    trades: DataFrame, output: OutputFolder, max_lateness: str | None = None
) -> DataStreamWriter:
    """Aggregate deduplicated trades and upsert them into `live_candles`. Late trades update their minute's candle."""
    deduped_trades = deduplicate_stream(
        filter_usable_trades(trades), "tick_id", truncate("ts", MINUTE), max_lateness
    )
    candles = aggregate_to_candles(deduped_trades, keep=[EVENT_TIME]).drop(EVENT_TIME)
    return upsert_aggregates(
        candles, output, "live_candles", ["series_id", "ts"], partition_by_hour("ts")
    )


def stream_candles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Build one-minute candles from trades as they arrive.

    The result matches `ticks_to_candles` regardless of how late trades arrive. Upserts into `live_candles`.
    """
    output = OutputFolder(spark, output_dir)
    replay(maintain_candles, input_dir, "trade_ticks", "received_at", output, loads)
    return output.read("live_candles", _CANDLE_SCHEMA)


def validate_feed(feed: DataFrame, output: OutputFolder) -> DataStreamWriter:
    """Split a feed that arrives in `feed_seq` order into `clean_candles` and `refused_candles`.

    A candle is accepted if it passes validation and is later than its series' last accepted candle, however old.
    The state holds the last accepted timestamp and the last processed `feed_seq` for each series.
    """
    state = BatchStateStore(output, "feed_positions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candles = batch_df.withColumns(
            {"last_ts": when(is_valid(), col("ts")), "judged_seq": col("feed_seq")}
        )
        offsets = candles.select("series_id", "last_ts", "judged_seq")
        previous_offsets = state.load(batch_id, offsets)
        with cached(_validate_new_candles(candles, previous_offsets)) as validated_df:
            append_batch(
                validated_df.filter(col("verdict") == "ok"),
                output,
                "clean_candles",
                batch_id,
            )
            append_batch(
                validated_df.filter(col("verdict") != "ok"),
                output,
                "refused_candles",
                batch_id,
            )
        max_exprs = (F.max(name).alias(name) for name in ("last_ts", "judged_seq"))
        state.save(
            batch_id,
            offsets.union(previous_offsets).groupBy("series_id").agg(*max_exprs),
        )

    return for_each_batch(feed, output, "feed_validation", process_batch)


def stream_candle_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Validate candles as they arrive, returning each verdict and the series' previous accepted timestamp.

    The verdict is `ok`, the first violated rule, or `not_ascending` for corrections and late rows.
    Appends to `clean_candles` and `refused_candles`.
    """
    output = OutputFolder(spark, output_dir)
    feed = read_table(spark, input_dir, "candles")
    replay_in_order(validate_feed, feed, "feed_seq", output, loads)
    return output.read("clean_candles", _VALIDATION_RESULT_SCHEMA).union(
        output.read("refused_candles", _VALIDATION_RESULT_SCHEMA)
    )


def maintain_forecasts(
    feed: DataFrame,
    output: OutputFolder,
    settings: ForecastSettings = DEFAULT_FORECAST,
    buckets: int = FORECAST_BUCKETS,
) -> DataStreamWriter:
    """Recompute drift forecasts for the series in each micro-batch and upsert them into `live_forecasts`.

    Candles are inserted or updated but never deleted, so the state only needs the latest `lookback` per series.
    State and forecasts are hash-partitioned by series into `buckets` partitions, a count fixed on the first run.
    Each batch rewrites only the affected partitions. The merge is idempotent, so batches are safe to retry.
    """
    marker_path = output.path_of("_state", "forecast_buckets")
    if not files.read_marker(output.spark, marker_path):
        files.write_marker(output.spark, marker_path, str(buckets))
    partitioning = partition_by_hash(
        "series_id", int(files.read_marker(output.spark, marker_path))
    )
    state = output.table("_state/contexts", partitioning)
    forecast_table = output.table("live_forecasts", partitioning)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates = filter_usable_candles(batch_df).select(
            "series_id", "ts", "close", "feed_seq"
        )
        affected_series = updates.select("series_id").distinct()

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return get_latest_candles(
                deduplicate_candles(updates.union(existing_df), ["close"]),
                settings.lookback,
            ).drop("place")

        state.merge(updates, merge_updates)
        context_candles = affected_series.join(
            state.partitions_of(updates), "series_id"
        )
        forecast_table.upsert(
            _compute_drift_forecasts(context_candles, settings), ["series_id"]
        )

    return for_each_batch(feed, output, "live_forecasts", process_batch)


def stream_forecast_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Refresh each series' forecast as new candles, corrections and late rows arrive.

    Forecasts close prices by drift, spaced at the series' smallest candle interval. Upserts into `live_forecasts`.
    """
    output = OutputFolder(spark, output_dir)
    buckets = (
        FORECAST_BUCKETS
        + estimated_bytes(read_table(spark, input_dir, "candles"))
        // _FEED_BYTES_PER_BUCKET
    )
    job = partial(maintain_forecasts, settings=settings, buckets=buckets)
    replay(job, input_dir, "candles", "received_at", output, loads)
    return output.read("live_forecasts", _FORECAST_SCHEMA)


def _validate_new_candles(candles: DataFrame, previous_offsets: DataFrame) -> DataFrame:
    """Return the batch's unprocessed candles, deduplicated, with their `verdict` and the preceding `last_ts`."""
    feed_seq = col("feed_seq")
    processed_seq = col("judged_seq")
    min_seq, max_seq = candles.select(F.min(feed_seq), F.max(feed_seq)).first()
    block = floor(feed_seq / (((max_seq or 0) - (min_seq or 0)) // _FEED_BLOCKS + 1))
    # State rows from the previous batch have a null `feed_seq`, so they sort first.
    running_max_df = with_preceding_max(
        candles.distinct().unionByName(previous_offsets, allowMissingColumns=True),
        Ordering(keys=["series_id"], order=["feed_seq"], block=block),
        last_ts=col("last_ts"),
        judged_seq=processed_seq,
    )
    order_verdict = when(col("ts") <= col("last_ts"), "not_ascending").otherwise("ok")
    return (
        running_max_df.filter(
            feed_seq.isNotNull() & ~is_true(feed_seq <= processed_seq)
        )
        .withColumn("verdict", coalesce(first_violated_rule(), order_verdict))
        .drop("judged_seq")
    )


def _compute_drift_forecasts(
    candles: DataFrame, settings: ForecastSettings
) -> DataFrame:
    contexts = with_horizon(
        build_close_contexts(candles, settings.lookback), settings.pred_len
    )
    return explode_horizon(contexts).select(
        "series_id",
        "step",
        last(col("timestamps")).alias("origin_ts"),
        "ts",
        size("closes").alias("context_rows"),
        drift(col("closes"), col("step")).alias("close"),
    )
