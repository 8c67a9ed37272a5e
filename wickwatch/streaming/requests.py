"""Streaming jobs for forecast requests.

Each `stream_` function replays a stored table through the job defined above it and returns the final result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from wickwatch.functions.arrays import tail
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.functions.clock import seconds
from wickwatch.functions.forecasters import drift
from wickwatch.operators.barrier import compute_once
from wickwatch.operators.forecasting import forecast_candles, explode_horizon
from wickwatch.operators.result_cache import (
    CACHE_TTL_SECONDS,
    find_cache_misses,
    fingerprint_requests,
)
from wickwatch.operators.user_model import (
    ModelLoader,
    explode_forecasts,
    run_model,
    with_model_failures,
)
from wickwatch.operators.validation import (
    explode_accepted_items,
    is_accepted,
    validate_requests,
    filter_rejected,
    drop_accepted_bodies,
)
from wickwatch.settings import DEFAULT_FORECAST, ForecastSettings
from wickwatch.sources.loads import DEFAULT_LOADS
from wickwatch.sources.sinks import OutputFolder, cached, materialise
from wickwatch.sources.tables import read_table
from wickwatch.streaming.batches import (
    EVENT_TIME,
    BatchStateStore,
    append_batch,
    deduplicate_stream,
    for_each_batch,
)
from wickwatch.streaming.replay import replay, replay_in_order

_FORECAST_SCHEMA = "request_no bigint, item_pos int, step int, series_id string, ts timestamp_ntz, close double"
_CANDLE_SCHEMA = f"""
    request_no bigint, item_pos int, step int, series_id string, ts timestamp_ntz,
    {", ".join(f"{name} double" for name in VALUE_COLUMNS)}, model_version string, tokenizer_version string"""
_WORK_ITEM_SCHEMA = (
    "request_no bigint, service string, route string, sent_at timestamp_ntz"
)


def serve_requests(
    requests: DataFrame,
    output: OutputFolder,
    settings: ForecastSettings = DEFAULT_FORECAST,
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Serve deduplicated requests: drift forecasts go to `served_forecasts`, rejections to `refused_requests`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            items = compute_once(
                explode_accepted_items(validated_df),
                closes=tail(col("candles.close"), settings.max_context),
            )
            steps = explode_horizon(items).withColumn(
                "close", drift(col("closes"), col("step"))
            )
            forecasts = steps.select(
                "request_no", "item_pos", "step", "series_id", "ts", "close"
            )
            append_batch(forecasts, output, "served_forecasts", batch_id)
            append_batch(
                filter_rejected(validated_df), output, "refused_requests", batch_id
            )

    deduped_requests = deduplicate_stream(
        requests, "request_no", "sent_at", max_lateness
    )
    return for_each_batch(
        drop_accepted_bodies(validate_requests(deduped_requests, settings)),
        output,
        "serving",
        process_batch,
    )


def stream_predict_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Validate and serve single and batch forecast requests as they arrive.

    Each accepted item gets one drift forecast of the close price per prediction timestamp. Appends to
    `served_forecasts`, and writes rejected requests with their reason to `refused_requests`.
    """
    output = OutputFolder(spark, output_dir)
    replay(
        partial(serve_requests, settings=settings),
        input_dir,
        "forecast_requests",
        "sent_at",
        output,
        loads,
    )
    return output.read("served_forecasts", _FORECAST_SCHEMA)


def serve_model(
    requests: DataFrame,
    output: OutputFolder,
    load_model: ModelLoader | None = None,
    settings: ForecastSettings = DEFAULT_FORECAST,
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Append full, versioned candle forecasts to `served_candles`, using each deduplicated request's parameters.

    Uses the `settings.method` forecaster unless `load_model` is given. If a request is rejected or the model fails on
    any of its items, the entire request is written to `unserved_requests` with its outcome and any model error.
    """
    item_keys = ["request_no", "item_pos", "series_id"]

    def write_results(forecasts: DataFrame, outcomes: DataFrame, batch_id: int) -> None:
        append_batch(forecasts, output, "served_candles", batch_id)
        append_batch(
            outcomes.filter(~is_accepted()).drop("items", EVENT_TIME),
            output,
            "unserved_requests",
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            if load_model is None:
                write_results(
                    forecast_candles(
                        explode_accepted_items(validated_df), item_keys, settings
                    ),
                    validated_df,
                    batch_id,
                )
                return
            scored_df = materialise(
                run_model(
                    explode_accepted_items(validated_df),
                    item_keys,
                    load_model,
                    settings,
                )
            )
            failed_requests = scored_df.dropna(subset="error").select("request_no")
            successful_df = scored_df.join(failed_requests, "request_no", "left_anti")
            write_results(
                explode_forecasts(successful_df, item_keys),
                with_model_failures(validated_df, scored_df),
                batch_id,
            )

    deduped_requests = deduplicate_stream(
        requests, "request_no", "sent_at", max_lateness
    )
    return for_each_batch(
        validate_requests(deduped_requests, settings),
        output,
        "model_serving",
        process_batch,
    )


def stream_model_serving(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    load_model: ModelLoader | None = None,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Serve incoming requests with full candle forecasts from a custom `SeriesModel` or the built-in forecaster.

    The built-in forecaster's results match `predict_single` and `predict_batch`. Appends to `served_candles` and
    `unserved_requests`.
    """
    output = OutputFolder(spark, output_dir)
    job = partial(serve_model, load_model=load_model, settings=settings)
    replay(job, input_dir, "forecast_requests", "sent_at", output, loads)
    return output.read("served_candles", _CANDLE_SCHEMA)


def coalesce_requests(
    requests: DataFrame, output: OutputFolder, lifetime: int = CACHE_TTL_SECONDS
) -> DataStreamWriter:
    """Append requests that miss the forecast cache to `forecast_work`. Requests must arrive in `sent_at` order.

    The state holds the fingerprints of inputs forwarded in the last `lifetime` seconds; older entries are evicted.
    """
    state = BatchStateStore(output, "recent_inputs")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as accepted_df:
            batch_inputs = accepted_df.select("input", "sent_at", "request_no")
            cache_entries = state.load(batch_id, batch_inputs)
            misses = find_cache_misses(
                cache_entries.union(batch_inputs), lifetime
            ).join(cache_entries, "request_no", "left_anti")
            work_items = append_batch(
                accepted_df.join(misses, "request_no", "left_semi"),
                output,
                "forecast_work",
                batch_id,
            )
            max_sent_at = lit(
                accepted_df.select(F.max("sent_at").cast("string")).first()[0]
            ).cast("timestamp_ntz")
        updated_entries = cache_entries.union(work_items.select(*cache_entries.columns))
        state.save(
            batch_id,
            updated_entries.filter(
                max_sent_at.isNull()
                | (col("sent_at") > max_sent_at - seconds(lifetime))
            ),
        )

    return for_each_batch(
        fingerprint_requests(validate_requests(requests)),
        output,
        "coalescing",
        process_batch,
    )


def stream_request_coalescing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    lifetime: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Forward only requests whose input was not already forwarded in the preceding `lifetime` seconds.

    These are the cache misses in `request_cache_hits`, which require model inference. Appends to `forecast_work`.
    """
    output = OutputFolder(spark, output_dir)
    requests = read_table(spark, input_dir, "forecast_requests")
    replay_in_order(
        partial(coalesce_requests, lifetime=lifetime),
        requests,
        "sent_at",
        output,
        loads,
    )
    return output.read("forecast_work", _WORK_ITEM_SCHEMA)
