"""Cleaned views of the input tables, shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwatch.functions.calls import is_prediction
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.operators.history import (
    build_close_contexts,
    build_contexts,
    history,
    build_series_inputs,
)
from wickwatch.operators.sizing import repartition_if_small
from wickwatch.operators.trades import unusable_trades, filter_usable_trades
from wickwatch.settings import ForecastSettings
from wickwatch.sources.sinks import OutputFolder
from wickwatch.sources.tables import read_distinct, read_documents, read_table


def read_distinct_requests(
    spark: SparkSession, input_dir: str, route: str | None = None
) -> DataFrame:
    """Read deduplicated requests, for jobs whose output is as large as the request bodies."""
    return read_documents(
        spark, input_dir, "forecast_requests", col("route") == route if route else None
    )


def read_raw_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read requests including duplicates, for jobs that deduplicate a small result instead of shuffling bodies."""
    return repartition_if_small(read_table(spark, input_dir, "forecast_requests"))


def read_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `history` of every series in the candle feed."""
    return history(read_table(spark, input_dir, "candles"))


def read_contexts(
    spark: SparkSession,
    input_dir: str,
    num_candles: int,
    columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Read the candle feed and apply `build_contexts` with `num_candles` candles per series."""
    return build_contexts(
        history(read_table(spark, input_dir, "candles"), num_candles),
        num_candles,
        columns,
    )


def read_close_contexts(
    spark: SparkSession, input_dir: str, num_candles: int
) -> DataFrame:
    """Read the candle feed and apply `build_close_contexts` with `num_candles` candles per series."""
    return build_close_contexts(
        history(read_table(spark, input_dir, "candles"), num_candles), num_candles
    )


def read_series_inputs(
    spark: SparkSession, input_dir: str, num_candles: int, settings: ForecastSettings
) -> DataFrame:
    """Read the candle feed and apply `build_series_inputs` with `num_candles` candles per series."""
    return build_series_inputs(
        history(read_table(spark, input_dir, "candles"), num_candles),
        num_candles,
        settings,
    )


def clean_trades(
    spark: SparkSession, input_dir: str, output: OutputFolder
) -> DataFrame:
    """Return deduplicated, usable trades. Append rejected trades to `unusable_trades` with the reason."""
    trades = read_distinct(
        spark, input_dir, "trade_ticks", "series_id", "ts", "price", "quantity"
    )
    output.table("unusable_trades").append_new(unusable_trades(trades), ["tick_id"])
    return filter_usable_trades(trades)


def read_calls(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated API calls, selecting the id and the given columns."""
    return read_distinct(spark, input_dir, "api_calls", *columns)


def read_raw_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the API calls that reached the model, including duplicates."""
    return read_table(spark, input_dir, "api_calls").filter(is_prediction())


def read_predictions(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated API calls that reached the model, selecting the id and the given columns."""
    return read_raw_predictions(spark, input_dir).select("call_id", *columns).distinct()
