"""Validate raw trades and aggregate them into candles. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by

from wickwatch.functions.clock import MINUTE, truncate
from wickwatch.functions.columns import first_match, is_true
from wickwatch.functions.numeric import is_finite


def filter_usable_trades(trades_df: DataFrame) -> DataFrame:
    """Return trades with a finite, positive price and a quantity that is either null or finite and non-negative."""
    return trades_df.filter(_has_valid_price() & _has_valid_quantity())


def unusable_trades(trades_df: DataFrame) -> DataFrame:
    """Return trades with an invalid price or quantity, with the rejection `reason`."""
    reason = first_match(
        {
            "bad_price": ~is_true(_has_valid_price()),
            "bad_quantity": ~_has_valid_quantity(),
        }
    )
    return trades_df.withColumn("reason", reason).filter(col("reason").isNotNull())


def aggregate_to_candles(
    trades_df: DataFrame, interval_seconds: int = MINUTE, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate deduplicated, usable trades into one candle per series and interval (at most one day).

    The `keep` columns, such as a stream's watermarked event time, must be constant within a candle.
    """
    quantity = coalesce("quantity", lit(0.0))
    # Pack the time within the period and the id into one sort key. Ordering by a struct would force a sort-based aggregate.
    offset_micros = ((col("ts") - col("period")) * 1_000_000).cast("long")
    sort_key = offset_micros.cast("decimal(12,0)") * lit(2**32).cast(
        "decimal(10,0)"
    ) * lit(2**32) + col("tick_id")
    return (
        trades_df.withColumn("period", truncate("ts", interval_seconds))
        .withColumn("sequence", sort_key)
        .groupBy("series_id", "period", *keep)
        .agg(
            min_by("price", "sequence").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", "sequence").alias("close"),
            F.sum(quantity).alias("volume"),
            F.sum(col("price") * quantity).alias("amount"),
            count("*").alias("trades"),
        )
        .withColumnRenamed("period", "ts")
    )


def _has_valid_price() -> Column:
    return (col("price") > 0) & is_finite("price")


def _has_valid_quantity() -> Column:
    return col("quantity").isNull() | ((col("quantity") >= 0) & is_finite("quantity"))
