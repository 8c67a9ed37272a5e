"""Jobs that store, profile and preprocess market data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, posexplode

from wickwatch.functions.candles import (
    VALUE_COLUMNS,
    quantize,
    dequantize,
    coarse_token,
    fine_token,
    first_violated_rule,
    is_valid,
    standardize,
    unstandardize,
)
from wickwatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    calendar_features,
    interval_to_seconds,
)
from wickwatch.functions.columns import alias_columns
from wickwatch.operators.history import (
    daily_feed_profile,
    deduplicate_candles,
    resample,
    with_series_moments,
)
from wickwatch.operators.trades import aggregate_to_candles
from wickwatch.settings import DEFAULT_FORECAST, MIN_HISTORY, ForecastSettings
from wickwatch.sources.inputs import clean_trades, read_contexts, read_history
from wickwatch.sources.loads import DEFAULT_LOADS, split_loads
from wickwatch.sources.sinks import OutputFolder, partition_by_date, cached
from wickwatch.sources.tables import read_table

# Z-scores are quantized in steps of 0.01 for tokenization.
CELLS_PER_DEVIATION = 100


def candle_store_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Upsert the raw feed into the candle table in incremental loads, in arrival order, and return the table.

    Writes `candle_store` and `candle_quarantine`; see `load_candles`.
    """
    output = OutputFolder(spark, output_dir)
    feed = read_table(spark, input_dir, "candles")
    quarantine_candles(feed, output)
    for load_filter in split_loads(feed, "received_at", loads):
        stored = load_candles(feed.filter(load_filter), output)
    return stored


def load_candles(batch: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert the valid rows of one load into `candle_store`, rewriting only the affected date partitions.

    Deduplication keeps the highest `feed_seq` across existing and incoming rows, so loads are idempotent and
    order-independent.
    """
    store = output.table("candle_store", partition_by_date("ts", gather=True))
    updates = batch.filter(is_valid()).select(
        "series_id", "ts", *VALUE_COLUMNS, "feed_seq"
    )
    store.merge(
        updates, lambda existing: deduplicate_candles(existing.unionByName(updates))
    )
    return store.read(updates)


def quarantine_candles(feed: DataFrame, output: OutputFolder) -> DataFrame:
    """Append invalid rows to `candle_quarantine`, each tagged with the first validation rule it violates."""
    invalid = (
        feed.withColumn("rule", first_violated_rule())
        .filter(col("rule").isNotNull())
        .distinct()
    )
    return output.table("candle_quarantine").append_new(invalid, ["feed_seq"])


def candle_feed_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile data quality per series: duplicates, rule violations, corrections, gaps and forecast readiness.

    `delivered` and `redelivered` count raw rows; the other counts are deduplicated by `feed_seq`. `superseded` counts
    usable candles replaced by a correction. A series is `ready` if at least `MIN_HISTORY` candles remain.
    """
    count_columns = [
        "delivered",
        "redelivered",
        "bad_price",
        "bad_size",
        "bad_shape",
        "infinite",
        "history_rows",
        "superseded",
    ]
    preceding_days = (
        Window.partitionBy("series_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_feed_profile(read_table(spark, input_dir, "candles"))
        .withColumn(
            "gap_before", col("first_ts") - F.max("last_ts").over(preceding_days)
        )
        .groupBy("series_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            interval_to_seconds(F.max(greatest("max_gap", "gap_before"))).alias(
                "max_gap_seconds"
            ),
            (F.sum("history_rows") >= MIN_HISTORY).alias("ready"),
        )
    )


def normalised_context(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Build each series' model input: its latest candles as clipped z-scores, with calendar features.

    Writes the input to `normalised_context` and the statistics needed to denormalise forecasts to `context_scales`.
    """
    output = OutputFolder(spark, output_dir)
    with cached(read_contexts(spark, input_dir, settings.max_context)) as contexts:
        output.table("context_scales").overwrite(contexts.drop("candles"))
        candles = contexts.select(
            "*", posexplode("candles").alias("pos", "candle")
        ).select("*", "candle.*")
        z_scores = {
            f"z_{name}": standardize(name, settings.clip) for name in VALUE_COLUMNS
        }
        model_input = candles.select(
            "series_id", "ts", "pos", *alias_columns(z_scores), *calendar_features("ts")
        )
        return output.table("normalised_context").overwrite(model_input)


def candle_tokens(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Encode each close's z-score as coarse and fine tokens, and decode it to show the reconstruction error.

    The z-score is computed over the series' full history, clipped, and rounded to two decimal places.
    """
    cell = col("cell")
    return (
        with_series_moments(read_history(spark, input_dir), ["close"])
        .withColumn(
            "cell", quantize(standardize("close", settings.clip), CELLS_PER_DEVIATION)
        )
        .select(
            "series_id",
            "ts",
            coarse_token(cell).alias("coarse"),
            fine_token(cell).alias("fine"),
            unstandardize("close", dequantize(cell, CELLS_PER_DEVIATION)).alias(
                "decoded_close"
            ),
        )
    )


def candle_resample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample series of any bar width to hourly and daily candles. Daily candles are rolled up from hourly ones.

    Wider bars extend the lookback and forecast horizon of a model with a fixed context length. Each candle is
    assigned entirely to the period in which it starts, and `bars` counts the source candles per period.
    """
    hourly = resample(read_history(spark, input_dir).withColumn("bars", lit(1)), HOUR)

    def with_width_label(bars: DataFrame, width: str) -> DataFrame:
        return bars.select(
            "series_id", lit(width).alias("width"), "ts", *VALUE_COLUMNS, "bars"
        )

    return with_width_label(hourly, "hour").union(
        with_width_label(resample(hourly, DAY), "day")
    )


def ticks_to_candles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    width: int = MINUTE,
) -> DataFrame:
    """Aggregate raw trades into candles of `width` seconds.

    Upserts into `trade_candles`, partitioned by date, and adds rejected rows to `unusable_trades`. A recomputed
    candle replaces the stored one, so the input should contain all trades for the periods it covers.
    """
    output = OutputFolder(spark, output_dir)
    candles = aggregate_to_candles(clean_trades(spark, input_dir, output), width)
    return output.table("trade_candles", partition_by_date("ts")).upsert(
        candles, ["series_id", "ts"]
    )
