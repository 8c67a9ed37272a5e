"""Jobs that forecast each market data series and evaluate forecast accuracy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    signum,
    xxhash64,
    zip_with,
)

from wickwatch.functions import forecasters, sampling
from wickwatch.functions.arrays import last, mean, tail
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.functions.clock import MINUTE, seconds
from wickwatch.functions.columns import record
from wickwatch.functions.paths import summarize_growth_paths, simulate_growth_paths
from wickwatch.operators.barrier import compute_once
from wickwatch.operators.forecasting import (
    METHODS,
    PATHS_PER_SHARD,
    forecast_candles,
    forecast_closes,
    explode_steps,
)
from wickwatch.operators.history import build_close_contexts, time_ordering
from wickwatch.operators.ordered import with_row_number, with_long_lag_lead
from wickwatch.operators.sizing import repartition_if_small
from wickwatch.operators.trades import aggregate_to_candles
from wickwatch.settings import DEFAULT_FORECAST, MIN_HISTORY, ForecastSettings
from wickwatch.sources.inputs import (
    clean_trades,
    read_close_contexts,
    read_history,
    read_series_inputs,
)
from wickwatch.sources.requests import default_parameters
from wickwatch.sources.sinks import OutputFolder, partition_by_date

# (temperature, top-k, top-p) presets compared by `sampling_distribution`.
SAMPLING_PRESETS = {
    "default": (1.0, 0, 0.9),
    "sharp": (0.7, 5, 0.9),
    "wide": (1.3, 0, 1.0),
}


def forecast_table_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast full candles for each input series and return the updated forecast table.

    `settings` specifies the method, lookback and horizon (`pred_len`). Writes `series_forecasts`, partitioned
    by origin date. Existing forecasts are replaced for series in the input; other series are left unchanged.
    """
    inputs = read_series_inputs(spark, input_dir, settings.lookback, settings)
    passthrough_cols = ["series_id", "origin_ts", "context_rows"]
    forecasts = forecast_candles(inputs, passthrough_cols, settings).select(
        "series_id",
        "step",
        "origin_ts",
        "ts",
        "context_rows",
        *VALUE_COLUMNS,
        "model_version",
    )
    table = OutputFolder(spark, output_dir).table(
        "series_forecasts", partition_by_date("origin_ts", gather=True)
    )
    return table.replace_groups(forecasts, ["series_id"])


def ticks_to_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    lookback: int = DEFAULT_FORECAST.lookback,
    steps: int = 12,
) -> DataFrame:
    """Aggregate raw trades into one-minute candles and forecast each series' closes with the drift method.

    Writes `trade_forecasts` and `unusable_trades`.
    """
    output = OutputFolder(spark, output_dir)
    series = build_close_contexts(
        aggregate_to_candles(clean_trades(spark, input_dir, output)), lookback
    )
    step = col("step")
    forecasts = explode_steps(series, steps).select(
        "series_id",
        "step",
        (last(col("timestamps")) + seconds(MINUTE) * step).alias("ts"),
        F.size("closes").alias("context_rows"),
        forecasters.drift(col("closes"), step).alias("close"),
    )
    return output.table("trade_forecasts").overwrite(forecasts)


def forecast_baselines(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast closes with four baseline methods for benchmarking models.

    Uses each series' last `lookback` closes. The methods are naive (repeat the last close), drift (extrapolate the
    line through the first and last), trailing mean (average the last 20) and seasonal naive (repeat the last 24).
    """
    closes, step = col("closes"), col("step")
    series = read_close_contexts(spark, input_dir, settings.lookback)
    return explode_steps(
        series.withColumn("mean_close", forecasters.trailing_mean(closes)),
        settings.pred_len,
    ).select(
        "series_id",
        "step",
        last(closes).alias("last_close"),
        forecasters.drift(closes, step).alias("drift_close"),
        "mean_close",
        forecasters.seasonal(closes, step).alias("seasonal_close"),
    )


def forecast_ar1(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Fit an AR(1) model to each series' closes and forecast over the horizon.

    Each close is `intercept` + `phi` times the previous close. A `phi` below 1 makes the forecast mean-reverting.
    Series that are too short or too flat to fit fall back to their last close.
    """
    closes = col("closes")
    series = read_close_contexts(spark, input_dir, settings.lookback)
    return explode_steps(
        compute_once(series, model=forecasters.fit_ar1(closes)), settings.pred_len
    ).select(
        "series_id",
        "step",
        "model.*",
        forecasters.ar1(col("model"), last(closes), col("step")).alias("close"),
    )


def sampling_distribution(
    spark: SparkSession,
    input_dir: str,
    *,
    presets: Mapping[str, tuple[float, int, float]] = SAMPLING_PRESETS,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Compute each series' return distribution under each sampling preset.

    Log returns are counted in bins of 0.1%. Each (temperature, top-k, top-p) preset yields one row per retained
    bin, so the effect of the controls can be inspected before sampling.
    """
    series = read_close_contexts(spark, input_dir, settings.max_context)
    controls = array(
        *(
            record(
                setting=lit(name),
                temperature=lit(float(temperature)),
                top_k=lit(top_k),
                top_p=lit(float(top_p)),
            )
            for name, (temperature, top_k, top_p) in presets.items()
        )
    )
    retained_bins = sampling.apply_sampling_controls(
        col("ranked"), col("temperature"), col("top_k"), col("top_p")
    )
    return (
        compute_once(series, ranked=sampling.rank_return_bins(col("closes")))
        .select("series_id", "ranked", inline(controls))
        .select("series_id", "setting", posexplode(retained_bins).alias("pos", "entry"))
        .select(
            "series_id",
            "setting",
            "entry.bin",
            col("entry.observed").cast("long").alias("observed"),
            (col("pos") + 1).alias("bin_rank"),
            "entry.probability",
        )
    )


def sampled_paths(
    spark: SparkSession,
    input_dir: str,
    *,
    paths: int = 5,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Sample price paths from each series' historical returns, deterministically for a given series and seed.

    Each step samples a bin using the configured sampling controls and multiplies the close by exp(`bin` / 1000).
    """
    steps = settings.pred_len
    position = col("position")
    return (
        _return_distributions(spark, input_dir, settings)
        .withColumn(
            "drawn",
            simulate_growth_paths(col("distribution"), col("seed"), paths, steps),
        )
        .select("*", posexplode("drawn.bins").alias("position", "bin"))
        .select(
            "series_id",
            (floor(position / steps) + 1).cast("int").alias("sample_no"),
            (position % steps + 1).alias("step"),
            "last_close",
            "bin",
            (col("last_close") * col("drawn.growth")[position]).alias("close"),
        )
    )


def averaged_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    paths: int = 10,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Return the mean, minimum and maximum of the sampled paths at each step, along with the expected close.

    Shows the effect of `sample_count`: as `paths` increases, `mean_close` converges to `expected_close`.
    """
    distribution = col("distribution")
    step = col("step")
    last_close = col("last_close")
    series = _return_distributions(spark, input_dir, settings).withColumns(
        {
            "growth": summarize_growth_paths(
                distribution, col("seed"), paths, settings.pred_len
            ),
            "factor": sampling.expected_growth_factor(distribution),
        }
    )
    growth_cols = {
        "mean_close": "growth.mean",
        "min_close": "growth.least",
        "max_close": "growth.greatest",
    }
    return explode_steps(series, settings.pred_len).select(
        "series_id",
        "step",
        (last_close * F.pow("factor", step)).alias("expected_close"),
        *(
            (last_close * col(growth_col)[step - 1]).alias(name)
            for name, growth_col in growth_cols.items()
        ),
    )


def lookback_backtest(
    spark: SparkSession,
    input_dir: str,
    *,
    lookbacks: Sequence[int] = (50, 100, 400),
    horizons: Sequence[int] = (1, 10, 50, 120),
) -> DataFrame:
    """Run a rolling-origin backtest and report the MAPE by series, lookback and horizon.

    `drift_mape` scores the drift forecast over the lookback, and `last_mape` scores the naive forecast. If drift
    does no better, the lookback has no usable trend. Every position with enough preceding and following closes is
    used as an origin.
    """
    closes = read_history(spark, input_dir).select("series_id", "ts", "close")
    numbered = with_row_number(closes, time_ordering(), "position", "length").filter(
        col("length") > min(lookbacks)
    )
    offsets = {f"first_{lookback}": ("close", 1 - lookback) for lookback in lookbacks}
    offsets |= {f"actual_{horizon}": ("close", horizon) for horizon in horizons}
    lookback_starts = array(
        *(record(lookback=lit(size), first=col(f"first_{size}")) for size in lookbacks)
    )
    horizon_actuals = array(
        *(record(horizon=lit(size), actual=col(f"actual_{size}")) for size in horizons)
    )
    close, actual = col("close"), col("actual")
    drift = close + col("horizon") * (close - col("first")) / greatest(
        col("lookback") - 1, lit(1)
    )
    return (
        with_long_lag_lead(numbered, ["series_id"], "position", offsets)
        .select("*", inline(lookback_starts))
        .filter(col("first").isNotNull())
        .select("*", inline(horizon_actuals))
        .filter(actual.isNotNull())
        .groupBy("series_id", "lookback", "horizon")
        .agg(
            count("*").alias("origins"),
            avg(F.abs(drift - actual) / actual).alias("drift_mape"),
            avg(F.abs(close - actual) / actual).alias("last_mape"),
        )
    )


def forecast_accuracy(
    spark: SparkSession,
    input_dir: str,
    *,
    steps: int = 20,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Evaluate every forecast method on a holdout of the last `steps` closes, for per-series model selection.

    `mape` is the mean absolute error relative to the actual closes, and `best` flags the methods with the lowest.
    `right_direction` is true if the final forecast and actual move the same way from the last training close.
    A series needs `MIN_HISTORY` closes before the holdout. Methods that produce no forecast are omitted.
    """
    train = col("closes")
    actual = col("actual")
    forecast = col("forecast")
    context_rows = F.size("whole") - steps
    series = compute_once(
        repartition_if_small(
            read_close_contexts(spark, input_dir, settings.lookback + steps)
        )
        .withColumnRenamed("closes", "whole")
        .filter(context_rows >= min(MIN_HISTORY, settings.lookback)),
        closes=F.slice("whole", 1, context_rows),
        actual=tail(col("whole"), steps),
    ).withColumn("parameters", default_parameters(settings))
    is_sharded = settings.sample_count > PATHS_PER_SHARD
    for method in METHODS:
        series = forecast_closes(
            series, method, method, lit(steps), settings.seed, is_sharded
        )
    forecasts = array(
        *(record(method=lit(method), forecast=col(method)) for method in METHODS)
    )
    scores = {
        "context_rows": F.size(train),
        "mape": mean(
            zip_with(
                forecast, actual, lambda y_pred, y_true: F.abs(y_pred - y_true) / y_true
            )
        ),
        "right_direction": signum(last(forecast) - last(train))
        == signum(last(actual) - last(train)),
    }
    return (
        compute_once(
            series.select("series_id", train, actual, inline(forecasts)), **scores
        )
        .select("series_id", "method", *scores)
        .filter(col("mape").isNotNull())
        .withColumn(
            "best", col("mape") == F.min("mape").over(Window.partitionBy("series_id"))
        )
    )


def _return_distributions(
    spark: SparkSession, input_dir: str, settings: ForecastSettings
) -> DataFrame:
    """Compute the return `distribution`, `last_close` and `seed` for each series with at least two closes."""
    closes = col("closes")
    controls = [
        lit(value)
        for value in (
            float(settings.temperature),
            settings.top_k,
            float(settings.top_p),
        )
    ]
    return compute_once(
        repartition_if_small(
            read_close_contexts(spark, input_dir, settings.max_context).filter(
                F.size(closes) > 1
            )
        ),
        distribution=sampling.return_distribution(closes, *controls),
        last_close=last(closes),
        seed=xxhash64(lit(settings.seed), "series_id"),
    )
