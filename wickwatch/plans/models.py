"""Jobs that train models on market data and run Python model inference on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, count, get, lit, size

from wickwatch.functions.candles import VALUE_COLUMNS, standardize
from wickwatch.functions.clock import date_of
from wickwatch.functions.columns import alias_columns
from wickwatch.functions.numeric import log_return
from wickwatch.kernels.smoothing import best_smoothing
from wickwatch.models.examples import RollingMedian
from wickwatch.operators.forecasting import repair_candles
from wickwatch.operators.history import (
    build_context_inputs,
    get_following_closes,
    history,
    time_ordering,
    build_nightly_contexts,
    build_series_inputs,
    with_series_moments,
)
from wickwatch.operators.learning import (
    KMeansConfig,
    fit_centres,
    fit_linear,
    linear_prediction,
    compute_model_version,
    with_nearest_centre,
)
from wickwatch.operators.ordered import (
    with_row_number,
    with_long_lag_lead,
    with_lag_lead,
)
from wickwatch.operators.user_model import (
    VERSION_COLUMNS,
    ModelLoader,
    explode_forecasts,
    run_model,
)
from wickwatch.session import default_settings
from wickwatch.settings import DEFAULT_FORECAST, MIN_HISTORY, ForecastSettings
from wickwatch.sources.inputs import read_contexts, read_history, read_series_inputs
from wickwatch.sources.saved_models import read_model
from wickwatch.sources.sinks import OutputFolder, Partitioning, cached, materialise
from wickwatch.sources.tables import create_literal_df, read_table

RETURN_LAGS = 5
TRAIN_FRACTION = 0.8

# Each write task sorts its forecast rows by night. This many rows fit in a task's memory.
FORECAST_ROWS_PER_TASK = 1_000_000

# Each row holds a full context, so the default Arrow batch of 10,000 rows would use hundreds of MB per Python worker.
CONTEXT_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1024"}


def forecast_user_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    load_model: ModelLoader = RollingMedian,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Run a `SeriesModel` on every series, applying the context limit, scaling and clipping.

    Writes `model_forecasts`, and `failed_series` with the error for each series the model failed on.
    """
    forecasts = _score_series(
        spark, input_dir, OutputFolder(spark, output_dir), load_model, settings
    )
    return forecasts.drop("ts", *VERSION_COLUMNS)


def forecast_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    load_model: ModelLoader = RollingMedian,
    first_night: str = "0001-01-01",
    last_night: str = "9999-12-31",
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Backfill point-in-time nightly forecasts with a `SeriesModel` and join them to the actual closes.

    A series is scored at the midnight (`as_of`) after each day on which it received a usable candle, using only rows
    received before then. `actual_close` is the close `step` candles ahead in the final history, or null.

    Overwrites the partitions from `first_night` to `last_night` in `backfilled_forecasts`, which it returns, and in
    `failed_nights`, which holds the error for each series and night the model failed on.
    """
    output = OutputFolder(spark, output_dir)
    feed = read_table(spark, input_dir, "candles")
    start, end = (
        lit(night).cast("timestamp_ntz") for night in (first_night, last_night)
    )
    contexts = build_nightly_contexts(
        feed.filter(col("received_at") < end),
        settings.max_context,
        col("as_of") >= start,
    )
    closes = materialise(
        with_row_number(
            history(feed).select("series_id", "ts", "close"),
            time_ordering(),
            "place",
            "length",
        )
    )
    run_columns = ["series_id", "as_of", "origin_ts", "context_rows"]
    with default_settings(spark, CONTEXT_BATCH_CONFIG):
        scored = materialise(
            run_model(
                build_context_inputs(contexts, settings),
                run_columns,
                load_model,
                settings,
            )
        )

    # Explode after repartitioning so that each forecast is shuffled to its write task as a single row.
    num_partitions = max(
        scored.count() * settings.pred_len // FORECAST_ROWS_PER_TASK + 1,
        spark.sparkContext.defaultParallelism,
    )
    with_actuals = scored.join(
        get_following_closes(scored, closes, settings.pred_len),
        ["series_id", "origin_ts"],
    )
    forecasts = (
        explode_forecasts(
            with_actuals.repartitionByRange(num_partitions, "as_of", "series_id"),
            [*run_columns, "following"],
        )
        .withColumn("actual_close", get("following", col("step") - 1))
        .select(
            "series_id",
            "as_of",
            "step",
            "origin_ts",
            "context_rows",
            *VALUE_COLUMNS,
            "actual_close",
            *VERSION_COLUMNS,
        )
    )
    forecasts_table = output.table(
        "backfilled_forecasts", Partitioning("night", date_of("as_of"))
    )
    failures_table = output.table(
        "failed_nights", Partitioning("night", date_of("as_of"), gather=True)
    )
    night_partitions = forecasts_table.partition_names(scored)
    failures_table.replace_partitions(
        scored.select(*run_columns, "error").dropna(), night_partitions
    )
    return forecasts_table.replace_partitions(forecasts, night_partitions).drop(
        *VERSION_COLUMNS
    )


def pretrained_model_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Score every series with a saved tokenizer and autoregressive model: scale, clip, encode, sample, decode.

    `model_dir` is required because this package ships no weights. It must contain a `codebook` and a `network.onnx`, or
    be the output folder of `token_model_training`. No training is done. Decoded values are repaired into valid candles.

    Writes `model_forecasts` with the model and tokenizer versions, and `failed_series`.
    """
    if model_dir is None:
        raise ValueError(
            "give the model_dir of a saved model; token_model_forecast trains a simple one instead"
        )
    model = read_model(spark, model_dir, settings)

    def postprocess(forecasts: DataFrame) -> DataFrame:
        return repair_candles(forecasts).withColumns(
            {name: lit(getattr(model, name)) for name in VERSION_COLUMNS}
        )

    return _score_series(
        spark,
        input_dir,
        OutputFolder(spark, output_dir),
        model.load,
        settings,
        postprocess,
    )


def token_model_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clustering: KMeansConfig = KMeansConfig(),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Train a codebook and a code transition table on the feed, then use them to forecast every series.

    Writes the `token_model_training` tables, `model_forecasts` with the model and tokenizer versions, and
    `failed_series`.
    """
    output_path = OutputFolder(spark, output_dir).path
    token_model_training(
        spark, input_dir, output_path, clustering=clustering, settings=settings
    )
    return pretrained_model_forecast(
        spark, input_dir, output_path, model_dir=output_path, settings=settings
    )


def token_model_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clustering: KMeansConfig = KMeansConfig(),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Train and save a simple token model consisting of a codebook and code transition counts.

    Writes the `candle_codebook` tables and `code_transitions`, and returns the latter.
    """
    output = OutputFolder(spark, output_dir)
    codes = candle_codebook(
        spark, input_dir, output.path, clustering=clustering, settings=settings
    )
    transitions = (
        with_lag_lead(
            codes.drop("squared_error"), time_ordering(), next_code=("code", 1)
        )
        .dropna()
        .groupBy("code", "next_code")
        .agg(count("*").alias("observed"))
    )
    return output.table("code_transitions").overwrite(transitions)


def candle_codebook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clustering: KMeansConfig = KMeansConfig(),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Fit a tokenizer (a k-means codebook of standardized candles shared by all series) and encode every candle.

    Writes `codebook` with its tokenizer version, and `candle_codes`.
    """
    output = OutputFolder(spark, output_dir)
    keys = ["series_id", "ts"]
    vectors = with_series_moments(read_history(spark, input_dir), VALUE_COLUMNS).select(
        *keys,
        *alias_columns(
            {name: standardize(name, settings.clip) for name in VALUE_COLUMNS}
        ),
    )
    with cached(vectors):
        centres = fit_centres(vectors, keys, VALUE_COLUMNS, clustering, settings.seed)
        version = compute_model_version("codebook", centres)
        codebook_rows = [
            {
                "code": code,
                **dict(zip(VALUE_COLUMNS, centre)),
                "tokenizer_version": version,
            }
            for code, centre in enumerate(centres.tolist())
        ]
        output.table("codebook").overwrite(create_literal_df(spark, codebook_rows))
        return output.table("candle_codes").overwrite(
            with_nearest_centre(vectors, VALUE_COLUMNS, centres).drop(*VALUE_COLUMNS)
        )


def smoothing_fit(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Fit exponential smoothing to each series' volumes and forecast the next volume.

    Grid-searches `alpha` from 0.01 to 1 in steps of 0.01 over the last `lookback` volumes, minimizing the sum of
    squared one-step errors (`sse`). Series with fewer than `MIN_HISTORY` volumes are skipped.
    """
    fit_udf = arrow_udf(best_smoothing, "alpha double, sse double, level double")
    return (
        read_contexts(spark, input_dir, settings.lookback, ["volume"])
        .withColumn("context_rows", size("candles"))
        .filter(col("context_rows") >= MIN_HISTORY)
        .withColumn("fit", fit_udf("candles.volume"))
        .select(
            "series_id",
            "context_rows",
            "fit.alpha",
            "fit.sse",
            col("fit.level").alias("next_volume"),
        )
    )


def pooled_return_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a pooled linear model of the next return, with a chronological train/test split per series.

    Writes `return_model` with its version, and `return_model_error` with the test MSE of the model and of a baseline
    that always predicts 0.
    """
    output = OutputFolder(spark, output_dir)
    feature_columns = [f"return_{lag}" for lag in range(1, RETURN_LAGS + 1)]
    examples = materialise(_build_return_features(read_history(spark, input_dir)))
    coefficients = fit_linear(examples.filter("training"), feature_columns, "return_0")
    version = compute_model_version("pooled-returns", list(coefficients.values()))
    output.table("return_model").overwrite(
        create_literal_df(spark, [{"model_version": version, **coefficients}])
    )
    actual = col("actual_return")
    predicted = col("predicted_return")
    scored = examples.filter(~col("training")).select(
        "series_id",
        "ts",
        col("return_0").alias("actual_return"),
        linear_prediction(coefficients).alias("predicted_return"),
    )
    error_metrics = scored.select(
        lit(version).alias("model_version"),
        count("*").alias("test_examples"),
        avg((actual - predicted) ** 2).alias("model_mse"),
        avg(actual**2).alias("zero_mse"),
    )
    output.table("return_model_error").overwrite(error_metrics)
    return scored


def _score_series(
    spark: SparkSession,
    input_dir: str,
    output: OutputFolder,
    load_model: ModelLoader,
    settings: ForecastSettings,
    postprocess: Callable[[DataFrame], DataFrame] = lambda forecasts: forecasts,
) -> DataFrame:
    inputs = read_series_inputs(spark, input_dir, settings.max_context, settings)
    with cached(run_model(inputs, ["series_id"], load_model, settings)) as scored:
        output.table("failed_series").overwrite(
            scored.select("series_id", "error").dropna()
        )
        return output.table("model_forecasts").overwrite(
            postprocess(explode_forecasts(scored, ["series_id"]))
        )


def _build_return_features(candles: DataFrame) -> DataFrame:
    """Build the label `return_0`, lagged returns and a `training` flag for each candle with enough history."""
    numbered = with_row_number(
        candles.select("series_id", "ts", "close"),
        time_ordering(),
        "position",
        "length",
    )
    close_lags = {f"close_{lag}": ("close", -lag) for lag in range(RETURN_LAGS + 2)}
    returns = {
        f"return_{lag}": log_return(col(f"close_{lag}"), col(f"close_{lag + 1}"))
        for lag in range(RETURN_LAGS + 1)
    }
    is_training = col("position") <= TRAIN_FRACTION * col("length")
    return (
        with_long_lag_lead(numbered, ["series_id"], "position", close_lags)
        .filter(col("position") > RETURN_LAGS + 1)
        .select(
            "series_id", "ts", is_training.alias("training"), *alias_columns(returns)
        )
    )
