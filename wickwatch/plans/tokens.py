"""Jobs that learn transition probabilities for two-level return tokens and use them to forecast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wickwatch.functions.arrays import one_based_range
from wickwatch.functions.candles import (
    TOKENS_PER_LEVEL,
    quantize,
    coarse_token,
    fine_token,
)
from wickwatch.functions.columns import record
from wickwatch.functions.numeric import log_return
from wickwatch.kernels.paths import draw_token_paths
from wickwatch.models.tokens import truncated_probabilities
from wickwatch.operators.history import time_ordering
from wickwatch.operators.learning import compute_model_version
from wickwatch.operators.ordered import with_row_number, with_lag_lead
from wickwatch.settings import MIN_HISTORY, ForecastSettings
from wickwatch.sources.inputs import read_history
from wickwatch.sources.sinks import OutputFolder, partition_by_column, materialise

# Log returns are quantized into bins of width 0.02%.
BINS_PER_UNIT_RETURN = 5000

# The holdout set is at most 1 / HOLDOUT_DIVISOR of each series.
HOLDOUT_DIVISOR = 5


def next_token_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_version: str = "next-token-1",
) -> DataFrame:
    """Compute coarse-to-coarse and coarse-to-fine token transition counts and probabilities across all series.

    Writes `next_token_tables`, partitioned by stage and tagged with the model version.
    """
    given_token_window = Window.partitionBy("stage", "given_token")
    transitions = (
        _count_token_transitions(_read_binned_returns(spark, input_dir))
        .withColumn(
            "probability", col("observed") / F.sum("observed").over(given_token_window)
        )
        .withColumn("model_version", lit(model_version))
    )
    stored = (
        OutputFolder(spark, output_dir)
        .table("next_token_tables", partition_by_column("stage"))
        .overwrite(transitions)
    )
    return stored.drop("model_version")


def next_token_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForecastSettings = ForecastSettings(sample_count=5),
) -> DataFrame:
    """Forecast and evaluate each series' holdout period, sampling a coarse and then a fine token at each step.

    For series with at least `MIN_HISTORY` candles, the last fifth is held out, capped at `pred_len` candles.
    Transition counts are computed on the remaining candles as in `next_token_model`, and `sample_count` paths
    are sampled using `temperature`, `top_k` and `top_p`.

    Writes and returns `token_paths`. Also writes the mean path to `token_forecasts`, and its MAPE alongside that
    of a naive last-close baseline to `token_forecast_error`.
    """
    output = OutputFolder(spark, output_dir)
    length, step = col("length"), col("step")
    holdout_size = when(
        length >= MIN_HISTORY,
        least(floor(length / HOLDOUT_DIVISOR), lit(settings.pred_len)),
    )
    numbered = with_row_number(
        _read_binned_returns(spark, input_dir), time_ordering(), "place", "length"
    )
    candles = materialise(
        numbered.withColumn(
            "step", (col("place") - length + zeroifnull(holdout_size)).cast("int")
        )
    )

    counts = _build_transition_matrices(
        _count_token_transitions(candles.filter(step <= 0))
    )
    series_tails = candles.filter((step >= 0) & holdout_size.isNotNull())
    paths = output.table("token_paths").overwrite(
        _sample_paths(series_tails, counts, settings)
    )

    version = lit(compute_model_version("next-token", counts)).alias("model_version")
    by_step = paths.groupBy("series_id", "step", "ts", "last_close", "actual_close")
    forecasts = output.table("token_forecasts").overwrite(
        by_step.agg(avg("close").alias("close"), version)
    )
    errors = [
        avg(F.abs(col(prediction_col) / col("actual_close") - 1)).alias(name)
        for name, prediction_col in (
            ("model_mape", "close"),
            ("last_close_mape", "last_close"),
        )
    ]
    output.table("token_forecast_error").overwrite(
        forecasts.select(version, count("*").alias("candles"), *errors)
    )
    return paths.drop("last_close")


def _read_binned_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read historical closes with the bins of their current (`cell`) and previous (`earlier_cell`) log returns."""
    closes = read_history(spark, input_dir).select("series_id", "ts", "close")
    return with_lag_lead(
        closes, time_ordering(), previous=("close", -1), before=("close", -2)
    ).select(
        *closes.columns,
        quantize(log_return(col("close"), col("previous")), BINS_PER_UNIT_RETURN).alias(
            "cell"
        ),
        quantize(
            log_return(col("previous"), col("before")), BINS_PER_UNIT_RETURN
        ).alias("earlier_cell"),
    )


def _count_token_transitions(candles: DataFrame) -> DataFrame:
    current_bin = col("cell")
    previous_bin = col("earlier_cell")
    observations = array(
        record(
            stage=lit("coarse"),
            given_token=coarse_token(previous_bin),
            next_token=coarse_token(current_bin),
        ),
        record(
            stage=lit("fine"),
            given_token=coarse_token(current_bin),
            next_token=fine_token(current_bin),
        ),
    )
    transitions = candles.select(inline(observations)).dropna()
    return transitions.groupBy("stage", "given_token", "next_token").agg(
        count("*").alias("observed")
    )


def _build_transition_matrices(transition_counts: DataFrame) -> np.ndarray:
    """Build the coarse and fine count matrices, indexed by given token and next token.

    An unseen given token falls back to its stage's marginal counts, or to uniform counts if the stage is empty.
    """
    counts = np.zeros((2, TOKENS_PER_LEVEL, TOKENS_PER_LEVEL))
    for stage, given_token, next_token, observed in transition_counts.collect():
        counts[int(stage == "fine"), given_token, next_token] = observed
    marginals = counts.sum(axis=1, keepdims=True)
    return np.where(
        counts.any(axis=2, keepdims=True),
        counts,
        marginals + ~marginals.any(axis=2, keepdims=True),
    )


def _sample_paths(
    series_tails: DataFrame, counts: np.ndarray, settings: ForecastSettings
) -> DataFrame:
    """Sample forecast paths, returning one row per path and holdout candle.

    `series_tails` contains each series' last training candle as step 0, followed by its holdout candles.
    """
    sampling_params = settings.temperature, settings.top_k, settings.top_p
    coarse_cdf, fine_cdf = (
        truncated_probabilities(matrix, *sampling_params).cumsum(axis=1)
        for matrix in counts
    )
    path_udf = arrow_udf(
        lambda *columns: draw_token_paths(coarse_cdf, fine_cdf, *columns),
        "cells array<int>, moved array<int>",
    )
    holdout_candle = when(col("step") > 0, struct("step", "ts", "close"))
    series = series_tails.groupBy("series_id").agg(
        min_by("close", "step").alias("last_close"),
        coarse_token(min_by("cell", "step")).alias("start"),
        sort_array(collect_list(holdout_candle)).alias("actual"),
    )
    seed = xxhash64(lit(settings.seed), "series_id", "sample_no")
    return (
        series.withColumn("sample_no", explode(one_based_range(settings.sample_count)))
        .withColumn("path", path_udf("start", seed, size("actual")))
        .select(
            "series_id",
            "sample_no",
            "last_close",
            inline(arrays_zip("actual", "path.cells", "path.moved")),
        )
        .select(
            "series_id",
            "sample_no",
            "actual.step",
            "actual.ts",
            coarse_token(col("cells")).alias("coarse"),
            fine_token(col("cells")).alias("fine"),
            (col("last_close") * exp(col("moved") / BINS_PER_UNIT_RETURN)).alias(
                "close"
            ),
            col("actual.close").alias("actual_close"),
            "last_close",
        )
    )
