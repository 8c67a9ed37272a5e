"""Run batch inference on every series with a user-supplied Python model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    min_by,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from wickwatch.functions.arrays import tail
from wickwatch.functions.calls import ERROR
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.models.scoring import SeriesModel, score_batch
from wickwatch.settings import ForecastSettings

ModelLoader = Callable[[], SeriesModel]

VERSION_COLUMNS = ("model_version", "tokenizer_version")

# Outcome of an accepted request when the model fails on any of its items.
MODEL_FAILED = "model_failed"


def model_input_digest(settings: ForecastSettings) -> Column:
    """Hash all inputs that `run_model` passes to the model. Rows with the same digest need only one model call."""
    return unhex(
        sha2(
            struct(*_context_columns(settings), "horizon", "parameters").cast("string"),
            256,
        )
    )


def run_model(
    inputs_df: DataFrame,
    keep: Sequence[str],
    load_model: ModelLoader,
    settings: ForecastSettings,
) -> DataFrame:
    """Score each row, returning the `keep` columns, `horizon`, the model's `forecast` or `error`, and versions.

    Expects the input columns of `forecast_candles` plus the candles' `timestamps`. `load_model` is called on the
    executor once per non-empty partition, so it may load weights; if it fails, the job fails.
    """
    passthrough_cols = [*keep, "horizon"]
    clip = settings.clip

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            if model is None:
                model = load_model()
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_cols},
                    **score_batch(batch, model, clip),
                }
            )

    candle_schema = StructType(
        [StructField(name, DoubleType()) for name in VALUE_COLUMNS]
    )
    string_fields = [
        StructField(name, StringType()) for name in ("error", *VERSION_COLUMNS)
    ]
    schema = StructType(
        [
            *inputs_df.select(*passthrough_cols).schema,
            StructField("forecast", ArrayType(candle_schema)),
            *string_fields,
        ]
    )
    return inputs_df.select(
        *passthrough_cols, *_context_columns(settings), "parameters"
    ).mapInArrow(score_partition, schema)


def explode_forecasts(scored_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode `run_model` output into one row per step: the `keep` columns, step, ts, the six values and versions."""
    points = posexplode(arrays_zip("horizon", "forecast")).alias("pos", "point")
    step = (col("pos") + 1).alias("step")
    ts = col("point.horizon").alias("ts")
    successful_df = scored_df.filter(col("error").isNull()).select(
        *keep, *VERSION_COLUMNS, points
    )
    return successful_df.select(*keep, step, ts, "point.forecast.*", *VERSION_COLUMNS)


def with_model_failures(validated_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Add the `failed_items` count and the first `error` to validated requests whose items were scored.

    As in the service, one failed item turns the whole request into an internal error.
    """
    has_error = col("error").isNotNull()
    failures_df = scored_df.groupBy("request_no").agg(
        count_if(has_error).cast("int").alias("failed_items"),
        min_by("error", when(has_error, col("item_pos"))).alias("error"),
    )
    return validated_df.join(failures_df, "request_no", "left").withColumns(
        {
            "outcome": when(has_error, MODEL_FAILED).otherwise(col("outcome")),
            "status_code": when(has_error, ERROR).otherwise(col("status_code")),
        }
    )


def _context_columns(settings: ForecastSettings) -> list[Column]:
    return [
        tail(col(name), settings.max_context).alias(name)
        for name in ("candles", "timestamps")
    ]
