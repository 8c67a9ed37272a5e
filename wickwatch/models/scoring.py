"""Model inference on the series in an Arrow batch, including scaling and clipping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from wickwatch.functions.candles import SCALE_EPSILON, VALUE_COLUMNS

SERIES_PER_CALL = 256


class SeriesInput(NamedTuple):
    """The model input for one series.

    Attributes:
        context: one row per input candle, holding its six values as clipped z-scores, oldest first.
        times: the timestamps of the input candles.
        horizon: the timestamps to forecast.
        parameters: pred_len, temperature, top_k, top_p and sample_count.
    """

    context: np.ndarray
    times: np.ndarray
    horizon: np.ndarray
    parameters: Mapping[str, float | None]


class SingleSeriesModel(Protocol):
    """A model that takes one series at a time. Raising an exception fails only that series."""

    def predict(
        self,
        context: np.ndarray,
        times: np.ndarray,
        horizon: np.ndarray,
        parameters: Mapping[str, float | None],
    ) -> np.ndarray:
        """Given the fields of a `SeriesInput`, return one row of six scaled values per `horizon` timestamp."""


class ManySeriesModel(Protocol):
    """A model that takes batches of up to `SERIES_PER_CALL` series. Set `series_per_call` to override the batch size.

    A batch that raises is split in half and retried recursively, so only the series that cause the error fail.
    """

    def predict_many(
        self, series: Sequence[SeriesInput]
    ) -> Sequence[np.ndarray | Exception]:
        """For each series, return one row of six scaled values per `horizon` timestamp, or an exception on failure."""


# Both model types may define `model_version` and `tokenizer_version` attributes, which are recorded with their forecasts.
SeriesModel = SingleSeriesModel | ManySeriesModel


def score_batch(
    batch: pa.RecordBatch, model: SeriesModel, clip: float
) -> dict[str, pa.Array]:
    """Return the `forecast` (a list of candles, empty on failure), `error` and versions for each row."""
    candles = batch["candles"].flatten()
    values = np.column_stack(
        [candles.field(name).fill_null(0.0).to_numpy() for name in VALUE_COLUMNS]
    )
    unscaled = map(
        SeriesInput,
        _split_by_row(values, batch["candles"]),
        _split_by_row(batch["timestamps"].flatten().to_numpy(), batch["timestamps"]),
        _split_by_row(batch["horizon"].flatten().to_numpy(), batch["horizon"]),
        batch["parameters"].to_pylist(),
    )
    batch_size = (
        getattr(model, "series_per_call", SERIES_PER_CALL)
        if hasattr(model, "predict_many")
        else 1
    )
    results = [
        result
        for minibatch in batched(unscaled, batch_size)
        for result in _score_series(model, minibatch, clip)
    ]
    errors = [
        f"{type(result).__name__}: {result}" if isinstance(result, Exception) else None
        for result in results
    ]
    forecasts = [
        np.empty((0, len(VALUE_COLUMNS))) if error else result
        for result, error in zip(results, errors)
    ]

    offsets = np.cumsum([0, *map(len, forecasts)], dtype=np.int32)
    points = pa.StructArray.from_arrays(
        list(np.concatenate(forecasts).T), VALUE_COLUMNS
    )
    defaults = {"model_version": type(model).__name__, "tokenizer_version": None}
    return {
        "forecast": pa.ListArray.from_arrays(offsets, points),
        "error": pa.array(errors, pa.string()),
        **{
            name: pa.array([getattr(model, name, default)] * len(batch), pa.string())
            for name, default in defaults.items()
        },
    }


def _split_by_row(flat: np.ndarray, list_array: pa.ListArray) -> list[np.ndarray]:
    return np.split(flat, np.cumsum(list_array.value_lengths().to_numpy())[:-1])


def _score_series(
    model: SeriesModel, series: Sequence[SeriesInput], clip: float
) -> list[np.ndarray | Exception]:
    results = [ValueError("an infinite value cannot be scaled")] * len(series)
    scales, inputs = {}, []
    for index, item in enumerate(series):
        if np.isfinite(item.context).all():
            # Subtract the first row so that a constant column has a standard deviation of exactly 0.
            offsets = item.context - item.context[0]
            mean, std = scales[index] = (
                item.context[0] + offsets.mean(axis=0),
                offsets.std(axis=0) + SCALE_EPSILON,
            )
            inputs.append(
                item._replace(context=np.clip((item.context - mean) / std, -clip, clip))
            )
    for (index, (mean, std)), prediction in zip(
        scales.items(), _ask(model, inputs) if inputs else ()
    ):
        results[index] = (
            prediction if isinstance(prediction, Exception) else mean + prediction * std
        )
    return results


def _ask(
    model: SeriesModel, series: Sequence[SeriesInput]
) -> list[np.ndarray | Exception]:
    try:
        outputs = (
            model.predict_many(series)
            if hasattr(model, "predict_many")
            else [model.predict(*series[0])]
        )
        return [
            _validate_prediction(output, len(item.horizon))
            for output, item in zip(outputs, series, strict=True)
        ]
    except Exception as error:
        midpoint = len(series) // 2
        return (
            _ask(model, series[:midpoint]) + _ask(model, series[midpoint:])
            if midpoint
            else [error]
        )


def _validate_prediction(
    output: np.ndarray | Exception, steps: int
) -> np.ndarray | Exception:
    if isinstance(output, Exception):
        return output
    prediction = np.asarray(output, dtype=float)
    if prediction.shape != (steps, len(VALUE_COLUMNS)):
        return ValueError(
            f"the model returned shape {prediction.shape} for {steps} steps"
        )
    return (
        prediction
        if np.isfinite(prediction).all()
        else ValueError("the model returned a value that is not finite")
    )
