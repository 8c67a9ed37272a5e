"""Autoregressive `SeriesModel`s that encode candles as codes, sample the next codes and decode them."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from wickwatch.functions.sampling import TOP_P_TOLERANCE
from wickwatch.kernels.clustering import find_nearest_centroids
from wickwatch.kernels.paths import draw_tokens
from wickwatch.models.scoring import SERIES_PER_CALL, SeriesInput

# Maps each path's series index and code history to the CDF of its next code.
NextCdfFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _AutoregressiveModel:
    """Averages `sample_count` decoded paths per series. Series with the same lengths and parameters are batched."""

    centres: np.ndarray
    seed: int
    max_context: int
    paths_per_call: int

    def predict_many(self, series: Sequence[SeriesInput]) -> list[np.ndarray]:
        """See `ManySeriesModel`. Each forecast is independent of the other series in the batch."""
        groups, results = defaultdict(list), {}
        for index, item in enumerate(series):
            groups[
                min(len(item.context), self.max_context),
                len(item.horizon),
                *item.parameters.items(),
            ].append(index)
        for indices in groups.values():
            results.update(
                zip(indices, self._roll_out([series[index] for index in indices]))
            )
        return [results[index] for index in range(len(series))]

    def _roll_out(self, series: Sequence[SeriesInput]) -> np.ndarray:
        codes = [
            find_nearest_centroids(item.context, self.centres)[0] for item in series
        ]
        next_cdf = self._scorer(series, codes)
        rngs = [_make_rng(self.seed, series_codes) for series_codes in codes]
        contexts = np.array(
            [series_codes[-self.max_context :] for series_codes in codes]
        )
        steps = len(series[0].horizon)
        num_paths = max(int(series[0].parameters["sample_count"] or 1), 1)
        totals = np.zeros((len(series), steps, self.centres.shape[1]))
        for start in range(0, len(series) * num_paths, self.paths_per_call):
            series_indices = (
                np.arange(
                    start, min(start + self.paths_per_call, len(series) * num_paths)
                )
                // num_paths
            )
            uniforms = np.array([rngs[index].random(steps) for index in series_indices])
            sequences = np.pad(contexts[series_indices], ((0, 0), (0, steps)))
            for step, end in enumerate(range(contexts.shape[1], sequences.shape[1])):
                sequences[:, end] = draw_tokens(
                    next_cdf(series_indices, sequences[:, :end]), uniforms[:, step]
                )
            np.add.at(
                totals, series_indices, self.centres[sequences[:, contexts.shape[1] :]]
            )
        return totals / num_paths

    def _scorer(
        self, series: Sequence[SeriesInput], codes: Sequence[np.ndarray]
    ) -> NextCdfFn:
        raise NotImplementedError


class TokenModel(_AutoregressiveModel):
    """Tokenizes a context with a codebook, samples the next codes one by one and decodes them.

    Args:
        centres: one row of six scaled values per code.
        transitions: how often each code (row) was followed by each code (column) in training. The context's
            transition counts are added so that the model adapts to series that differ from the training data.
        seed: the random seed, combined with the context's tokens to make sampling deterministic.
    """

    max_context = 1
    paths_per_call = 2048

    def __init__(
        self, centres: np.ndarray, transitions: np.ndarray, seed: int = 0
    ) -> None:
        self.centres = centres
        self.transitions = transitions
        self.seed = seed
        # Limit the batch size because each series needs its own transition matrix.
        self.series_per_call = max(
            1, min(SERIES_PER_CALL, (1 << 20) // transitions.size)
        )

    def _scorer(
        self, series: Sequence[SeriesInput], codes: Sequence[np.ndarray]
    ) -> NextCdfFn:
        transition_counts = np.tile(self.transitions.astype(float), (len(series), 1, 1))
        for counts, series_codes in zip(transition_counts, codes):
            np.add.at(counts, (series_codes[:-1], series_codes[1:]), 1)
            counts += np.diag(counts.sum(axis=1) == 0)
        cdfs = _sampling_cdf(np.vstack(transition_counts), series[0]).reshape(
            transition_counts.shape
        )
        return lambda series_indices, sequences: cdfs[series_indices, sequences[:, -1]]


class NetworkModel(_AutoregressiveModel):
    """Like `TokenModel`, but scores the next code with an ONNX network. Requires `onnxruntime` on the executors.

    The network's `codes` input is int64 with shape (path, position). Its optional `calendar` input is int64 with shape
    (path, position, feature), holding the minute, hour, weekday, day and month of the candle after each position.
    Its first output holds the next-code logits with shape (path, code).

    Args:
        centres: one row of six scaled values per code.
        network: the contents of the ONNX file.
        max_context: the maximum number of codes passed to the network; the oldest are dropped as a path grows.
        seed: the random seed, combined with the context's tokens to make sampling deterministic.
    """

    paths_per_call = 64

    def __init__(
        self, centres: np.ndarray, network: bytes, max_context: int, seed: int = 0
    ) -> None:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs a task on every core.
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            network, options, providers=["CPUExecutionProvider"]
        )
        self.inputs = [entry.name for entry in self.session.get_inputs()]
        self.centres = centres
        self.max_context = max_context
        self.seed = seed

    def _scorer(
        self, series: Sequence[SeriesInput], codes: Sequence[np.ndarray]
    ) -> NextCdfFn:
        calendars = np.array(
            [
                _calendar_features(
                    np.append(item.times[-self.max_context :][1:], item.horizon)
                )
                for item in series
            ]
        )

        def next_cdf(series_indices: np.ndarray, sequences: np.ndarray) -> np.ndarray:
            window = slice(
                max(sequences.shape[1] - self.max_context, 0), sequences.shape[1]
            )
            features = {
                "codes": sequences[:, window].astype(np.int64),
                "calendar": calendars[series_indices, window],
            }
            logits = self.session.run(
                None, {name: features[name] for name in self.inputs}
            )[0].astype(float)
            return _sampling_cdf(
                np.exp(logits - logits.max(axis=1, keepdims=True)), series[0]
            )

        return next_cdf


def truncated_probabilities(
    counts: np.ndarray,
    temperature: float | None,
    top_k: float | None,
    top_p: float | None,
) -> np.ndarray:
    """Convert each row of counts to probabilities, using the same controls as `sampling.apply_sampling_controls`."""
    order = np.argsort(-counts, axis=1, kind="stable")
    scaled_counts = np.take_along_axis(counts, order, axis=1) / counts.max(
        axis=1, keepdims=True
    )
    temperature = 1.0 if temperature is None else temperature
    weights = (
        scaled_counts ** (1 / temperature) * (scaled_counts > 0)
        if temperature > 0
        else np.zeros_like(scaled_counts)
    )
    weights[:, 0] = 1.0
    if top_k is not None and top_k > 0:
        weights[:, int(top_k) :] = 0.0
    if top_p is not None:
        reached_top_p = (
            weights.cumsum(axis=1) / weights.sum(axis=1, keepdims=True)
            >= top_p - TOP_P_TOLERANCE
        )
        weights[:, 1:][reached_top_p[:, :-1]] = 0.0
    probabilities = np.empty_like(weights)
    np.put_along_axis(
        probabilities, order, weights / weights.sum(axis=1, keepdims=True), axis=1
    )
    return probabilities


def _make_rng(seed: int, codes: np.ndarray) -> np.random.Generator:
    return np.random.default_rng(
        [seed % 2**32, zlib.crc32(codes.astype("<i4").tobytes())]
    )


def _sampling_cdf(counts: np.ndarray, series: SeriesInput) -> np.ndarray:
    return truncated_probabilities(
        counts, *map(series.parameters.get, ("temperature", "top_k", "top_p"))
    ).cumsum(axis=1)


def _calendar_features(times: np.ndarray) -> np.ndarray:
    index = pd.DatetimeIndex(times)
    return np.column_stack(
        [index.minute, index.hour, index.weekday, index.day, index.month]
    ).astype(np.int64)
