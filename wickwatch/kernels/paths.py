"""Monte Carlo price paths. Each row has its own seed, so partitioning and retries do not affect the results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wickwatch.functions.candles import CENTRE_CELL, TOKENS_PER_LEVEL
from wickwatch.functions.sampling import BINS_PER_UNIT

# Sample paths in batches to bound per-row working memory, regardless of how many are requested.
_PATHS_PER_BATCH = 512


def draw_paths(
    distributions: pa.Array, seeds: pa.Array, paths: pa.Array, steps: pa.Array
) -> pa.Array:
    """Return each row's sampled `bins` and cumulative price `growth`, with its paths concatenated."""
    sampled_bins = [
        np.vstack(list(batches))
        for batches in _sample_bins(distributions, seeds, paths, steps)
    ]
    return _to_struct_of_lists(
        bins=[bins.ravel() for bins in sampled_bins],
        growth=[_cumulative_growth(bins).ravel() for bins in sampled_bins],
    )


def average_paths(
    distributions: pa.Array, seeds: pa.Array, paths: pa.Array, steps: pa.Array
) -> pa.Array:
    """Return the per-step `mean`, `least` and `greatest` growth across each row's paths."""
    stats = {"mean": [], "least": [], "greatest": []}
    for num_paths, batches in zip(
        paths.to_pylist(), _sample_bins(distributions, seeds, paths, steps)
    ):
        mean_growth = 0.0
        min_growth = np.inf
        max_growth = 0.0
        for growth in map(_cumulative_growth, batches):
            mean_growth = mean_growth + (growth / num_paths).sum(axis=0)
            min_growth = np.minimum(min_growth, growth.min(axis=0))
            max_growth = np.maximum(max_growth, growth.max(axis=0))
        stats["mean"].append(mean_growth.clip(min_growth, max_growth))
        stats["least"].append(min_growth)
        stats["greatest"].append(max_growth)
    return _to_struct_of_lists(**stats)


def draw_token_paths(
    coarse_cdfs: np.ndarray,
    fine_cdfs: np.ndarray,
    start_tokens: pa.Array,
    seeds: pa.Array,
    steps: pa.Array,
) -> pa.Array:
    """Sample one path per row, returning its `cells` and cumulative displacement in cells (`moved`).

    Each step samples a coarse token conditioned on the previous one, then a fine token conditioned on the coarse
    token. The CDF matrices have one row per conditioning token. Sampling is vectorized across rows.
    """
    lengths = steps.to_numpy()
    coarse_tokens = start_tokens.to_numpy()
    uniform_samples = np.array(
        [_make_rng(seed).random((lengths.max(), 2)) for seed in seeds.to_pylist()]
    )
    cells = np.empty(uniform_samples.shape[:2], np.int32)
    for step in range(cells.shape[1]):
        coarse_tokens = draw_tokens(
            coarse_cdfs[coarse_tokens], uniform_samples[:, step, 0]
        )
        cells[:, step] = coarse_tokens * TOKENS_PER_LEVEL + draw_tokens(
            fine_cdfs[coarse_tokens], uniform_samples[:, step, 1]
        )
    paths = [path[:length] for path, length in zip(cells, lengths)]
    return _to_struct_of_lists(
        cells=paths,
        moved=[np.cumsum(path - CENTRE_CELL, dtype=np.int32) for path in paths],
    )


def draw_tokens(cdfs: np.ndarray, uniform_samples: np.ndarray) -> np.ndarray:
    """Draw one token per CDF row by inverse transform sampling."""
    return (cdfs > uniform_samples[:, None] * cdfs[:, -1:]).argmax(axis=1)


def _sample_bins(
    distributions: pa.Array, *settings: pa.Array
) -> Iterator[Iterator[np.ndarray]]:
    """Sample batches of bins, shaped (path, step), from each list of (bin, cumulative). Empty lists yield bin 0."""

    def sample_batches(
        start: int, end: int, seed: int, paths: int, steps: int
    ) -> Iterator[np.ndarray]:
        rng = _make_rng(seed)
        choices = bins[start:end] if start < end else np.zeros(1, bins.dtype)
        for batch_start in range(0, paths, _PATHS_PER_BATCH):
            uniform_samples = rng.random(
                (min(_PATHS_PER_BATCH, paths - batch_start), steps)
            )
            yield choices[
                np.searchsorted(cdfs[start:end], uniform_samples, side="right")
            ]

    entries = distributions.flatten()
    bins = entries.field("bin").to_numpy()
    cdfs = entries.field("cumulative").to_numpy()
    end_offsets = distributions.value_lengths().to_numpy().cumsum()
    return map(
        sample_batches,
        [0, *end_offsets],
        end_offsets,
        *(values.to_pylist() for values in settings),
    )


def _make_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed % 2**64)


def _cumulative_growth(bins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.exp(bins.cumsum(axis=1) / BINS_PER_UNIT)


def _to_struct_of_lists(**columns: list[np.ndarray]) -> pa.StructArray:
    offsets = np.cumsum([0, *map(len, next(iter(columns.values())))], dtype=np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, np.concatenate(rows))
        for rows in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))
