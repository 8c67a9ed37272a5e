"""Exponential smoothing, vectorized across series and smoothing weights."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SMOOTHING_WEIGHT_GRID = np.arange(1, 101) / 100


def best_smoothing(series: pa.Array) -> pa.Array:
    """Grid search for the smoothing weight that minimizes each series' sum of squared one-step errors.

    Returns (alpha, sse, level) per series. Series are sorted longest first and updated together for all
    weights, so the Python loop runs once per time step.
    """
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    order = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[order]
    levels = np.repeat(values[offsets, None], len(SMOOTHING_WEIGHT_GRID), axis=1)
    sse = np.zeros_like(levels)
    for step in range(1, lengths.max(initial=0)):
        num_active = np.count_nonzero(lengths > step)
        errors = values[offsets[:num_active] + step, None] - levels[:num_active]
        sse[:num_active] += errors * errors
        levels[:num_active] += SMOOTHING_WEIGHT_GRID * errors
    inverse_order = np.argsort(order)
    best = sse.argmin(axis=1)[inverse_order]
    return pa.StructArray.from_arrays(
        [
            SMOOTHING_WEIGHT_GRID[best],
            sse[inverse_order, best],
            levels[inverse_order, best],
        ],
        ["alpha", "sse", "level"],
    )
