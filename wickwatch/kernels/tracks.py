"""Kernels for tracks: arrays with one entry per tick in a block, using null for missing values."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from wickwatch.functions.clock import TICK

MEASURES = ("increase", "resets", "points", "max_value", "avg_value", "latest", "age")

# These kernels allocate about a dozen temporary arrays as long as their input, so batch it to bound memory.
ENTRIES_PER_BATCH = 1 << 16


def row_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Split rows into consecutive batches by entry count. Only a batch's last row can take it past `ENTRIES_PER_BATCH`."""
    offsets = row_sizes.cumsum(dtype=np.int64) - row_sizes
    starts = np.flatnonzero(np.diff(offsets // ENTRIES_PER_BATCH, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(row_sizes)])


def window_tracks(
    points: pa.ListArray,
    start_times: pa.Array,
    num_ticks: int,
    track_specs: Mapping[str, tuple[str, int]],
) -> pa.StructArray:
    """Compute sliding window aggregates at `num_ticks` ticks from each row's start time.

    Each row of `points` is a list of (ts, value), sorted by both fields. `track_specs` maps each track name
    to one of the `MEASURES` and a window length in ticks.
    """
    row_indices = _parent_row_indices(points)
    timestamps, values = (field.to_numpy() for field in points.flatten().flatten())
    dedup_mask = np.append(
        (row_indices[1:] != row_indices[:-1]) | (timestamps[1:] != timestamps[:-1]),
        True,
    )
    row_indices, timestamps, values = (
        row_indices[dedup_mask],
        timestamps[dedup_mask],
        values[dedup_mask],
    )
    offset_seconds = (
        timestamps - start_times.to_numpy()[row_indices]
    ) / np.timedelta64(1, "s")
    previous = np.roll(values, 1)
    is_reset = values < previous

    # Give each row one slot per tick, padded on both sides, and count the points cumulatively across slots.
    max_window_ticks = max(window_ticks for _, window_ticks in track_specs.values())
    slots_per_row = max_window_ticks + num_ticks + 1
    slots = (
        row_indices * slots_per_row
        + max_window_ticks
        + np.ceil(offset_seconds / TICK).astype(np.int64)
    )
    cumulative_counts = (
        np.bincount(slots, minlength=len(points) * slots_per_row)
        .cumsum()
        .reshape(-1, slots_per_row)
    )

    def compute_track(measure: str, window_ticks: int) -> pa.ListArray:
        first, end = (
            cumulative_counts[:, max_window_ticks - window_ticks : -1 - window_ticks],
            cumulative_counts[:, max_window_ticks:-1],
        )
        has_enough_points = end - first >= (
            2 if measure in ("increase", "resets") else 1
        )
        first, end = first[has_enough_points], end[has_enough_points]
        result = np.full(has_enough_points.shape, np.nan)
        result[has_enough_points] = {
            "increase": lambda: _reduce_ranges(
                np.add, np.where(is_reset, values, values - previous), first + 1, end
            ),
            "resets": lambda: _reduce_ranges(np.add, is_reset, first + 1, end),
            "points": lambda: end - first,
            "max_value": lambda: _reduce_ranges(np.maximum, values, first, end),
            "avg_value": lambda: _reduce_ranges(np.add, values, first, end)
            / (end - first),
            "latest": lambda: values[end - 1],
            "age": lambda: has_enough_points.nonzero()[1] * TICK
            - offset_seconds[end - 1],
        }[measure]()
        return _to_list_array(result)

    return pa.StructArray.from_arrays(
        [compute_track(*spec) for spec in track_specs.values()], list(track_specs)
    )


def quantile_tracks(
    histograms: pa.ListArray, num_ticks: int, quantiles: Mapping[str, float]
) -> pa.StructArray:
    """Compute a `total` track and one track per quantile from lists of (le, count track) in ascending `le` order.

    A tick is null unless it has both a finite bucket and a +Inf bucket with a positive count.
    """
    bounds, counts = histograms.flatten().flatten()
    bounds = bounds.to_numpy()
    counts = counts.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_ticks)
    sizes = histograms.value_lengths().to_numpy()
    results = {
        name: np.full((len(sizes), num_ticks), np.nan) for name in ("total", *quantiles)
    }
    for size in np.unique(sizes[sizes > 0]):
        bucket_mask = np.repeat(sizes == size, sizes)
        estimates = _histogram_quantiles(
            bounds[bucket_mask].reshape(-1, size, 1),
            counts[bucket_mask].reshape(-1, size, num_ticks),
            quantiles,
        )
        for name, values in estimates.items():
            results[name][sizes == size] = values
    return pa.StructArray.from_arrays(
        [_to_list_array(values) for values in results.values()], list(results)
    )


def _histogram_quantiles(
    bounds: np.ndarray, counts: np.ndarray, quantiles: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Interpolate quantiles from arrays shaped (histogram, bucket, tick).

    Missing buckets are forward-filled from the previous bucket, so they are never selected.
    """
    is_present = ~np.isnan(counts)
    counts = np.fmax.accumulate(counts, axis=1)
    bounds = np.fmax.accumulate(np.where(is_present, bounds, np.nan), axis=1)
    is_valid = (
        np.isfinite(bounds).any(axis=1)
        & (bounds[:, -1] == np.inf)
        & (counts[:, -1] > 0)
    )
    results = {"total": counts[:, -1]}

    def get_bucket_edges(
        values: np.ndarray, bucket_index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lower, upper = (
            np.take_along_axis(values, index[:, None], axis=1)[:, 0]
            for index in (bucket_index - 1, bucket_index)
        )
        return np.where((bucket_index == 0) | np.isnan(lower), 0.0, lower), upper

    for name, quantile in quantiles.items():
        rank = results["total"] * quantile
        bucket_index = (counts >= rank[:, None]).argmax(axis=1)
        (lower_bound, upper_bound), (lower_count, upper_count) = get_bucket_edges(
            bounds, bucket_index
        ), get_bucket_edges(counts, bucket_index)
        with np.errstate(invalid="ignore", divide="ignore"):
            interpolated = lower_bound + (upper_bound - lower_bound) * (
                (rank - lower_count) / (upper_count - lower_count)
            )
        results[name] = np.where(upper_bound == np.inf, lower_bound, interpolated)
    return {
        name: np.where(is_valid, values, np.nan) for name, values in results.items()
    }


def _parent_row_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())


def _reduce_ranges(
    ufunc: np.ufunc, values: np.ndarray, first: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Reduce each range `values[first:end]` with `ufunc`. Ranges may overlap but must not be empty."""
    return ufunc.reduceat(
        np.append(values, 0.0), np.column_stack([first, end]).ravel()
    )[::2]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. NaN becomes null, and an all-NaN row becomes a null list."""
    is_missing = np.isnan(matrix)
    has_values = ~is_missing.all(axis=1)
    offsets = np.append(0, has_values.cumsum() * matrix.shape[1]).astype(np.int32)
    entries = pa.array(matrix[has_values].ravel(), mask=is_missing[has_values].ravel())
    return pa.ListArray.from_arrays(offsets, entries, mask=pa.array(~has_values))
