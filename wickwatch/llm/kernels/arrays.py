"""Array utilities shared by the kernels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio (Fibonacci hashing): an odd multiplier that mixes every bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixing function."""
    mixed = values.view(np.uint64) * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of the given vectors or matrices as 0-based codes, in order of first appearance."""
    num_rows = len(columns[0])
    if not num_rows:
        return np.zeros(0, np.int32)
    rows = np.hstack(
        [
            np.ascontiguousarray(column).view(np.uint8).reshape(num_rows, -1)
            for column in columns
        ]
    )
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), num_rows, [None, pa.py_buffer(rows)]
    )
    return values.dictionary_encode().indices.to_numpy()


def merge_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans that have the same key."""
    endpoints = np.concatenate([starts, ends])
    deltas = np.repeat([1, -1], len(starts))
    keys = np.tile(keys, 2)
    order = np.lexsort((endpoints, keys))
    is_span_end = np.cumsum(deltas[order]) == 0
    return (
        keys[order[is_span_end]],
        endpoints[order[np.roll(is_span_end, 1)]],
        endpoints[order[is_span_end]],
    )
