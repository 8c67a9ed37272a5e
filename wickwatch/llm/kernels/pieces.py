"""Split texts into short pieces so that identical byte windows always fall in pieces with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. A piece is a span of
consecutive windows that share the same anchor at the same position, so each window belongs to exactly one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from wickwatch.llm.kernels.arrays import (
    HASH_MULTIPLIER,
    merge_spans,
    factorize_rows,
    mix64,
)
from wickwatch.llm.kernels.batches import rechunk_batches, text_bytes

# Number of windows hashed at a time, small enough to keep the arrays in the CPU cache.
_STRIDE = 1 << 15
_STRIDES_PER_BATCH = 32
_PIECES_PER_BATCH = 4096


def split_by_anchor(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split rows (key, start, text) into pieces (key, start, end, anchor, anchor_at, digest) of `length`-byte windows.

    Pieces are deduplicated within each output batch, keeping the first. The spans covered by all copies of a duplicated
    piece follow with a null anchor.
    """
    for batch in rechunk_batches(batches):
        data, offsets = text_bytes(batch["text"])
        keys, shifts, view = (
            batch["key"].to_numpy(),
            batch["start"].to_numpy() - offsets[:-1],
            memoryview(data),
        )
        boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
        strides = range(0, len(data) - length + 1, _STRIDE)
        for i in range(0, len(strides), _STRIDES_PER_BATCH):
            anchor_runs = [
                _find_anchor_runs(data, offset, boundaries, length, anchor_length)
                for offset in strides[i : i + _STRIDES_PER_BATCH]
            ]
            anchor_runs = np.hstack(anchor_runs)
            row_ids = np.searchsorted(offsets, anchor_runs[0], "right") - 1
            in_bounds = anchor_runs[1] <= offsets[row_ids + 1]
            row_ids, (starts, ends, anchors, positions) = (
                row_ids[in_bounds],
                anchor_runs[:, in_bounds],
            )

            digests = [
                xxhash.xxh3_128_digest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            codes = factorize_rows(
                np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 16)
            )
            _, first_indices, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            spans = keys[row_ids], starts + shifts[row_ids], ends + shifts[row_ids]
            metadata = (
                anchors,
                (positions - starts).astype(np.int32),
                pa.array(digests, pa.binary()),
            )
            pieces = pa.record_batch(
                [*spans, *metadata],
                ["key", "start", "end", "anchor", "anchor_at", "digest"],
            )
            yield pieces.take(first_indices)

            duplicate_spans = merge_spans(
                *(column[counts[codes] > 1] for column in spans)
            )
            null_columns = [
                pa.nulls(len(duplicate_spans[0]), dtype)
                for dtype in pieces.schema.types[3:]
            ]
            yield pa.record_batch(
                [*duplicate_spans, *null_columns], schema=pieces.schema
            )


def piece_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode rows (start, text, pieces) into the pieces fully inside each row's text, each with its own `text`."""
    for batch in rechunk_batches(batches):
        data, offsets = text_bytes(batch["text"])
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        row_ids = batch["pieces"].value_parent_indices().to_numpy()
        shifts = (offsets[:-1] - batch["start"].to_numpy())[row_ids]
        starts, ends = (
            pieces["start"].to_numpy() + shifts,
            pieces["end"].to_numpy() + shifts,
        )
        in_bounds = np.flatnonzero(
            (starts >= offsets[row_ids]) & (ends <= offsets[row_ids + 1])
        )
        for indices in np.split(
            in_bounds, range(_PIECES_PER_BATCH, len(in_bounds), _PIECES_PER_BATCH)
        ):
            texts = [
                data[start:end].tobytes()
                for start, end in zip(starts[indices].tolist(), ends[indices].tolist())
            ]
            yield pieces.take(indices).append_column(
                "text", pa.array(texts, pa.binary())
            )


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the sorted byte spans (start, end) from each text. Nulls are preserved."""

    def remove_spans(text: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        [
            text and remove_spans(text, row_spans)
            for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
        pa.binary(),
    )


def _find_anchor_runs(
    data: np.ndarray,
    offset: int,
    boundaries: np.ndarray,
    length: int,
    anchor_length: int,
) -> np.ndarray:
    """Return (start, end, anchor hash, anchor position) for the runs in one stride. Runs also break at `boundaries`."""
    chunk = data[offset : offset + _STRIDE + length - 1]
    width = 8 if anchor_length >= 8 else 1
    words = np.ndarray(
        len(chunk) - width + 1, f"<u{width}", chunk, strides=(1,)
    ).astype(np.uint64)
    hashes = (
        _expand_window(
            words, width, anchor_length, lambda left, right: mix64(left) + right
        )
        * HASH_MULTIPLIER
    )

    # Pack the position into the low bits so the minimum identifies the leftmost of the smallest hashes.
    position_mask = np.uint64((1 << (_STRIDE + length).bit_length()) - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _expand_window(packed, 1, length - anchor_length + 1, np.minimum)
    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_run_start[
        boundaries[
            slice(*np.searchsorted(boundaries, [offset, offset + len(minimizers)]))
        ]
        - offset
    ] = True
    starts = np.flatnonzero(is_run_start)
    ends = np.append(starts[1:], len(minimizers)) + length - 1
    positions = (minimizers[starts] & position_mask).view(np.int64)
    return np.stack(
        [
            offset + starts,
            offset + ends,
            hashes[positions].view(np.int64),
            offset + positions,
        ]
    )


def _expand_window(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Expand sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
