"""Column-wise suffix array construction for collections of short texts, and repeated substring detection.

Uses the Burrows-Wheeler transform (BWT) construction of Bauer, Cox and Rosone. The longest common prefix (LCP) array
is maintained as in Cox, Garofalo, Rosone and Sciortino ("Lightweight LCP construction for very large collections of
strings", 2016).
"""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem

from wickwatch.llm.kernels.arrays import (
    lengths_to_offsets,
    ranges,
    factorize_rows,
    runs,
)
from wickwatch.llm.kernels.batches import text_bytes

# A symbol is a block of bytes aligned to the anchor. This divides both the pass count and the row count by its width.
_SYMBOL_BYTES = 16

# BWT entry for a suffix that starts a text and so has no preceding symbol.
_SENTINEL = -1

BwtColumns = tuple[np.ndarray, np.ndarray, np.ndarray]


class SpillFile:
    """Stores the BWT, LCP and suffix arrays between passes, using sequential writes and reads.

    Each instance creates its own file in `spill_dir`, so a retried task starts from scratch. Falls back to an in-memory
    buffer if no directory is given or Arrow has no client for its file system on this machine.
    """

    def __init__(self, spill_dir: str | None) -> None:
        self.files = self.path = self.buffer = None
        if spill_dir:
            try:
                self.files, self.path = FileSystem.from_uri(
                    f"{spill_dir}/{uuid.uuid4().hex}"
                )
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError) as error:
                scheme = spill_dir.partition(":")[0]
                warnings.warn(
                    f"passes stay in memory: Arrow cannot open {scheme} folders ({type(error).__name__})"
                )

    def write(self, columns: BwtColumns) -> None:
        batch = pa.record_batch(list(columns), ["transform", "common", "suffix"])
        with (
            self.files.open_output_stream(self.path)
            if self.files
            else pa.BufferOutputStream()
        ) as sink:
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write(batch)
            self.buffer = None if self.files else sink.getvalue()

    def read(self) -> BwtColumns:
        with (
            self.files.open_input_stream(self.path)
            if self.files
            else pa.BufferReader(self.buffer)
        ) as source:
            return tuple(
                column.to_numpy()
                for column in pa.ipc.open_stream(source).read_next_batch().columns
            )

    def close(self) -> None:
        if self.files:
            self.files.delete_file(self.path)


def build_suffix_array(
    symbols: np.ndarray, offsets: np.ndarray, spill_dir: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array (in symbols) of the texts delimited by `offsets`.

    Pass 0 holds the empty suffixes. Pass j inserts the length-j suffix of every text that is long enough.
    """
    num_texts = len(offsets) - 1
    starts = offsets[:-1]
    suffixes = offsets[1:]
    rows = np.arange(num_texts)
    symbol_counts = np.zeros(symbols.max() + 1, np.int32)
    with closing(SpillFile(spill_dir)) as spill:
        lcp = np.zeros(num_texts, np.min_scalar_type(np.diff(offsets).max()))
        spill.write((symbols[suffixes - 1], lcp, suffixes.astype(np.int32)))
        while len(rows):
            suffixes = suffixes - 1
            has_prev = suffixes > starts
            np.add.at(symbol_counts, symbols[suffixes], np.int32(1))
            prev_symbols = np.where(has_prev, symbols[suffixes - 1], _SENTINEL)
            columns, rows = _insert_column(
                spill.read(),
                rows,
                prev_symbols,
                suffixes,
                num_texts + lengths_to_offsets(symbol_counts),
            )
            spill.write(columns)
            starts, suffixes, rows = (
                starts[has_prev],
                suffixes[has_prev],
                rows[has_prev],
            )
        _, lcp, suffixes = spill.read()
    return suffixes[num_texts:], lcp[num_texts:]


def find_repeated_spans(
    batches: Iterable[pa.RecordBatch],
    length: int,
    collection_bytes: int,
    spill_dir: str | None,
) -> Iterator[pa.RecordBatch]:
    """Yield spans (key, start, end) of substrings repeated within an anchor group. Input must be sorted by anchor."""
    width = min(_SYMBOL_BYTES, (length + 1) // 2)
    for pieces in _batch_by_anchor(batches, collection_bytes):
        data, offsets = text_bytes(pieces["text"])
        sizes = np.diff(offsets)
        padding = -pieces["anchor_at"].to_numpy() % width
        symbol_counts = -(-(padding + sizes) // width)
        symbol_offsets = lengths_to_offsets(symbol_counts)
        piece_starts = symbol_offsets[:-1] * width + padding
        aligned = np.zeros(symbol_offsets[-1] * width, np.uint8)
        aligned[ranges(piece_starts, sizes)] = data

        symbols = factorize_rows(
            np.repeat(pieces["anchor"].to_numpy(), symbol_counts),
            aligned.reshape(-1, width),
        )
        bounds = np.repeat(piece_starts, symbol_counts), np.repeat(
            piece_starts + sizes, symbol_counts
        )
        positions = _find_repeat_offsets(
            aligned,
            *build_suffix_array(symbols, symbol_offsets, spill_dir),
            bounds,
            length,
            width,
        )

        run_starts, run_lengths = runs(positions - np.arange(len(positions)))
        piece_ids = np.searchsorted(piece_starts, positions[run_starts], "right") - 1
        starts = (
            positions[run_starts]
            - piece_starts[piece_ids]
            + pieces["start"].to_numpy()[piece_ids]
        )
        ends = starts + run_lengths + length - 1
        yield pa.record_batch(
            {"key": pieces["key"].take(piece_ids), "start": starts, "end": ends}
        )


def _insert_column(
    columns: BwtColumns,
    rows: np.ndarray,
    prev_symbols: np.ndarray,
    suffixes: np.ndarray,
    bucket_starts: np.ndarray,
) -> tuple[BwtColumns, np.ndarray]:
    """Extend the suffixes in `rows` by one symbol to the left. Return the merged columns and the new suffixes' rows.

    Uses LF mapping: the n-th occurrence of a symbol in the BWT maps to the n-th suffix that starts with it. The LCP of
    two such adjacent suffixes is one plus the minimum LCP between the two occurrences.
    """
    bwt, lcp, _ = columns
    # The last entry is not a symbol; it is the slot that `_SENTINEL` (-1) indexes.
    is_active_symbol = np.zeros(len(bucket_starts), bool)
    is_active_symbol[bwt[rows]] = True
    occurrences = np.flatnonzero(is_active_symbol.take(bwt))
    sorted_keys = np.sort(bwt[occurrences].astype(np.int64) << 32 | occurrences)
    symbols = sorted_keys >> 32
    occurrences = sorted_keys & 0xFFFFFFFF
    ranks = np.arange(len(sorted_keys)) - np.repeat(*runs(symbols))
    target_rows = bucket_starts[symbols] + ranks
    new_indices = np.searchsorted(sorted_keys, bwt[rows].astype(np.int64) << 32 | rows)

    is_old_row = np.ones(len(bwt) + len(rows), bool)
    is_old_row[target_rows[new_indices]] = False
    merged = tuple(np.empty(len(is_old_row), column.dtype) for column in columns)
    for result, old_values, new_values in zip(
        merged, columns, (prev_symbols, 0, suffixes)
    ):
        result[is_old_row], result[target_rows[new_indices]] = old_values, new_values

    is_new = ~is_old_row[target_rows]
    changed = np.flatnonzero((ranks > 0) & (is_new | np.roll(is_new, 1)))
    # Sort in descending order so `reduceat` does not scan the gaps between the query ranges.
    changed = changed[np.argsort(-occurrences[changed])]
    range_bounds = np.stack(
        [occurrences[changed - 1], occurrences[changed]], axis=1
    ).ravel()
    merged[1][target_rows[changed]] = (
        1 + np.minimum.reduceat(np.roll(lcp, -1), range_bounds)[::2]
    )
    return merged, target_rows[new_indices]


def _find_repeat_offsets(
    data: np.ndarray,
    suffixes: np.ndarray,
    lcp: np.ndarray,
    bounds: tuple,
    length: int,
    width: int,
) -> np.ndarray:
    """Return the start offsets of repeated `length`-byte substrings. `bounds` gives each symbol's piece boundaries.

    Every such substring contains `core_symbols` whole symbols. Suffixes that share that many are adjacent in the suffix
    array, so only the few bytes flanking the core still need to be compared.
    """
    core_symbols = (length - width + 1) // width
    flank_bytes = length - core_symbols * width
    group_ids = np.cumsum(lcp < core_symbols, dtype=np.int32)
    is_shared = np.bincount(group_ids)[group_ids] > 1
    group_ids = group_ids[is_shared]
    suffixes = suffixes[is_shared]
    positions = suffixes.astype(np.int64) * width
    starts = bounds[0][suffixes]
    ends = bounds[1][suffixes]

    windows = sliding_window_view(np.pad(data, flank_bytes), flank_bytes)
    flanks = np.hstack([windows[positions], windows[positions + length]])
    is_repeated = np.zeros(len(data), bool)
    for shift in range(width):
        in_bounds = np.flatnonzero(
            (positions - shift >= starts) & (positions - shift + length <= ends)
        )
        codes = factorize_rows(
            group_ids[in_bounds],
            flanks[in_bounds, flank_bytes - shift : 2 * flank_bytes - shift],
        )
        is_repeated[positions[in_bounds[np.bincount(codes)[codes] > 1]] - shift] = True
    return np.flatnonzero(is_repeated)


def _batch_by_anchor(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk pieces into batches of about `target_bytes` without splitting an anchor group."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        group_starts, _ = runs(pieces["anchor"].to_numpy())
        split_points = group_starts[
            runs(text_bytes(pieces["text"])[1][group_starts] // target_bytes)[0]
        ]
        yield from (
            pieces[start:end] for start, end in zip(split_points, split_points[1:])
        )
        pending = [pieces[start:] for start in split_points[-1:]]
    yield from pending
