"""Approximate matching of test items in texts, using word-level edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wickwatch.llm.kernels.arrays import merge_spans, lengths_to_offsets, ranges
from wickwatch.llm.kernels.batches import text_chunks
from wickwatch.llm.kernels.words import ngram_hashes, plain, word_hashes

# Longer pieces are looked up by prefix, which may add candidates but never misses a match.
_MAX_PROBE_LENGTH = 8
_FILTER_BITS = 22
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)


def index_items(items: pa.Table, error_rate: Fraction) -> dict[str, np.ndarray]:
    """Build a pigeonhole index: split an item allowed k edits into k + 1 pieces, so any match leaves one intact."""
    row_ids, words = word_hashes(plain(items["text"].combine_chunks()))
    lengths = np.bincount(row_ids, minlength=len(items))
    max_edits = lengths * error_rate.numerator // error_rate.denominator
    piece_counts = np.minimum(max_edits + 1, lengths)
    item_idx = np.repeat(np.arange(len(items)), piece_counts)
    piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_idx * lengths[item_idx] // piece_counts[item_idx]
    sizes = np.minimum(
        (piece_idx + 1) * lengths[item_idx] // piece_counts[item_idx] - starts,
        _MAX_PROBE_LENGTH,
    )

    offsets = lengths_to_offsets(lengths)
    hashes = np.zeros(len(item_idx), np.uint64)
    for size, ngrams in enumerate(ngram_hashes(words, _MAX_PROBE_LENGTH), 1):
        hashes[sizes == size] = ngrams[(offsets[item_idx] + starts)[sizes == size]]
    order = np.argsort(hashes)
    return {
        "item_ids": items["item_id"].to_pylist(),
        "words": words,
        "offsets": offsets,
        "budgets": max_edits,
        "piece_hashes": hashes[order],
        "piece_items": item_idx[order],
        "piece_starts": starts[order],
        "piece_sizes": np.unique(sizes),
    }


def find_matching_items(texts: pa.Array, index: dict[str, np.ndarray]) -> pa.Array:
    """Return, for each text, the items (item_id, edits) it contains within their maximum edit distance."""
    hash_filter = np.zeros(1 << _FILTER_BITS, bool)
    hash_filter[index["piece_hashes"] >> _FILTER_SHIFT] = True
    edits_by_text = [{} for _ in range(len(texts))]
    for chunk in text_chunks(texts):
        row_ids, words = word_hashes(plain(texts[chunk]))
        for pair_key, start, end in zip(
            *_candidate_windows(row_ids, words, index, hash_filter)
        ):
            text_idx, item_idx = divmod(int(pair_key), len(index["budgets"]))
            pattern = index["words"][
                index["offsets"][item_idx] : index["offsets"][item_idx + 1]
            ]
            edits = substring_distance(pattern.tolist(), words[start:end].tolist())
            min_edits = edits_by_text[chunk.start + text_idx]
            if edits <= min_edits.get(item_idx, index["budgets"][item_idx]):
                min_edits[item_idx] = edits
    matches = [
        [(index["item_ids"][item_idx], edits) for item_idx, edits in min_edits.items()]
        for min_edits in edits_by_text
    ]
    return pa.array(
        matches, pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
    )


def substring_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text` (Myers' bit-parallel algorithm).

    Bit i of `vert_pos` or `vert_neg` is set if a distance matrix column increases or decreases from row i to row i + 1.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


def _candidate_windows(
    row_ids: np.ndarray,
    words: np.ndarray,
    index: dict[str, np.ndarray],
    hash_filter: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per (text, item) pair, the word spans around exact piece hits that could contain a match."""
    hits = [np.zeros((2, 0), np.int64)]
    for size, ngrams in enumerate(
        ngram_hashes(words, index["piece_sizes"].max(initial=0)), 1
    ):
        if size in index["piece_sizes"]:
            positions = np.flatnonzero(
                hash_filter.take((ngrams >> _FILTER_SHIFT).view(np.int64))
            )
            first_match = np.searchsorted(index["piece_hashes"], ngrams[positions])
            counts = (
                np.searchsorted(index["piece_hashes"], ngrams[positions], "right")
                - first_match
            )
            hits.append(
                np.stack([np.repeat(positions, counts), ranges(first_match, counts)])
            )
    positions, piece_idx = np.hstack(hits)
    text_idx = row_ids[positions]
    item_idx = index["piece_items"][piece_idx]
    item_starts = positions - index["piece_starts"][piece_idx]
    max_edits = index["budgets"][item_idx]
    starts = np.maximum(item_starts - max_edits, np.searchsorted(row_ids, text_idx))
    ends = np.minimum(
        item_starts + np.diff(index["offsets"])[item_idx] + max_edits,
        np.searchsorted(row_ids, text_idx, "right"),
    )
    return merge_spans(text_idx * len(index["budgets"]) + item_idx, starts, ends)
