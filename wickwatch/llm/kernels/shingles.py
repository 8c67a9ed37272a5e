"""Executor-side steps of the Jaccard similarity join. A token is the 64-bit hash of a shingle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

from wickwatch.llm.kernels.arrays import lengths_to_offsets, ranges, runs, mix64
from wickwatch.llm.kernels.batches import (
    rechunk_batches,
    gather,
    pack_by_shard,
    iter_sorted_groups,
)
from wickwatch.llm.kernels.words import ngram_hashes, word_hashes

_POSTING_DTYPE = np.dtype([("token", "u8"), ("node", "i8")])
_SHARED_POSTING_DTYPE = np.dtype(
    [("token", "u8"), ("node", "i8"), ("leader", "i8"), ("frequency", "u1")]
)

_CHUNK_BYTES = 4 << 20
_FREQUENT_TOKEN_THRESHOLD = 4


class ShuffleStage(NamedTuple):
    """One stage of a shuffle into `shards` shards. Routes a record to the block of `span` shards containing its target."""

    shards: int
    span: int

    def by_token(self, postings: np.ndarray, frequent: pd.DataFrame) -> pa.RecordBatch:
        """Partition postings by token. Frequent tokens are already counted, so they are salted across all shards."""
        tokens = postings["token"].astype(np.int64)
        return self._send(
            postings,
            tokens
            ^ np.where(frequent.index.get_indexer(tokens) >= 0, postings["node"], 0),
        )

    def by_node(self, postings: np.ndarray) -> pa.RecordBatch:
        return self._send(postings, postings["node"])

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            (mix64(keys) >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).astype(np.int32)

    def _send(self, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        offset_in_block = TaskContext.get().partitionId() % self.span
        return pack_by_shard(
            records, self.shard_of(keys) // self.span * self.span + offset_in_block
        )


def compute_shingle_stats(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per text with its shingle set's size and digest, and a row per frequent token in each chunk."""
    for batch in rechunk_batches(batches, _CHUNK_BYTES):
        tokens, sizes = _shingle_sets(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(tokens[start:end])
            for start, end in pairwise(lengths_to_offsets(sizes).tolist())
        ]
        yield _make_stats_batch(
            batch["doc_id"],
            batch["key"],
            sizes,
            pa.array(digests),
            pa.nulls(len(batch), pa.int64()),
        )

        sorted_tokens = np.sort(tokens)
        starts, counts = runs(sorted_tokens)
        is_frequent = counts >= _FREQUENT_TOKEN_THRESHOLD
        frequent = sorted_tokens[starts[is_frequent]]
        positions = pd.Index(frequent).get_indexer(tokens)
        leaders = np.full(len(frequent), np.iinfo(np.int64).max)
        np.minimum.at(
            leaders,
            positions[positions >= 0],
            np.repeat(batch["key"].to_numpy(), sizes)[positions >= 0],
        )
        null_ids = pa.nulls(len(frequent), pa.int64())
        null_digests = pa.nulls(len(frequent), pa.binary())
        yield _make_stats_batch(
            null_ids,
            leaders,
            counts[is_frequent],
            null_digests,
            frequent.view(np.int64),
        )


def emit_postings(
    batches: Iterable[pa.RecordBatch],
    width: int,
    frequent: pd.DataFrame,
    hop: ShuffleStage,
) -> Iterator[pa.RecordBatch]:
    """Emit a (token, node) posting for each token of each text, partitioned by token."""
    for batch in rechunk_batches(batches, _CHUNK_BYTES):
        tokens, sizes = _shingle_sets(batch["text"], width)
        yield hop.by_token(
            np.rec.fromarrays(
                [tokens, np.repeat(batch["key"].to_numpy(), sizes)], _POSTING_DTYPE
            ),
            frequent,
        )


def relay_postings(
    packs: pa.Table, frequent: pd.DataFrame, hop: ShuffleStage
) -> pa.Table:
    """Forward the output of `emit_postings` through the next shuffle stage."""
    return pa.table(hop.by_token(gather(packs["payload"], _POSTING_DTYPE), frequent))


def relay_counts(packs: pa.Table, _: pd.DataFrame, hop: ShuffleStage) -> pa.Table:
    """Forward the output of `count_tokens` through the next shuffle stage."""
    return pa.table(hop.by_node(gather(packs["payload"], _SHARED_POSTING_DTYPE)))


def count_tokens(
    packs: pa.Table, frequent: pd.DataFrame, hop: ShuffleStage
) -> pa.Table:
    """Return postings of shared tokens with log document frequency and leader (smallest node), partitioned by node."""
    postings = gather(packs["payload"], _POSTING_DTYPE)
    postings = postings.take(np.argsort(postings["token"]))
    starts, counts = runs(postings["token"])
    doc_freqs = counts.copy()
    leaders = np.minimum.reduceat(postings["node"], starts)
    positions = frequent.index.get_indexer(postings["token"][starts].view(np.int64))
    is_frequent = positions >= 0
    doc_freqs[is_frequent], leaders[is_frequent] = (
        frequent[["count", "leader"]].to_numpy()[positions[is_frequent]].T
    )

    is_shared = doc_freqs > 1
    postings = postings.take(ranges(starts[is_shared], counts[is_shared]))
    counts = counts[is_shared]
    token_stats = [
        np.repeat(leaders[is_shared], counts),
        np.repeat(4 * np.log2(doc_freqs[is_shared]), counts),
    ]
    return pa.table(
        hop.by_node(
            np.rec.fromarrays(
                [postings["token"], postings["node"], *token_stats],
                _SHARED_POSTING_DTYPE,
            )
        )
    )


def build_shared_token_sets(
    packs: pa.Table, sets: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the shared tokens and prefix leaders of the `sets` (node, size) that share enough to reach `threshold`."""
    postings = gather(packs["payload"], _SHARED_POSTING_DTYPE)
    postings = postings.take(np.argsort(postings["node"]))
    sizes = dict(zip(sets["node"].to_pylist(), sets["size"].to_pylist()))
    starts, counts = runs(postings["node"])
    rows = []
    for node, start, count in zip(
        postings["node"][starts].tolist(), starts.tolist(), counts.tolist()
    ):
        if node in sizes and count >= _min_overlap(sizes[node], threshold):
            group = postings[start : start + count]
            leaders = group["leader"][
                _select_prefix(
                    group["token"], group["frequency"], sizes[node], threshold, order=0
                )
            ]
            rows.append(
                (
                    node,
                    sizes[node],
                    group["token"].tobytes(),
                    group["frequency"].tobytes(),
                    set(leaders.tolist()),
                )
            )
    fields = {
        "node": pa.int64(),
        "size": pa.int64(),
        "tokens": pa.binary(),
        "frequencies": pa.binary(),
    }
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct({**fields, "leaders": pa.list_(pa.int64())}))
    )


def find_group_edges(
    batches: Iterable[pa.RecordBatch], threshold: Fraction, num_orders: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the similarity graph within each `group` of sets."""
    edges = []
    for _, group_batches in iter_sorted_groups(batches, "group"):
        sets = [row for batch in group_batches for row in batch.to_pylist()]
        for row in sets:
            row["tokens"] = np.frombuffer(row["tokens"], np.uint64)
            row["frequencies"] = np.frombuffer(row["frequencies"], np.uint8)
        edges += _verify_candidates(
            sets, _find_candidates(sets, threshold, num_orders), threshold
        )
    nodes, parents = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"node": nodes, "parent": parents})


def _make_stats_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["doc_id", "key", "count", "digest", "token"]
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct tokens, concatenated, and the token count of each text."""
    row_ids, words = word_hashes(pc.ascii_lower(texts))
    lengths = np.bincount(row_ids, minlength=len(texts))
    # Zero-pad each text so that one shorter than `width` still produces a single shingle.
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], lengths)] = words
    *_, ngrams = ngram_hashes(padded, width)
    counts = np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    tokens = ngrams[ranges(starts[:-1], counts)]
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        tokens[start:end].sort()
    row_ids = np.repeat(np.arange(len(texts)), counts)
    distinct_indices, _ = runs(row_ids, tokens)
    return tokens[distinct_indices], np.bincount(
        row_ids[distinct_indices], minlength=len(texts)
    )


def _min_overlap(size: int, threshold: Fraction) -> int:
    return -(-size * threshold.numerator // threshold.denominator)


def _select_prefix(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold: Fraction,
    order: int,
) -> np.ndarray:
    """Return the indices of the shared tokens in a set's prefix under one global token ordering.

    Every ordering puts unshared tokens first, then goes from rare to frequent. Each buckets frequencies more
    coarsely than the previous one and breaks ties within a bucket with a different hash.
    """
    ranking = np.lexsort(
        (mix64(tokens + np.uint64(order)), frequencies >> min(2 * order, 7))
    )
    return ranking[: len(tokens) - _min_overlap(size, threshold) + 1]


def _find_candidates(
    sets: list[dict], threshold: Fraction, num_orders: int
) -> list[int]:
    """Return, for each set, a bitmask of the earlier sets that share a prefix token with it under every ordering.

    Pairs on the same nonzero `side` of a group are skipped because they are compared elsewhere.
    """
    side_masks = defaultdict(int)
    for idx, row in enumerate(sets):
        side_masks[row["side"]] |= bool(row["side"]) << idx
    candidates = [~side_masks[row["side"]] for row in sets]
    for order in range(num_orders):
        inverted_index = defaultdict(int)
        for idx, row in enumerate(sets):
            match_mask, row_bit = 0, 1 << idx
            prefix = _select_prefix(
                row["tokens"], row["frequencies"], row["size"], threshold, order
            )
            for token in row["tokens"][prefix].tolist():
                match_mask |= inverted_index[token]
                inverted_index[token] |= row_bit
            candidates[idx] &= match_mask
    return candidates


def _verify_candidates(
    sets: list[dict], candidates: list[int], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the candidate pairs that meet the Jaccard threshold, skipping pairs already in the same component."""
    codes, tokens = pd.factorize(np.concatenate([row["tokens"] for row in sets]))
    offsets = lengths_to_offsets([len(row["tokens"]) for row in sets])
    numerator, denominator = threshold.as_integer_ratio()

    @cache
    def get_token_mask(idx: int) -> int:
        has_token = np.zeros(len(tokens), bool)
        has_token[codes[offsets[idx] : offsets[idx + 1]]] = True
        return int.from_bytes(np.packbits(has_token).tobytes())

    parents = list(range(len(sets)))
    component_masks = [1 << idx for idx in range(len(sets))]
    for idx, remaining in enumerate(candidates):
        while remaining:
            other_idx = remaining.bit_length() - 1
            remaining ^= 1 << other_idx
            overlap = (get_token_mask(idx) & get_token_mask(other_idx)).bit_count()
            if denominator * overlap >= numerator * (
                sets[idx]["size"] + sets[other_idx]["size"] - overlap
            ):
                yield sets[idx]["node"], sets[other_idx]["node"]
                while other_idx != idx:
                    component_masks[idx] |= component_masks[other_idx]
                    parents[other_idx], other_idx = idx, parents[other_idx]
                remaining &= ~component_masks[idx]
