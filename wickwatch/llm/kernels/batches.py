"""Utilities for splitting Arrow batches into bounded-size chunks and packing small records for a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wickwatch.llm.kernels.arrays import lengths_to_offsets, runs

CHUNK_BYTES = 2 << 20

_PAYLOAD_SCHEMA = pa.schema({"shard": pa.int32(), "payload": pa.binary()})


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `chunk_bytes` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts, counts = runs(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
    return map(slice, starts.tolist(), (starts + counts).tolist())


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks with about `chunk_bytes` bytes in the `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_chunks(batch["text"], chunk_bytes)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key, batch iterator) for each group. The input must be sorted by the integer columns `keys`."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, count in zip(*runs(*columns)):
                yield tuple(int(column[start]) for column in columns), batch.slice(
                    start, count
                )

    for key, group in groupby(iter_slices(), lambda pair: pair[0]):
        yield key, (rows for _, rows in group)


def pack_by_shard(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed (shard, payload) row per non-empty shard.

    One Spark row per record would be several times larger than the record itself. Payloads are byte-transposed to
    group bytes of equal significance, so ids and counts compress very well.
    """
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    starts, counts = runs(shards[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(record_bytes[start : start + count].T.copy())
        for start, count in zip(starts, counts)
    ]
    return pa.record_batch(
        [shards[order[starts]].astype(np.int32), payloads], schema=_PAYLOAD_SCHEMA
    )


def gather(payloads: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack payloads produced by `pack_by_shard` into a single array of records."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(payload), np.uint8).reshape(dtype.itemsize, -1).T
        for payload in payloads.to_pylist()
    ]
    records = np.empty(sum(map(len, chunks)), dtype)
    if chunks:
        np.concatenate(chunks, out=records.view(np.uint8).reshape(-1, dtype.itemsize))
    return records
