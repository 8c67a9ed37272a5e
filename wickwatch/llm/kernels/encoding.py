"""Encode texts as token ids with the tokenizers library."""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wickwatch.llm.kernels.arrays import lengths_to_offsets, ranges
from wickwatch.llm.kernels.batches import rechunk_batches, text_bytes
from wickwatch.llm.kernels.words import split_words

# Synthetic text for detecting whether whitespace, or the characters next to it, affect a tokenizer's ids.
_PROBE_TEXT = " It's  a TEST,\tof 12 words:\r\n\xe9té ́ \x0b(x)\x0c漢字 ... 's end. "
_PUNCTUATION = ".,;:!?)#$%&*"
_LETTER, _MARK = 1, 2
_CHAR_CLASS_TABLE = bytes(
    _LETTER * (chr(byte) in string.ascii_letters) + _MARK * (chr(byte) in _PUNCTUATION)
    for byte in range(256)
)

_MAX_CACHE_BYTES = 48 << 20
_TEXT_CHUNK_BYTES = 1 << 18
_WORD_CHUNK_BYTES = 4 << 20


class CachingEncoder:
    """Tokenizer wrapper that caches the ids of each distinct word if the tokenizer encodes words independently.

    Probe inputs detect whether it does, whether it also splits trailing punctuation from words, and whether it is
    case-insensitive. Each property reduces the number of distinct words to tokenize.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.id_type = np.min_scalar_type(max(vocabulary.values()))

        self.by_word = all(
            token.split() == [token] for token in added_tokens
        ) and self._alike([_PROBE_TEXT], _PROBE_TEXT.split())
        merges_punct = any(
            map(re.compile(f"[A-Za-z][{_PUNCTUATION}]").search, vocabulary)
        )
        self.parts_marks = not merges_punct and all(
            self._alike([f"word{punct}"], ["word", punct]) for punct in _PUNCTUATION
        )
        self.ignores_case = not any(map(str.isalpha, added_tokens)) and self._alike(
            ["A", "Word", "IN"], ["a", "word", "in"]
        )

        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if not self.by_word:
            return self._ask(texts.fill_null("").to_pylist())
        row_ids, codes, words = split_words(
            _separate_punctuation(texts) if self.parts_marks else texts
        )
        if self.ignores_case:
            words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self.offsets[entries]
        counts = self.offsets[entries + 1] - self.offsets[entries]
        ids = self.ids[ranges(starts[codes], counts[codes])]
        return ids, np.bincount(row_ids, counts[codes], len(texts)).astype(np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and adding any cache misses."""
        if self.words.nbytes + self.ids.nbytes + self.offsets.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the input words and probe it with the cache; the reverse needs a much larger table.
        positions = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        entries = np.full(len(words), -1)
        entries[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        can_concat = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self.ends_word.any()
        )
        for mask, tokenize in (
            (can_concat, self._ask_together),
            (~can_concat, self._ask),
        ):
            missing = np.flatnonzero(mask & (entries < 0))
            entries[missing] = len(self.words) + np.arange(len(missing))
            ids, counts = tokenize(words.take(missing).to_numpy(zero_copy_only=False))
            self.words, self.ids = pa.concat_arrays(
                [self.words, words.take(missing)]
            ), np.append(self.ids, ids)
            self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(counts))
        return entries

    def _forget(self) -> None:
        self.words, self.ids, self.offsets = (
            pa.array([], pa.string()),
            np.zeros(0, self.id_type),
            np.zeros(1, np.int64),
        )

    def _alike(self, texts: Sequence[str], other_texts: Sequence[str]) -> bool:
        return np.array_equal(self._ask(texts)[0], self._ask(other_texts)[0])

    def _ask(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded_batches = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 16)
        )
        id_lists = [encoding.ids for encoding in chain.from_iterable(encoded_batches)]
        return np.fromiter(chain.from_iterable(id_lists), self.id_type), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _ask_together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_ask`, but faster: join many words into one text, then split the ids at end-of-word tokens."""
        ids, _ = self._ask(map(" ".join, batched(words, 64)))
        word_ends = np.flatnonzero(self.ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._ask(words)
        )


def encode_shard(
    batches: Iterable[pa.RecordBatch], worker_state: dict, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with offset, n_tokens and ids, where offset is the total token count of the preceding rows.

    `worker_state` holds the tokenizer definition. The encoder is stored there so a worker's later tasks reuse its cache.
    """
    if "encoder" not in worker_state:
        worker_state["encoder"] = CachingEncoder(worker_state["definition"])
    encoder = worker_state["encoder"]
    tokens_written = 0
    for batch in rechunk_batches(
        batches, _WORD_CHUNK_BYTES if encoder.by_word else _TEXT_CHUNK_BYTES
    ):
        ids, counts = encoder.encode(batch["text"])
        offsets = lengths_to_offsets(counts + 1)
        id_lists = pa.ListArray.from_arrays(
            offsets, np.insert(ids.astype(np.int32), np.cumsum(counts), eos_id)
        )
        columns = [
            batch["doc_id"],
            batch["shard"],
            tokens_written + offsets[:-1],
            counts + 1,
            id_lists,
        ]
        yield pa.record_batch(columns, ["doc_id", "shard", "offset", "n_tokens", "ids"])
        tokens_written += offsets[-1]


def checksums(lists: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list of ids, serialized as little-endian unsigned 32-bit integers."""
    ids = lists.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space wherever an ASCII letter is followed by a character in `_PUNCTUATION`."""
    data, offsets = text_bytes(texts)
    char_classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    split_points = (
        np.flatnonzero((char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK)) + 1
    )
    offsets = offsets + np.searchsorted(split_points, offsets)
    data = np.insert(data, split_points, ord(" "))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
