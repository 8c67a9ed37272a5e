"""Vectorised word tokenisation and hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wickwatch.llm.kernels.arrays import HASH_MULTIPLIER
from wickwatch.llm.kernels.batches import text_bytes

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace. Return each word's text index and vocabulary index, along with the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    is_nonempty = word_ids != pc.index(words.dictionary, "").as_py()
    return (
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
        word_ids[is_nonempty],
        words.dictionary,
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and hash."""
    text_indices, word_ids, vocabulary = split_words(texts)
    return text_indices, string_hashes(vocabulary).take(word_ids)


def ngram_hashes(unigram_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield an array of word n-gram hashes for each n from 1 to `max_n`."""
    hashes = unigram_hashes
    yield hashes
    for offset in range(1, max_n):
        hashes = hashes[:-1] * HASH_MULTIPLIER + unigram_hashes[offset:]
        yield hashes


def plain(texts: pa.Array) -> pa.Array:
    """Lowercase valid UTF-8 texts, replace punctuation with spaces, and space-pad characters of unspaced scripts."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    cleaned_bytes = data.tobytes().translate(_PUNCTUATION_TO_SPACE)
    texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(cleaned_bytes)
    )
    texts = pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")
    # Characters in unspaced scripts take at least three UTF-8 bytes, so skip the regex if there is no such lead byte.
    return (
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
        if data.max(initial=0) >= 0xE0
        else texts
    )
