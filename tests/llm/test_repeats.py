import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    row_multiset,
    random_words,
    read_parquet_rows,
    table,
)
from wickwatch.llm import jobs
from wickwatch.llm.kernels.arrays import lengths_to_offsets
from wickwatch.llm.kernels.bwt import build_suffix_array
from wickwatch.llm.repeats import remove_duplicate_substrings


def brute_force_repeats(rows, min_bytes):
    """Yield (doc_id, n_bytes, spans, kept) per row, finding duplicates by counting every `min_bytes`-byte substring."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + min_bytes])
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[hash(text[i : i + min_bytes])] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_results(df):
    return row_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=12), min_size=1, max_size=8
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(texts):
    offsets = lengths_to_offsets(list(map(len, texts)))
    sorted_suffixes = sorted(
        (text[i:], start + i)
        for text, start in zip(texts, offsets)
        for i in range(len(text))
    )
    suffix_array, lcp = build_suffix_array(
        np.concatenate(texts).astype(np.int32), offsets, None
    )
    assert suffix_array.tolist() == [position for _, position in sorted_suffixes]
    assert lcp.tolist() == [
        0,
        *(
            len(commonprefix([a, b]))
            for (a, _), (b, _) in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]


def test_spill_files_are_cleaned_up(tmp_path):
    suffix_array, _ = build_suffix_array(
        np.array([1, 0, 1], np.int32), np.array([0, 3]), tmp_path.as_uri()
    )
    assert suffix_array.tolist() == [1, 2, 0] and not list(tmp_path.iterdir())


def test_falls_back_to_memory_on_filesystem_unsupported_by_arrow():
    with pytest.warns(UserWarning, match="cannot open madeup folders"):
        suffix_array, lcp = build_suffix_array(
            np.array([1, 0, 1], np.int32), np.array([0, 3]), "madeup://cluster/shared"
        )
    assert suffix_array.tolist() == [1, 2, 0] and lcp.tolist() == [0, 0, 1]


def test_unwritable_spill_file_raises(tmp_path):
    with pytest.raises(OSError):
        build_suffix_array(
            np.array([1, 0, 1], np.int32),
            np.array([0, 3]),
            (tmp_path / "missing").as_uri(),
        )


def test_sample_documents_match_brute_force(spark, sample_dir):
    reference_rows = brute_force_repeats(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_rows
    ]
    assert row_multiset(
        jobs.repeated_passages(spark, sample_dir).collect()
    ) == row_multiset(expected)


def test_splitting_skewed_anchors_does_not_miss_duplicates(spark):
    rng = random.Random(7)
    passage = "".join(rng.choices("abé", k=120))
    rows = []
    for doc_id in range(400):
        start = rng.randrange(100)
        padding = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(2)]
        rows.append(
            (doc_id, passage[start : start + rng.randint(10, 42)].join(padding))
        )
    result = remove_duplicate_substrings(
        table(spark, DOCUMENTS_SCHEMA, rows),
        min_bytes=50,
        collection_bytes=160,
        external=False,
    )
    assert collect_results(result) == row_multiset(brute_force_repeats(rows, 50))


def test_edge_cases(spark):
    rng = random.Random(8)
    a, b, c, d, e, f, long_text = (
        " ".join(random_words(rng, count))
        for count in (100, 100, 100, 100, 100, 100, 200_000)
    )
    rows = [
        *[(1, None), (2, ""), (3, "short"), (3, "short"), (4, a), (4, a)],
        *[
            (5, f"1{b[:400]}2"),
            (None, f"3{b[:400]}4"),
            (6, f"1{c[:399]}2"),
            (6, f"3{c[:399]}4"),
        ],
        *[
            (7, d[:300]),
            (8, d[300:]),
            (9, d),
            (10, f"é{e[:398]}é"),
            (11, f"©{e[:398]}è"),
        ],
        *[
            (12, "z" * 401),
            (13, "y" * 400),
            (14, "xw" * 300_000),
            (15, f"{f}{long_text}{f}"),
            (16, long_text[500_000:600_000]),
        ],
    ]
    assert collect_results(
        remove_duplicate_substrings(table(spark, DOCUMENTS_SCHEMA, rows, clashing=True))
    ) == row_multiset(brute_force_repeats(rows, 400))


def test_long_document_with_thousands_of_duplicate_spans(spark):
    rng = random.Random(11)
    passages = [rng.randbytes(210).hex() for _ in range(12_000)]
    text = "".join(f"<{passage}>" for passage in passages) + "".join(
        f"[{passage}]" for passage in passages
    )
    (row,) = remove_duplicate_substrings(
        table(spark, DOCUMENTS_SCHEMA, [(1, text)])
    ).collect()
    assert row.kept == b"<>" * 12_000 + b"[]" * 12_000 and len(row.spans) == 24_000


def test_empty_table(spark):
    assert remove_duplicate_substrings(table(spark, DOCUMENTS_SCHEMA, [])).count() == 0
