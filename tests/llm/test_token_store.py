import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    row_multiset,
    get_physical_plan,
    random_words,
    read_parquet_rows,
    table,
)
from wickwatch.llm import jobs
from wickwatch.llm.kernels.encoding import CachingEncoder
from wickwatch.llm.token_store import TokenStore
from wickwatch.session import default_settings

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u2003\u0301\x00'sİΣe漢😀7.,!A",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "word",
]


def get_tokenizer_path(name=jobs.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(texts, name=jobs.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*result.ids, 2]
        for result in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_stored_documents_match_reference_tokenizer(spark, sample_dir):
    ids, texts = zip(
        *sorted(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    )
    encoded = encode(texts)
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in encoded]
    expected = zip(
        ids, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    assert row_multiset(jobs.token_files(spark, sample_dir).collect()) == row_multiset(
        expected
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_multiple_files(spark, output_dir, name):
    rng = random.Random(9)
    rows = [
        (
            rng.randint(-50, 50),
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:10],
        (60, None),
        (61, ""),
        (62, " "),
        (None, "no id"),
        (63, "a long text " * 30_000),
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = TokenStore(spark, output_dir).write(
            table(spark, DOCUMENTS_SCHEMA, rows, clashing=True),
            get_tokenizer_path(name),
            2,
        )
    stored = store.read().orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, encode([text for _, text in rows], name)),
    )
    assert row_multiset((row.doc_id, tuple(row.ids)) for row in stored) == row_multiset(
        expected
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.by_word and encoder.parts_marks and encoder.ignores_case
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_bloom_filters_prune_orc_stripes(spark, output_dir):
    rng = random.Random(10)
    vocabulary = random_words(rng, 500)
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(2 * i, " ".join(rng.choices(vocabulary, k=8))) for i in range(6000)],
    )
    store = TokenStore(spark, output_dir).write(
        documents, get_tokenizer_path(), 2, stripe_bytes=20_000
    )
    assert (
        max(
            orc.ORCFile(path).nstripes
            for path in Path(output_dir, "tokens").glob("*.orc")
        )
        > 1
    )
    assert "EqualTo(doc_id,5000)" in get_physical_plan(
        store.read().filter("doc_id = 5000").select("doc_id")
    )

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(f"{output_dir}/tokens").filter(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        return (
            filtered_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    # 5001 is within a row group's min/max doc_id range, so only the Bloom filter can prune that row group.
    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0


def test_empty_store_is_readable_and_rejects_overwrite(spark, output_dir):
    documents = table(spark, DOCUMENTS_SCHEMA, [])
    store = TokenStore(spark, output_dir).write(documents, get_tokenizer_path(), 2)
    assert store.read().count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents, get_tokenizer_path(), 2)
