import random

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    row_multiset,
    reference_jaccard_clusters,
    random_words,
    read_parquet_rows,
    table,
)
from wickwatch.llm import jobs
from wickwatch.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = reference_jaccard_clusters(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert row_multiset(
        jobs.shingle_duplicates(spark, sample_dir).collect()
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "width, percent, orders, fan_out", [(5, 75, 3, 1000), (2, 90, 5, 3)]
)
def test_large_cluster_and_boilerplate_across_tiles_match_brute_force(
    spark, width, percent, orders, fan_out
):
    rng = random.Random(width)
    base_docs = [random_words(rng, rng.randint(10, 90)) for _ in range(60)]
    boilerplate = random_words(rng, 30)
    texts = []
    base_docs[0] = random_words(rng, 70)
    for i in range(600):
        words = list(base_docs[rng.randrange(60) if i % 3 else 0])
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(["this", "that"])
        texts.append(" ".join(words + boilerplate * (i % 2)))
    rows = list(zip(rng.sample(range(-300, 300), 600), texts))
    join_config = JaccardJoinConfig(
        width, percent / 100, orders, tile_tokens=500, fan_out=fan_out
    )
    result = find_near_duplicate_clusters(
        table(spark, DOCUMENTS_SCHEMA, rows), join_config
    )
    assert row_multiset(result.collect()) == row_multiset(
        reference_jaccard_clusters(rows, width, percent)
    )


@pytest.fixture(scope="module")
def odd_rows():
    words = random_words(random.Random(6), 60_000)
    return [
        *[(1, None), (2, None), (3, ""), (4, " \t\n"), (None, None)],
        *[
            (5, "Two words"),
            (6, "\x0btwo\x0cWORDS\r\n"),
            (7, "two\xa0words"),
            (8, "É"),
            (9, "é"),
        ],
        *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "a b c d e f")],
        *[
            (13, "same row"),
            (13, "same row"),
            (13, "same id"),
            (None, "same id"),
            (None, "no id"),
        ],
        *[
            (14, " ".join(words)),
            (15, " ".join(words[:50_000])),
            (16, " ".join(words[:30_000] + words[:29_999:-1])),
        ],
        *[(17, "la " * 100_000), (18, "la la la la la")],
    ]


def test_edge_cases(spark, odd_rows):
    result = find_near_duplicate_clusters(
        table(spark, DOCUMENTS_SCHEMA, odd_rows, clashing=True)
    ).collect()
    assert row_multiset(result) == row_multiset(reference_jaccard_clusters(odd_rows))
    at_threshold = (11, 4, 10)
    below_threshold = (12, 2, 12)
    assert at_threshold in row_multiset(result) and below_threshold in row_multiset(
        result
    )


def test_keeps_one_row_per_cluster(spark, odd_rows):
    documents = table(spark, DOCUMENTS_SCHEMA, odd_rows, clashing=True)
    deduplicated_df = drop_near_duplicates(documents)
    expected = {row for row in odd_rows if row[0] not in (6, 11, 15, 18)} - {
        (None, "same id")
    }
    assert deduplicated_df.columns == documents.columns and row_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == row_multiset(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, DOCUMENTS_SCHEMA, [])).count() == 0
