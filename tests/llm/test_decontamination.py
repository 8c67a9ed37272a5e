import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import DOCUMENTS_SCHEMA, row_multiset, read_parquet_rows, table
from wickwatch.llm import jobs
from wickwatch.llm.decontamination import decontaminate, find_contamination
from wickwatch.llm.kernels.edits import substring_distance

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "percent, block_bytes", [(0, 1 << 20), (20, 1 << 20), (35, 200)]
)
def test_contamination_matches_brute_force(spark, percent, block_bytes):
    rng = random.Random(percent)
    items = [rng.choices("abcde", k=rng.randint(1, 30)) for _ in range(15)]
    texts = []
    for _ in range(120):
        mutated_item = list(rng.choice(items))
        for _ in range(rng.randint(0, 8)):
            position = rng.randrange(len(mutated_item) + 1)
            mutated_item[position : position + rng.randint(0, 1)] = rng.choices(
                "abcde", k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices("abcde", k=rng.randint(0, 9))
            + mutated_item
            + rng.choices("abcde", k=rng.randint(0, 9))
        )

    def find_expected_matches(text):
        distances = (
            (item_id, reference_substring_distance(item, text))
            for item_id, item in enumerate(items)
        )
        return [
            (item_id, edits)
            for item_id, edits in distances
            if edits <= len(items[item_id]) * percent // 100
        ]

    documents = table(spark, DOCUMENTS_SCHEMA, enumerate(map(" ".join, texts)))
    result = find_contamination(
        documents,
        table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
        percent / 100,
        block_bytes,
    )
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in result.collect()
    } == dict(enumerate(map(find_expected_matches, texts)))


def test_exact_matches_in_sample_documents_have_zero_edit_distance(spark, sample_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        normalize(text) for text, in read_parquet_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = jobs.benchmark_contamination(spark, sample_dir).collect()
    assert (
        len(result) == len(texts)
        and {row.doc_id for row in result if row.least_edits == 0} == exact_match_ids
    )
    assert (
        0
        < len(exact_match_ids)
        <= sum(row.contaminated for row in result)
        <= 1.5 * len(exact_match_ids)
    )


def test_edge_cases(spark):
    # Synthetic benchmark items.
    question = "Which of the “six” élan rivers flows north, and why?"
    items = table(
        spark,
        ITEMS_SCHEMA,
        [
            (1, question),
            (1, question),
            (2, None),
            (3, "?!"),
            (None, "天地玄黄宇宙洪荒日月"),
        ],
        True,
    )
    contaminated_rows = [
        (1, "x " * 1_200_000 + question),
        (None, "WHICH OF THE SIX ÉLAN\nRIVERS RUNS NORTH AND WHY"),
        (2, "之天地玄黄宇洪荒日月也"),
    ]
    clean_rows = [
        (3, "Which of the six élan"),
        (4, "rivers flows north and why"),
        (5, None),
        (6, ""),
        (None, "?!"),
        (None, "?!"),
    ]
    documents = table(
        spark, DOCUMENTS_SCHEMA, contaminated_rows + clean_rows, clashing=True
    )
    result = find_contamination(documents, items).collect()
    assert row_multiset(
        (row.doc_id, *match) for row in result for match in row.matches
    ) == row_multiset([(1, 1, 0), (None, 1, 1), (2, None, 1)])
    clean_df = decontaminate(documents, items)
    assert clean_df.columns == documents.columns and row_multiset(
        clean_df.select("doc_id", "text").collect()
    ) == row_multiset(clean_rows)
    assert decontaminate(documents, items.limit(0)).count() == len(
        contaminated_rows + clean_rows
    )
    assert decontaminate(documents.limit(0), items).count() == 0
