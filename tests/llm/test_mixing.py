import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    row_multiset,
    random_words,
    read_parquet_rows,
    table,
    uses_python_udf,
    split_on_whitespace,
)
from wickwatch.llm import jobs
from wickwatch.llm.mixing import cycled_weights, plan_mix

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_word_targets(word_counts, weights, share=1.0, max_epochs=3):
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped = [source for source in word_counts if source not in capped]
        budget, total_weight = share * sum(word_counts.values()) - sum(
            capped.values()
        ), sum(weights[source] for source in uncapped)
        targets = {
            source: budget * weights[source] / total_weight if total_weight else 0
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * word_counts[source]
            for source in uncapped
            if targets[source] > max_epochs * word_counts[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_on_whitespace(text))
    return word_counts


def test_sample_documents_meet_per_source_word_budgets(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text", "source")
    word_counts = count_words_by_source(rows)
    expected_targets = reference_word_targets(
        word_counts,
        {source: rank % 3 + 1 for rank, source in enumerate(sorted(word_counts))},
    )
    result = jobs.source_mix(spark, sample_dir)
    allocations = result.collect()
    assert row_multiset(row[:2] for row in allocations) == row_multiset(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    for source in word_counts:
        source_rows = sorted(
            (row for row in allocations if row.source == source),
            key=lambda row: row.words_before,
        )
        assert [row.words_before + row.size for row in source_rows] == [
            *(row.words_before for row in source_rows[1:]),
            word_counts[source],
        ]
        assert all(
            row.source_size == word_counts[source]
            and row.target == pytest.approx(expected_targets[source])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - expected_targets[source]) <= 0.5
        )
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1 and all(
            row.taken <= 3 * row.size for row in source_rows
        )
    assert not uses_python_udf(result)


def test_mix_handles_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            " \t".join(random_words(rng, rng.randint(1, 40))),
            rng.choice(["B", "B", "é"]),
        )
        for n in range(300)
    ]
    rows += [
        (300, "word " * 100_000, "a"),
        (301, None, "empty"),
        (302, " \n", "B"),
        (303, "one two", ""),
    ]
    rows += [
        (None, "no id at all", None),
        (304, "a repeated row", None),
        (304, "a repeated row", None),
    ]
    documents = table(spark, SOURCE_DOCUMENTS_SCHEMA, rows, clashing=True)
    weights = cycled_weights(documents, [1, 2, 3])
    assert dict(weights.collect()) == {
        "": 1,
        "B": 2,
        "a": 3,
        "empty": 1,
        "é": 2,
        None: 3,
    }

    mix_plan = plan_mix(documents, weights, share=0.25)
    allocations = mix_plan.allotments.collect()
    remaining_words = defaultdict(int)
    expected_targets = reference_word_targets(
        count_words_by_source(rows), dict(weights.collect()), share=0.25
    )
    assert len(allocations) == len(rows) and {
        row.source: row.target for row in allocations
    } == pytest.approx(expected_targets)
    assert row_multiset(
        plan_mix(documents.repartition(3), weights, share=0.25).allotments.collect()
    ) == row_multiset(allocations)

    mixed_df = mix_plan.apply(documents)
    texts = {doc_id: text for doc_id, text, _ in rows}
    mixed_rows = mixed_df.collect()
    for row in allocations:
        remaining_words[row.doc_id] += row.taken
    for row in mixed_rows:
        assert texts[row.doc_id].startswith(row.text) and row.key == "extra"
        remaining_words[row.doc_id] -= len(split_on_whitespace(row.text))
    assert mixed_df.columns == documents.columns and not any(remaining_words.values())
    assert count_words_by_source(row[:3] for row in mixed_rows) == Counter(
        {source: round(target) for source, target in expected_targets.items()}
    )


def test_duplicates_are_truncated_equally_and_unweighted_sources_are_dropped(spark):
    documents = table(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [(1, "a b c d", "x")] * 3 + [(2, "e f g h", "y"), (3, "i j k l", "z")],
    )
    weights = table(
        spark,
        "source string, weight double",
        [("x", 1.0), ("y", float("nan")), ("absent", 5.0)],
    )
    mix_plan = plan_mix(documents, weights, share=0.95)
    assert row_multiset(
        mix_plan.allotments.select("doc_id", "taken").collect()
    ) == row_multiset([(1, 6)] * 3 + [(2, 0), (3, 0)])
    assert Counter(row.text for row in mix_plan.apply(documents).collect()) == {
        "a b c d": 3,
        "a b": 3,
    }


def test_empty_table(spark):
    documents = table(spark, SOURCE_DOCUMENTS_SCHEMA, [])
    mix_plan = plan_mix(documents, cycled_weights(documents, [1]))
    assert mix_plan.allotments.count() == mix_plan.apply(documents).count() == 0
