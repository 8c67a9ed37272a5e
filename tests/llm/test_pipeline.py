from itertools import accumulate

import pytest

import corpus_pipeline
from tests.llm.support import (
    row_multiset,
    reference_jaccard_clusters,
    read_parquet_rows,
    table,
    split_on_whitespace,
)
from wickwatch.llm.tables import keep, read_corpus

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_stages(spark, docs, input_dir):
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = keep(stage(spark, docs, input_dir))
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    return run_stages(spark, read_corpus(spark, sample_dir, "documents"), sample_dir)


def test_quality_filter_agrees_with_labels(stages, sample_dir):
    selected_ids = {row.doc_id for row in stages["quality"]}
    labels = read_parquet_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    assert row_multiset(stages["quality"]) <= row_multiset(stages["input"])
    assert sum(
        (doc_id in selected_ids) == (quality > toxic)
        for doc_id, quality, toxic in labels
    ) >= 0.99 * len(labels)


def test_deduplication_keeps_first_document_per_cluster(stages):
    representative_ids = {
        component_id
        for *_, component_id in reference_jaccard_clusters(
            [row[:2] for row in stages["quality"]]
        )
    }
    assert row_multiset(stages["near_duplicates"]) == row_multiset(
        row for row in stages["quality"] if row.doc_id in representative_ids
    )
    assert len(representative_ids) < len(stages["quality"])


def test_decontamination_drops_documents_with_benchmark_items(stages, sample_dir):
    items = [text for (text,) in read_parquet_rows(sample_dir, "benchmark", "text")]
    clean_rows = [
        row
        for row in stages["near_duplicates"]
        if not any(item in row.text for item in items)
    ]
    assert row_multiset(stages["decontamination"]) <= row_multiset(clean_rows)
    assert (
        0.99 * len(clean_rows)
        <= len(stages["decontamination"])
        < len(stages["near_duplicates"])
    )


def test_mixing_preserves_total_word_count(stages):
    input_words, output_words = (
        sum(len(split_on_whitespace(row.text)) for row in stages[name])
        for name in ("decontamination", "mixing")
    )
    assert (
        abs(output_words - input_words)
        <= len({row.source for row in stages["mixing"]}) / 2
    )
    assert 1 < max(row_multiset(row[:1] for row in stages["mixing"]).values()) <= 3
    assert all(row.n_chars == len(row.text) for row in stages["mixing"])


def test_every_mixed_row_is_tokenized(stages):
    token_rows = sorted(stages["token_ids"], key=lambda row: row.start)
    assert [row.doc_id for row in token_rows] == sorted(
        row.doc_id for row in stages["mixing"]
    )
    assert [row.start for row in token_rows] == list(
        accumulate((row.n_tokens for row in token_rows[:-1]), initial=0)
    )


@pytest.fixture
def folder_without_labels(spark, tmp_path):
    table(spark, "doc_id bigint, quality int, toxic int", [(None,) * 3]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(
        spark, "item_id bigint, text string", [(1, "a made up test item")]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_edge_cases(spark, folder_without_labels):
    rows = [(1, "a repeated row", None, None, None)] * 2 + [
        (None,) * 5,
        (2, "", "en", None, 0),
    ]
    rows += [
        (None, "no id", "en", None, 5),
        (3, "A made-up test item!", "en", None, 1),
        (4, "la " * 50_000, None, None, 1),
    ]
    results = run_stages(
        spark, table(spark, CORPUS_SCHEMA, rows, clashing=True), folder_without_labels
    )
    assert [
        row.doc_id for row in sorted(results["token_ids"], key=lambda row: row.start)
    ] == [1, 4, None]
    assert all(row.key == row.row == "extra" for row in results["mixing"])


def test_empty_table(spark, folder_without_labels):
    table(spark, CORPUS_SCHEMA, []).write.parquet(
        f"{folder_without_labels}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, folder_without_labels)
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.count() == 0
    )
