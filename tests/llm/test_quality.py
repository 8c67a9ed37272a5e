import random

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    row_multiset,
    get_physical_plan,
    random_words,
    table,
)
from wickwatch.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    grades_from_labels,
    score_quality,
    select_quality,
)
from wickwatch.llm.tables import read_corpus

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_predicts_grades_of_held_out_documents(spark, data_root):
    documents = read_corpus(spark, data_root / "sf0.1", "documents")
    ratings = grades_from_labels(read_corpus(spark, data_root / "sf0.1", "labels"))
    is_held_out = col("doc_id") % 4 == 0
    scored_df = score_quality(
        documents.filter(is_held_out),
        fit_quality_model(documents, ratings.filter(~is_held_out)),
    )
    means_df = (
        scored_df.join(ratings, "doc_id")
        .groupBy("grade")
        .agg(avg(col("keep").cast("int")), avg("expected_grade"))
    )
    metrics = {
        grade: (keep_rate, mean_prediction)
        for grade, keep_rate, mean_prediction in means_df.collect()
    }
    assert (
        metrics[CLEAN][0] > 0.98 and metrics[TOXIC][0] < 0.1 and metrics[JUNK][0] < 0.02
    ), metrics
    assert all(
        abs(mean_prediction - grade) < 0.2
        for grade, (_, mean_prediction) in metrics.items()
    ), metrics
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


@pytest.fixture(scope="module")
def starred(spark):
    """Synthetic reviews whose grade increases with one word's frequency, plus a model trained on the first 400."""
    rng = random.Random(4)
    filler_words = random_words(rng, 300)
    grades = [rng.choice([1, 2, 3, 5]) for _ in range(500)]
    texts = [
        " ".join(
            ["splendid"] * grade**2 + rng.choices(filler_words, k=rng.randint(90, 110))
        )
        for grade in grades
    ]
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*enumerate(texts), (0, texts[0]), (600, None)],
        clashing=True,
    )
    ratings = table(
        spark,
        RATINGS_SCHEMA,
        [
            *enumerate(grades[:400]),
            (0, grades[0]),
            (None, 1),
            (7, None),
            (600, 9),
            (700, 9),
        ],
    )
    return texts, grades, fit_quality_model(documents, ratings)


def test_ordinal_model_predicts_grades_with_ordered_thresholds(spark, starred):
    texts, grades, model = starred
    assert model.grades == (1, 2, 3, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    scored_rows = score_quality(
        table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))[400:]),
        model,
        least_grade=3,
    ).collect()
    assert (
        sum(abs(row.expected_grade - grades[row.doc_id]) < 0.5 for row in scored_rows)
        >= 95
    )
    assert sum(row.keep == (grades[row.doc_id] >= 3) for row in scored_rows) >= 98


def test_edge_cases(spark, starred):
    texts, grades, model = starred
    good_text = texts[grades.index(5)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, good_text),
        (4, good_text),
        (4, good_text),
        (5, f"{good_text} " * 3000),
        (6, "漢字 😀"),
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, rows, clashing=True)
    scored_rows = score_quality(documents, model, least_grade=1).collect()
    assert row_multiset((row.doc_id, row.keep) for row in scored_rows) == row_multiset(
        (doc_id, doc_id not in (1, 2, 3)) for doc_id, _ in rows
    )
    assert all(
        1 <= row.expected_grade <= 5 and row.tail_probability == 1
        for row in scored_rows
    )
    selected_df = select_quality(documents, model, least_grade=3)
    assert selected_df.columns == documents.columns and row_multiset(
        selected_df.select("doc_id", "text").collect()
    ) == row_multiset(rows[3:7])
    assert (
        select_quality(documents, model, least_grade=6).count()
        == score_quality(documents.limit(0), model).count()
        == 0
    )


@pytest.mark.parametrize("ratings, bound", [([], 10), ([(1, 0), (2, 2)], 1)])
def test_keeps_all_non_empty_documents_with_fewer_than_two_grades(
    spark, ratings, bound
):
    documents = table(spark, DOCUMENTS_SCHEMA, [(1, "one"), (2, "two"), (3, None)])
    model = fit_quality_model(
        documents, table(spark, RATINGS_SCHEMA, ratings), max_examples=bound
    )
    assert row_multiset(score_quality(documents, model).collect()) == row_multiset(
        (n, None, None, n < 3) for n in (1, 2, 3)
    )
