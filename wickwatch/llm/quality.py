"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

All grades share one weight per hashed text feature, and ordered thresholds split the score range into grades. The
model predicts each document's expected grade, for ranking, and its probability of meeting a grade, for filtering.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from wickwatch.llm.kernels import ordinal
from wickwatch.operators.sizing import repartition_if_small

JUNK, TOXIC, CLEAN = 0, 1, 2

MAX_EXAMPLES = 5_000


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """P(grade > grades[k]) = sigmoid(score - thresholds[k]). A model without thresholds is untrained."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def tail_probability(self, score: Column, least_grade: float) -> Column:
        """Return P(grade >= `least_grade`), or null if the model is untrained."""
        if not self.thresholds:
            return lit(None).cast("double")
        num_lower_grades = sum(grade < least_grade for grade in self.grades)
        return 1 / (
            1 + exp((-np.inf, *self.thresholds, np.inf)[num_lower_grades] - score)
        )

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade, or null if the model is untrained."""
        if not self.thresholds:
            return lit(None).cast("double")
        increments = (
            (high - low) * self.tail_probability(score, high)
            for low, high in pairwise(self.grades)
        )
        return sum(increments, lit(self.grades[0]))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Convert the `quality` and `toxic` flags to ratings (doc_id, grade): junk < well-formed but toxic < clean."""
    quality, toxic = col("quality"), col("toxic")
    well_formed_grade = when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    return labels.select(
        "doc_id",
        when(quality == 0, JUNK).when(quality == 1, well_formed_grade).alias("grade"),
    )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.02,
    iterations: int = 60,
) -> OrdinalModel:
    """Train an ordinal model on the `documents` (doc_id, text) that have `ratings` (doc_id, grade).

    At most `max_examples` ratings are sampled by hash. Executors extract features from the full texts, and the model
    is fitted on the driver. Identical ratings are deduplicated; conflicting ratings for a document are all retained.
    Ratings with null fields or no matching text are ignored. If an id has several texts, the first in sort order is
    used. Returns an untrained model if there are fewer than two distinct grades.
    """
    texts = documents.select("doc_id", "text")
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    matched_ratings = valid_ratings.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = (
        matched_ratings.withColumn("draw", xxhash64("doc_id", "grade"))
        .orderBy("draw")
        .limit(max_examples)
    )
    grouped_texts = (
        texts.dropna().join(broadcast(sample), "doc_id").groupBy("draw", "grade")
    )
    examples = (
        grouped_texts.agg(make_valid_utf8(F.min("text")).alias("text"))
        .mapInArrow(
            ordinal.feature_rows,
            "draw bigint, grade double, columns array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("draw")
    )
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            tuple(grades.tolist()), (), np.zeros(ordinal.NUM_FEATURES, np.float32)
        )
    weights, thresholds = ordinal.fit(examples, ranks, penalty, iterations)
    return OrdinalModel(tuple(grades.tolist()), tuple(thresholds.tolist()), weights)


def score_quality(
    documents: DataFrame,
    model: OrdinalModel,
    least_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score `documents` (doc_id, text) without a shuffle, returning doc_id, expected_grade, tail_probability and keep.

    `keep` is true if P(grade >= `least_grade`) >= `min_probability`. Null or blank texts are scored as empty and
    never kept. An untrained model returns null scores and keeps all non-blank texts. Other columns are ignored.
    """
    scored = _score_documents(
        documents.select("doc_id", "text"), model, least_grade, min_probability
    )
    return scored.select("row.doc_id", "expected_grade", "tail_probability", "keep")


def select_quality(
    documents: DataFrame,
    model: OrdinalModel,
    least_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter `documents` to the rows that `score_quality` marks as `keep`, preserving all columns."""
    return (
        _score_documents(documents, model, least_grade, min_probability)
        .filter("keep")
        .select("row.*")
    )


def _score_documents(
    documents: DataFrame,
    model: OrdinalModel,
    least_grade: float,
    min_probability: float,
) -> DataFrame:
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    score_udf = arrow_udf(
        lambda texts: ordinal.score_texts(texts, broadcast_weights.value), "double"
    )
    scored = repartition_if_small(documents).select(
        struct("*").alias("row"), score_udf(make_valid_utf8("text")).alias("score")
    )
    tail_probability = model.tail_probability(col("score"), least_grade)
    has_words = coalesce(col("row.text").rlike(r"\S"), lit(False))
    return scored.select(
        "row",
        model.expected_grade(col("score")).alias("expected_grade"),
        tail_probability.alias("tail_probability"),
        (has_words & coalesce(tail_probability >= min_probability, lit(True))).alias(
            "keep"
        ),
    )
