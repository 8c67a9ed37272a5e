"""Corpus preparation pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and `sf_dir` is the directory
containing the input tables. Every stage except the last returns the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wickwatch.llm import decontamination, jaccard, jobs, mixing, quality
from wickwatch.llm.tables import keep, read_corpus, workspace


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on `labels` and keep the documents it predicts are more likely clean than not."""
    ratings = quality.grades_from_labels(read_corpus(spark, sf_dir, "labels"))
    return quality.select_quality(docs, quality.fit_quality_model(docs, ratings))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a `benchmark` item."""
    return decontamination.decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. Documents appear once per epoch, and a source's last document may be truncated."""
    mixed_df = mixing.plan_mix(
        docs, mixing.cycled_weights(docs, jobs.SOURCE_WEIGHTS)
    ).apply(docs)
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's offset, length and checksum."""
    return jobs.write_and_audit_tokens(docs, output_dir)


STAGES = [
    ("quality", select_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory.

    Token files are written to `token_store` under `output_dir`. If it is unset, they last until the application ends.
    """
    *preprocessing_stages, tokenize = (stage for _, stage in STAGES)
    docs = read_corpus(spark, sf_dir, "documents")
    with workspace(spark) as materialize:
        for stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(tokenize(spark, docs, sf_dir, output_dir))
