"""Jobs that apply the corpus operators to the tables in an input directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    arrow_udf,
    col,
    concat,
    flatten,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wickwatch.llm import (
    chat,
    decontamination,
    embeddings,
    jaccard,
    licenses,
    mixing,
    quality,
    repeats,
    urls,
)
from wickwatch.llm.kernels.encoding import checksums
from wickwatch.llm.tables import read_corpus
from wickwatch.llm.token_store import TokenStore
from wickwatch.sources.sinks import OutputFolder

SOURCE_WEIGHTS = (1, 2, 3)

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the known licenses each document matches or contains, and their most restrictive category."""
    return licenses.scan_licenses(
        read_corpus(spark, input_dir, "documents"), licenses.known_licenses(spark)
    )


def quality_grades(
    spark: SparkSession, input_dir: str, *, max_examples: int = quality.MAX_EXAMPLES
) -> DataFrame:
    """Predict each document's expected grade and probability of being clean, using a model trained on `labels`."""
    documents = read_corpus(spark, input_dir, "documents")
    ratings = quality.grades_from_labels(read_corpus(spark, input_dir, "labels"))
    return quality.score_quality(
        documents, quality.fit_quality_model(documents, ratings, max_examples)
    )


def benchmark_contamination(
    spark: SparkSession,
    input_dir: str,
    *,
    error_rate: float = decontamination.ERROR_RATE,
) -> DataFrame:
    """Return each document's contamination flag, number of matching `benchmark` items and minimum edit distance."""
    documents = read_corpus(spark, input_dir, "documents")
    items = read_corpus(spark, input_dir, "benchmark")
    return decontamination.find_contamination(documents, items, error_rate).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        array_min("matches.edits").alias("least_edits"),
    )


def embedding_duplicates(
    spark: SparkSession,
    input_dir: str,
    *,
    join: embeddings.SubspaceJoinConfig = embeddings.SubspaceJoinConfig(),
) -> DataFrame:
    """Return each vector's cosine similarity match count, its cluster, and whether deduplication keeps it."""
    return embeddings.find_embedding_clusters(
        read_corpus(spark, input_dir, "embeddings"), join
    )


def shingle_duplicates(
    spark: SparkSession,
    input_dir: str,
    *,
    join: jaccard.JaccardJoinConfig = jaccard.JaccardJoinConfig(),
) -> DataFrame:
    """Assign each document to a near-duplicate cluster by Jaccard similarity of word shingles."""
    return jaccard.find_near_duplicate_clusters(
        read_corpus(spark, input_dir, "documents"), join
    )


def repeated_passages(
    spark: SparkSession,
    input_dir: str,
    *,
    min_bytes: int = repeats.MIN_BYTES,
    external: bool = True,
) -> DataFrame:
    """Remove duplicate substrings of at least `min_bytes`; return per-document stats and the remaining text's digest."""
    documents = read_corpus(spark, input_dir, "documents")
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_duplicate_substrings(
        documents, min_bytes, external=external
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents, then read back each document's offset, length and checksum."""
    return write_and_audit_tokens(
        read_corpus(spark, input_dir, "documents"), output_dir, tokenizer_file
    )


def source_mix(
    spark: SparkSession, input_dir: str, *, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return each document's word allocation in a corpus-sized data mix, cycling `weights` over the sources."""
    documents = read_corpus(spark, input_dir, "documents")
    return mixing.plan_mix(
        documents, mixing.cycled_weights(documents, weights)
    ).allotments


def url_verdicts(
    spark: SparkSession, input_dir: str, *, rules: Sequence[urls.UrlRule] = URL_RULES
) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule."""
    verdicts = urls.filter_urls(
        read_corpus(spark, input_dir, "pages"), urls.build_rule_table(spark, rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def chat_examples(
    spark: SparkSession,
    input_dir: str,
    *,
    template: chat.ChatTemplate = chat.ChatTemplate(),
) -> DataFrame:
    """Format each conversation as text segments with loss flags and validate its turn order."""
    return chat.format_chats(read_corpus(spark, input_dir, "conversations"), template)


def write_and_audit_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write `token_store` to the output directory, then read back doc_id, start, n_tokens and ids_crc32.

    The tokenizer defaults to `TOKENIZER_NAME` in the directory set by the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    store = TokenStore(spark, OutputFolder(spark, output_dir).path_of("token_store"))
    tokenized = store.write(documents, tokenizer_file, EOS_TOKEN_ID).read()
    return tokenized.select(
        "doc_id",
        "start",
        "n_tokens",
        arrow_udf(checksums, "bigint")("ids").alias("ids_crc32"),
    )


def compute_chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests of the turns and the loss text.

    SHA-256 digests cannot be merged across parts, so unlike formatting, this audit needs each conversation in one row.
    """
    parts = chat.format_chats(turns, template)
    is_multipart = col("parts") > 1
    segments = flatten(chat.collect_sorted("part", "segments")["segments"]).alias(
        "segments"
    )
    merged = parts.filter(is_multipart).groupBy("conv_id", "status").agg(segments)
    conversations = parts.filter(~is_multipart).select(*merged.columns).union(merged)
    formatted = chat.formatted_text(col("segments"))
    parsed = conversations.select(
        "conv_id",
        "status",
        template.parse(formatted).alias("turns"),
        template.unescape(chat.loss_text(col("segments"))).alias("learned"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "status",
    )
