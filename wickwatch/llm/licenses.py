"""Licence detection: normalise texts and look up their digests in a catalogue of known licences."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from wickwatch.llm.license_texts import (
    CATEGORIES,
    NOTICE_OPENINGS,
    iter_license_names,
    iter_full_texts,
)
from wickwatch.llm.tables import keep
from wickwatch.operators.barrier import compute_once
from wickwatch.operators.joins import BROADCAST_LIMIT_BYTES, lookup_join
from wickwatch.operators.sizing import repartition_if_small

# Spelling variants mapped to their canonical form. Applied after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a copyright statement or list item number at the start of a line, after any comment markers.
_COPYRIGHT = r"(?:copyright:?[ \t]*+(?:\(c\)|©|[\d<\[])|©|\(c\)[ \t]*+\d).*?(?=all rights reserved|$)"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h])[.)](?=[ \t])"
_LINE_NOISE = rf"(?m)^[ \t#*/;%<!-]*+(?:{_COPYRIGHT}|{_LIST_NUMBER})"
_PUNCTUATION = r"[^a-z\p{L}\p{N}&\n]+"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue (license, category, text): short licences, standard headers, one-line notices."""
    notices = _literal_table(spark, iter_license_names()).withColumn(
        "opening", explode(lit(list(NOTICE_OPENINGS)))
    )
    notices = notices.select(
        "license", "category", concat_ws(" ", "opening", "text").alias("text")
    )
    return _literal_table(spark, iter_full_texts()).unionByName(notices)


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Detect licences in `documents` (doc_id, text) by matching against `catalogue` (license, category, text).

    Case, spacing, punctuation, list numbers, copyright statements and equivalent spellings are normalised on both
    sides. The SHA-256 of each full text is then hash-joined to the catalogue's digests. Paragraph and line digests
    are joined too, to detect notices embedded in longer documents. Any other difference in wording prevents a
    match. Only matches and one narrow row per document are shuffled.

    Returns one row per doc_id: licenses (sorted; empty if none), category (the most restrictive match, treating
    unknown categories as most restrictive; null if none) and is_license_text. A full-text match overrides any
    paragraph or line matches. Rows with the same doc_id, including null, are aggregated together. Null or empty
    texts never match. Other columns are ignored.
    """
    known_digests = keep(_catalogue_digests(catalogue))
    texts = _with_canonical_text(
        repartition_if_small(
            documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        )
    )
    canonical = col("canonical")
    paragraphs = F.filter(
        split(canonical, "\n\n+"),
        lambda part: part.contains("\n") & (part != canonical),
    )
    segments = concat(
        array(_remove_newlines(canonical)),
        transform(paragraphs, _remove_newlines),
        split(canonical, "\n"),
    )
    segment_digests = texts.select(
        "doc_id", posexplode(segments).alias("position", "unit")
    ).select(
        "doc_id",
        (col("position") == 0).alias("entire"),
        _digest(col("unit")).alias("digest"),
    )
    is_full_text = col("entire")
    is_match = col("license").isNotNull()
    joined = lookup_join(
        segment_digests, known_digests, "digest", "doc_id", "left", broadcast_limit
    ).filter(is_full_text | is_match)

    is_license_text = bool_or(is_full_text & is_match)
    licenses = when(
        is_license_text, collect_set(when(is_full_text, col("license")))
    ).otherwise(collect_set("license"))
    strictest_rank = coalesce(F.max(when(is_full_text, col("rank"))), F.max("rank"))
    return joined.groupBy("doc_id").agg(
        sort_array(licenses).alias("licenses"),
        get(lit(list(CATEGORIES)), strictest_rank).alias("category"),
        is_license_text.alias("is_license_text"),
    )


def _catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct (digest, license, rank) rows, where `rank` is the category's index in `CATEGORIES`."""
    rank_cases = (
        when(col("category") == category, index)
        for index, category in enumerate(CATEGORIES)
    )
    rank = coalesce(*rank_cases, lit(len(CATEGORIES) - 1))
    entries = _with_canonical_text(
        catalogue.select("license", rank.alias("rank"), "text").dropna()
    )
    full_text = _remove_newlines(col("canonical"))
    return (
        entries.filter(full_text != "")
        .select(_digest(full_text).alias("digest"), "license", "rank")
        .distinct()
    )


def _with_canonical_text(df: DataFrame) -> DataFrame:
    """Replace `text` with a normalised `canonical` column containing only letters, digits and line breaks."""
    stripped = replace(
        regexp_replace(lower("text"), _LINE_NOISE, ""), lit(" "), lit("")
    )
    df = compute_once(df, letters=regexp_replace(stripped, _PUNCTUATION, "")).drop(
        "text"
    )
    letters = col("letters")
    normalized = reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        letters,
    )
    canonical = when(
        letters.rlike("|".join(EQUIVALENT_SPELLINGS)), normalized
    ).otherwise(letters)
    return compute_once(df, canonical=canonical).drop("letters")


def _remove_newlines(canonical: Column) -> Column:
    return replace(canonical, lit("\n"), lit(""))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _literal_table(
    spark: SparkSession, entries: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame of the entries from a single JSON literal, so reading it needs no Python worker."""
    entries_json = json.dumps(
        [dict(zip(("license", "category", "text"), entry)) for entry in entries]
    )
    schema = "array<struct<license:string,category:string,text:string>>"
    return repartition_if_small(
        spark.range(1, numPartitions=1).select(
            inline(from_json(lit(entries_json), schema))
        )
    )
