"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item that allows k edits is split into k + 1 segments, so any match must contain at least one segment unchanged.
Documents are scanned for these segments, and the words around each hit are verified with Myers' bit-parallel edit
distance. There are no false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wickwatch.llm.kernels import edits
from wickwatch.llm.tables import keep
from wickwatch.operators.joins import BROADCAST_LIMIT_BYTES
from wickwatch.operators.sizing import repartition_if_small

ERROR_RATE = 0.2

_MATCHES_SCHEMA = "array<struct<item_id:bigint,edits:int>>"


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return doc_id and the sorted `matches` (item_id, edits) in `items` for each row of `documents` (doc_id, text).

    A document matches an item (item_id, text) if it contains a span whose word-level edit distance to the item
    (insertions, deletions and substitutions) is at most `error_rate` times the item's word count. Case and punctuation
    are ignored, and in scripts without spaces each character counts as a word.

    Items are broadcast in blocks of about `block_bytes`, with one pass over the documents per block and no shuffle.
    Null text, and items or documents with no words, never match. Items are deduplicated, while duplicate documents
    each produce an output row. Other columns are ignored.
    """
    matched = _with_matches(
        documents.select("doc_id", "text"), items, error_rate, block_bytes
    )
    return matched.select("row.doc_id", sort_array("matches").alias("matches"))


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the documents for which `find_contamination` finds no matches, preserving all columns."""
    return (
        _with_matches(documents, items, error_rate, block_bytes)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    documents: DataFrame, items: DataFrame, error_rate: float, block_bytes: int
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must lie in [0, 1)")
    items = items.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    df = repartition_if_small(documents).select(
        struct("*").alias("row"), array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_id in range(num_blocks):
        block = items.filter(
            (col("text") != "")
            & (pmod(xxhash64("item_id", "text"), num_blocks) == block_id)
        )
        # Materialize between blocks so a worker does not hold several indexes in memory at once.
        df = (keep(df) if block_id else df).withColumn(
            "matches", concat("matches", _match_items(block, error_rate))
        )
    return df


def _match_items(items: DataFrame, error_rate: float) -> Column:
    rate = Fraction(error_rate).limit_denominator(1_000_000)
    index = items.sparkSession.sparkContext.broadcast(
        edits.index_items(items.toArrow(), rate)
    )
    return arrow_udf(
        lambda texts: edits.find_matching_items(texts, index.value), _MATCHES_SCHEMA
    )(make_valid_utf8("row.text"))
