"""Exact substring deduplication using suffix arrays built column by column.

A single suffix array over the corpus would need one full pass per symbol of the longest text. Instead, texts are split
into short chunks such that equal substrings fall in chunks with the same anchor (`kernels.pieces`). Chunks with a
unique anchor contain no duplicates, and identical chunks are reduced to one representative. The remaining chunks are
grouped by anchor into collections. Tasks build the Burrows-Wheeler transform, LCP array and suffix array of each
collection, processing one symbol per chunk in each pass (`kernels.bwt`).
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from wickwatch.functions.numeric import MEGABYTE
from wickwatch.llm.kernels import bwt
from wickwatch.llm.kernels.pieces import split_by_anchor, piece_bytes, without_spans
from wickwatch.llm.tables import Store, keep, build_keyed_texts, workspace
from wickwatch.sources import files

MIN_BYTES = 400

_SPAN_COLUMNS = ("key", "start", "end")
_SPAN_SCHEMA = "key bigint, start bigint, end bigint"
_CHUNK_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, anchor_at int, digest binary"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    collection_bytes: int = 2 * MEGABYTE,
    external: bool = True,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in `documents` (doc_id, text).

    All occurrences are removed, including overlapping ones and those within a single text. Matches never cross document
    boundaries. Returns one row per input row with doc_id, n_bytes, spans (start, end: the maximal removed UTF-8 byte
    ranges) and kept (the remaining bytes, which may be cut mid-character). Null text is treated as empty. Duplicate
    rows match each other, and rows with a null or non-unique id are processed normally. Other columns are ignored.

    Each collection holds about `collection_bytes`. If an anchor's chunks exceed that, they are split again with longer
    anchors, and finally with the substrings themselves, so even very frequent passages are handled. Between passes, the
    arrays are spilled to sequential files in the shared folder, which tasks open through Arrow. They stay in memory if
    `external` is False, or, with a warning, if Arrow cannot open that folder (e.g. HDFS without libhdfs). The result is
    the same either way.
    """
    if min_bytes < 2:
        raise ValueError("a repeated string must have at least two bytes")
    spark = documents.sparkSession
    texts = build_keyed_texts(documents)
    text_bytes = coalesce("text", lit("")).cast("binary").alias("text")
    zero_start = lit(0).cast("long").alias("start")

    with workspace(spark) as store, files.temporary_folder(spark) as folder:
        spill_folder = (
            _to_arrow_uri(files.qualify_path(spark, folder)) if external else None
        )
        span_dfs = []
        if not texts.ids_are_keys:
            key_counts = texts.rows.groupBy(
                "key", octet_length("text").cast("long").alias("end")
            ).count()
            span_dfs.append(
                key_counts.filter(
                    (col("count") > 1) & (col("end") >= min_bytes)
                ).select("*", zero_start)
            )
        segments = texts.distinct.select("key", zero_start, text_bytes)
        for anchor_bytes in sorted(
            {max(min_bytes // 4, 1), min_bytes - min_bytes // 25, min_bytes}
        ):
            duplicate_spans, chunks = _find_shared_chunks(
                segments, min_bytes, anchor_bytes, store
            )
            oversized = (col("anchor_total") > collection_bytes) & lit(
                anchor_bytes < min_bytes
            )
            span_dfs += [
                duplicate_spans,
                _find_repeated_spans(
                    chunks.filter(~oversized), min_bytes, collection_bytes, spill_folder
                ),
            ]
            segments = chunks.filter(oversized).select("key", "start", "text")
            if segments.isEmpty():
                break
        spans = keep(
            _merge_spans(
                reduce(
                    DataFrame.unionByName,
                    (df.select(*_SPAN_COLUMNS) for df in span_dfs),
                )
            )
        )

    joined = texts.rows.join(spans.hint("shuffle_hash"), "key", "left").select(
        "doc_id", text_bytes, "spans"
    )
    # Avoid sending texts with no spans to the Python worker.
    deduplicated_text = arrow_udf(without_spans, "binary")(
        when(col("spans").isNotNull(), col("text")), "spans"
    )
    return joined.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(deduplicated_text, "text").alias("kept"),
    )


def _find_shared_chunks(
    segments: DataFrame, min_bytes: int, anchor_bytes: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate chunks, and the distinct chunks that share an anchor along with their bytes."""
    all_chunks = store(
        segments.mapInArrow(
            lambda batches: split_by_anchor(batches, min_bytes, anchor_bytes),
            _CHUNK_SCHEMA,
        )
    )
    chunks = all_chunks.dropna(subset="anchor")
    is_repeated = col("count") > 1
    anchors = store(chunks.groupBy("anchor").count().filter(is_repeated).drop("count"))
    shared_chunks = store(
        chunks.join(anchors.hint("shuffle_hash"), "anchor", "left_semi")
    )

    first_values = [first(name).alias(name) for name in (*_SPAN_COLUMNS, "anchor_at")]
    distinct_chunks = store(
        shared_chunks.groupBy("anchor", "digest").agg(
            count("*").alias("count"), *first_values
        )
    )
    duplicates = shared_chunks.join(
        distinct_chunks.filter(is_repeated), "digest", "left_semi"
    )

    total_bytes = F.sum(col("end") - col("start")).alias("anchor_total")
    groups = store(
        distinct_chunks.groupBy("anchor")
        .agg(count("*").alias("count"), total_bytes)
        .filter(is_repeated)
        .drop("count")
    )
    candidates = distinct_chunks.drop("digest", "count").join(groups, "anchor")
    return duplicates.unionByName(all_chunks.filter(col("anchor").isNull())), store(
        _with_chunk_text(candidates, segments)
    )


def _with_chunk_text(chunks: DataFrame, segments: DataFrame) -> DataFrame:
    """Add `text` to each chunk, taken from the one segment of its document that fully contains it."""
    chunks_by_key = chunks.groupBy("key").agg(collect_list(struct("*")).alias("pieces"))
    joined = segments.join(chunks_by_key.hint("shuffle_hash"), "key")
    return joined.mapInArrow(piece_bytes, f"{chunks.schema.toDDL()}, text binary")


def _find_repeated_spans(
    chunks: DataFrame, min_bytes: int, collection_bytes: int, folder: str | None
) -> DataFrame:
    grouped = (
        chunks.drop("end", "anchor_total")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return grouped.mapInArrow(
        lambda batches: bwt.find_repeated_spans(
            batches, min_bytes, collection_bytes, folder
        ),
        _SPAN_SCHEMA,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > previous_max_end, lit(True))
    )
    numbered = flagged.withColumn("run", count_if("opens").over(window))
    merged = numbered.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent."""
    scheme, authority, path, *_ = urlsplit(hadoop_uri)
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{path}"
