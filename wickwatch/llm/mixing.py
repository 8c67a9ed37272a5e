"""Weighted source mixing with exact word budgets.

Each source is sampled in a deterministic pseudorandom order, over as many epochs as its budget requires. Planning
uses narrow rows of ids and word counts. Texts are never shuffled: applying the plan needs only one cutoff per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from wickwatch.llm.tables import keep, task_count
from wickwatch.operators.joins import lookup_join
from wickwatch.operators.sizing import repartition_if_small

WORD = r"[^\x20\x09-\x0D]+"
_AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

_ROWS_PER_TASK = 4_000_000
# Key ranges are hash-partitioned across tasks, so several per task are needed to avoid skew.
_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a weighted mix of sources.

    `allotments` has one row per input row: doc_id, size (word count), source_size, target (the source's word target),
    taken (words sampled, including repeats), source and words_before (the row's word offset within an epoch).
    `cuts` has one row per source with any words: its number of full epochs and the cutoff for the final partial epoch.
    """

    allotments: DataFrame
    cuts: DataFrame
    seed: int

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus: the planned `documents` with all columns, once per epoch that samples them.

        The document at a source's cutoff is truncated after its last sampled word. Rows without words count towards
        no budget and are dropped.
        """
        keyed_docs = documents.filter(col("text").rlike(WORD)).select(
            struct("*").alias("row"),
            _source_key().alias("source_key"),
            _random_key(self.seed).alias("key"),
        )
        key, epochs = col("key"), col("epochs")
        at_cutoff = key == col("cut_key")
        num_copies = epochs + (
            (key < col("cut_key")) | (at_cutoff & (col("cut_words") > 0))
        ).cast("long")
        repeated = lookup_join(
            keyed_docs, keep(self.cuts), "source_key", "key", "inner"
        ).withColumn(
            "epoch", explode(when(num_copies > 0, sequence(lit(1), num_copies)))
        )
        truncated_text = array_join(
            F.slice(split("row.text", _AFTER_WORD), 1, col("cut_words").cast("int")), ""
        )
        text = when(at_cutoff & (col("epoch") > epochs), truncated_text).otherwise(
            col("row.text")
        )
        return repeated.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `documents` (doc_id, text, source) according to `weights` (source, weight).

    The total budget is `share` times the corpus word count, allocated by weight. Each target is capped at `max_epochs`
    times its source's size, and the excess is redistributed by weight. Documents get hash-based sort keys, each source
    is sorted within key ranges, and prefix sums of word counts locate the cutoff for its budget (the rounded target).

    Null texts have zero words. A null source is treated like any other source. Sources without a positive weight get
    no budget, and multiple weights for a source are summed. Duplicate (doc_id, text, source) rows all count but share
    a sort key; at the cutoff they split the remaining words equally, rounded down. Other columns are ignored.
    """
    doc_sizes = keep(
        repartition_if_small(documents.select("doc_id", "source", "text")).select(
            "doc_id",
            "source",
            _source_key().alias("source_key"),
            _random_key(seed).alias("key"),
            coalesce(regexp_count("text", lit(WORD)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    budgets = _compute_source_budgets(doc_sizes, weights, share, max_epochs)
    doc_offsets = _with_prefix_sums(
        lookup_join(doc_sizes, budgets, "source_key", "key", "inner")
    )

    size = col("size")
    remaining_words = col("remainder") - col("words_before")
    last_epoch_words = greatest(
        lit(0), least(size, call_function("div", remaining_words, col("copies")))
    )
    sampled_words = (col("epochs") * size + last_epoch_words).alias("taken")
    cutoff_rows = doc_offsets.filter(
        (remaining_words >= 0) & (col("remainder") < col("words_through"))
    )
    return Mix(
        doc_offsets.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "words_before",
        ),
        cutoff_rows.groupBy("source_key", "epochs", col("key").alias("cut_key")).agg(
            F.min(last_epoch_words).alias("cut_words")
        ),
        seed,
    )


def cycled_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows by repeating `cycle` over the sources in code point order, with nulls last."""
    sort_order = col("source").asc_nulls_last()
    partitioned_sources = (
        documents.select("source").distinct().repartitionByRange(sort_order)
    )
    sources = keep(partitioned_sources.withColumn("range", spark_partition_id()))
    # This unpartitioned window processes only one row per range partition.
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        sources.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in cycle]), (rank % len(cycle)).cast("int")
    )
    return sources.join(offsets, "range").select("source", weight.alias("weight"))


def _compute_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, budget (full epochs plus a remainder) and number of key ranges."""
    weight = col("weight")
    source_size = col("source_size")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    source_weights = valid_weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum(weight).cast("double").alias("weight")
    )
    source_stats = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    sources = keep(
        source_stats.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    total_words, total_rows = (
        total or 0 for total in sources.agg(F.sum(source_size), F.sum("rows")).first()
    )

    cap = source_size * float(max_epochs)
    words_per_weight = _solve_words_per_weight(
        sources.filter(weight > 0), cap, share * total_words
    )
    target = when(weight > 0, least(cap, weight * words_per_weight)).otherwise(0.0)
    budget = least(floor(target + 0.5), floor(cap))
    epoch_size = greatest(source_size, lit(1))
    num_ranges = (
        task_count(doc_sizes.sparkSession, total_rows, _ROWS_PER_TASK)
        * _RANGES_PER_TASK
    )
    return sources.select(
        "source_key",
        "source_size",
        target.alias("target"),
        call_function("div", budget, epoch_size).alias("epochs"),
        (budget % epoch_size).alias("remainder"),
        ceil(col("rows") / max(total_rows, 1) * num_ranges).alias("ranges"),
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, target_words: float
) -> float:
    """Return the words per unit weight at which capped targets sum to `target_words`, or infinity if unreachable."""
    estimate = 0.0
    while True:
        is_capped = cap <= col("weight") * estimate
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if not uncapped_weight:
            return math.inf
        next_estimate = (target_words - (capped_words or 0.0)) / uncapped_weight
        if next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add each key's exclusive and inclusive cumulative word counts within its source, and its row count.

    Keys are uniformly distributed, so equal-width ranges are balanced. Larger sources get more ranges.
    """
    df = df.withColumn("range", floor((col("key") / 2.0**64 + 0.5) * col("ranges")))
    range_totals = df.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
    range_offset = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("range")
    ) - col("words")
    offsets = range_totals.select("source_key", "range", range_offset.alias("offset"))

    range_window = Window.partitionBy("source_key", "range").orderBy("key")
    same_key_window = range_window.rangeBetween(Window.currentRow, Window.currentRow)
    cumulative_words = col("offset") + F.sum("size").over(range_window)
    return df.join(offsets, ["source_key", "range"]).withColumns(
        {
            "words_through": cumulative_words,
            "words_before": cumulative_words - F.sum("size").over(same_key_window),
            "copies": count("*").over(same_key_window),
        }
    )


def _source_key() -> Column:
    """Return a non-null join key for the source column."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _random_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")
