"""Exact Jaccard self-join on word shingles, using prefix filtering under several global token orderings.

Two sets that meet the threshold share a prefix token under any global token ordering. The join:

1. deduplicates identical sets and computes corpus-wide token frequencies;
2. drops tokens unique to one document, which prunes most documents because their prefixes contain nothing else;
3. buckets the sets that share a prefix token under the first ordering, and splits buckets into bounded-size tiles;
4. intersects the prefix filters of all orderings within each tile group and computes the remaining pairs' overlap.

Pairs are never materialized as rows. Tasks return spanning forests, which are sufficient to compute the clusters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from wickwatch.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    with_component_root,
    with_component_min,
)
from wickwatch.llm.kernels import shingles
from wickwatch.llm.tables import (
    KeyedTexts,
    Store,
    keep,
    build_keyed_texts,
    task_count,
    workspace,
)
from wickwatch.operators.joins import lookup_join

_SHINGLE_STATS_SCHEMA = (
    "doc_id bigint, key bigint, count bigint, digest binary, token bigint"
)
_PAYLOAD_SCHEMA = "shard int, payload binary"
_SHARED_TOKENS_SCHEMA = (
    "node bigint, size bigint, tokens binary, frequencies binary, leaders array<bigint>"
)

_POSTINGS_PER_SHARD = 1_000_000
# Above this limit, each task processes multiple shards sequentially.
_MAX_TASKS = 200_000
_SETS_PER_TILE = 1024
# The most frequent tokens are salted across all tasks to avoid skew. This caps the size of their broadcast list.
_SALTED_TOKENS = 250_000


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Shingle width in words and minimum similarity, plus tuning options that affect performance but not results.

    Prefixes are compared under `orders` token orderings, in tiles of `tile_tokens` tokens. Each task sends tokens to
    at most `fan_out` others to avoid tiny shuffle payloads; a corpus with more shards needs an extra shuffle stage.
    """

    width: int = 5
    threshold: float = 0.75
    orders: int = 3
    tile_tokens: int = 1 << 18
    fan_out: int = 1 << 14

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.orders, self.tile_tokens, self.fan_out - 1) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], the fan-out above 1 and the other settings above 0"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so floating-point error cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def tiles(self, num_tokens: Column) -> Column:
        """Return the number of tiles needed to hold `num_tokens` tokens."""
        return ceil(num_tokens / self.tile_tokens)


def find_near_duplicate_clusters(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster `documents` (doc_id, text) and return doc_id, n_shingles and component_id for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than the shingle width yields a single shingle
    of all its words. Null or blank text has no shingles and never matches. Shingles are compared by 64-bit hash.
    Matching uses only the text, so rows with duplicate or null ids are preserved. component_id is the smallest doc_id
    in the cluster, or null if all of its ids are null. Other columns are ignored.
    """
    return _assign_clusters(build_keyed_texts(documents), config).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster, preserving all columns. On a tie, only one row is kept."""
    texts = build_keyed_texts(documents)
    duplicates = keep(
        _assign_clusters(texts, config)
        .where(col("key") != col("first_key"))
        .select("key", "first_key")
        .distinct()
    )
    rows = documents.select(struct("*").alias("row"), texts.key.alias("key"))
    canonical = lookup_join(rows, duplicates, "key", "key").where(
        col("first_key").isNull()
    )
    return (
        canonical if texts.ids_are_keys else canonical.dropDuplicates(["key"])
    ).select("row.*")


def _assign_clusters(texts: KeyedTexts, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's doc_id, key and n_shingles, plus the doc_id and key of its cluster's canonical row."""
    width = config.width
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    with workspace(texts.rows.sparkSession) as store:
        stats = store(
            texts.rows.mapInArrow(
                lambda batches: shingles.compute_shingle_stats(batches, width),
                _SHINGLE_STATS_SCHEMA,
            )
        )
        doc_stats = stats.where(col("token").isNull()).select(
            "doc_id", "key", "digest", col("count").alias("size")
        )
        by_digest = doc_stats.where(col("size") > 0).groupBy("digest", "size")
        sets = store(
            by_digest.agg(
                F.min("key").alias("node"),
                F.min(sort_key).alias("first"),
                count("*").alias("copies"),
            )
        )

        shared_sets = store(
            _build_shared_token_sets(texts.distinct, stats, sets, config)
        )
        components = _find_components(
            shared_sets,
            _assign_prefix_buckets(shared_sets, config, store),
            config,
            store,
        )

        needs_lookup = (col("copies") > 1) | (col("first.key") != col("node"))
        canonical_lookup = store(
            with_component_min(sets, components, "first", store)
            .where(needs_lookup)
            .select("digest", "first")
        )
        canonical = coalesce("first", sort_key)
        return keep(
            lookup_join(doc_stats, canonical_lookup, "digest", "key").select(
                "doc_id",
                "key",
                col("size").alias("n_shingles"),
                canonical["doc_id"].alias("component_id"),
                canonical["key"].alias("first_key"),
            )
        )


def _build_shared_token_sets(
    texts: DataFrame, stats: DataFrame, sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the candidate sets, keeping only the tokens that also occur in other documents."""
    spark = texts.sparkSession
    width = config.width
    ratio = config.ratio
    num_postings = (
        stats.where(col("token").isNull()).agg(F.sum("count")).first()[0] or 0
    )
    num_shards = task_count(spark, num_postings, _POSTINGS_PER_SHARD)
    token_counts = (
        stats.dropna(subset="token").groupBy("token").agg(F.sum("count"), F.min("key"))
    )
    top_tokens = (
        token_counts.toDF("token", "count", "leader")
        .orderBy(desc("count"), "token")
        .limit(_SALTED_TOKENS)
    )
    hot_tokens = spark.sparkContext.broadcast(
        top_tokens.toArrow().to_pandas().set_index("token")
    )

    stages = [shingles.ShuffleStage(num_shards, span=1)]
    while stages[0].span * config.fan_out < num_shards:
        stages.insert(
            0, shingles.ShuffleStage(num_shards, stages[0].span * config.fan_out)
        )
    first_stage, *relay_stages = stages

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(min(num_shards, _MAX_TASKS), "shard").groupBy("shard")

    def apply_per_shard(
        kernel: Callable, df: DataFrame, stage: shingles.ShuffleStage
    ) -> DataFrame:
        return group_by_shard(df).applyInArrow(
            lambda payloads: kernel(payloads, hot_tokens.value, stage), _PAYLOAD_SCHEMA
        )

    packed = texts.mapInArrow(
        lambda batches: shingles.emit_postings(
            batches, width, hot_tokens.value, first_stage
        ),
        _PAYLOAD_SCHEMA,
    )
    for stage in relay_stages:
        packed = apply_per_shard(shingles.relay_postings, packed, stage)
    packed = apply_per_shard(shingles.count_tokens, packed, first_stage)
    for stage in relay_stages:
        packed = apply_per_shard(shingles.relay_counts, packed, stage)

    shard_udf = arrow_udf(
        lambda nodes: pa.array(first_stage.shard_of(nodes.to_numpy())), "int"
    )
    cogrouped = group_by_shard(packed).cogroup(
        group_by_shard(sets.select(shard_udf("node").alias("shard"), "node", "size"))
    )
    return cogrouped.applyInArrow(
        lambda payloads, shard_sets: shingles.build_shared_token_sets(
            payloads, shard_sets, ratio
        ),
        _SHARED_TOKENS_SCHEMA,
    )


def _assign_prefix_buckets(
    shared_sets: DataFrame, config: JaccardJoinConfig, store: Store
) -> DataFrame:
    """Return (bucket, node, weight, tiles) rows such that sets sharing a prefix token also share a bucket.

    One bucket per token would shuffle each set once per token. Instead, tokens with the same leader (the first set
    containing the token) share a bucket, and buckets are merged under the smallest leader of any member. As a result,
    near-duplicates end up in only a few buckets.
    """
    weight = greatest(
        length("frequencies"), lit(config.tile_tokens // _SETS_PER_TILE)
    ).alias("weight")
    postings = shared_sets.select(
        "node",
        weight,
        array_min("leaders").alias("first"),
        explode("leaders").alias("leader"),
    )
    buckets = postings.groupBy("leader").agg(
        F.min("first").alias("bucket"), count("*").alias("holders")
    )
    members = (
        postings.join(buckets.where(col("holders") > 1), "leader")
        .select("bucket", "node", "weight")
        .distinct()
    )
    return store(
        members.join(
            members.groupBy("bucket").agg(config.tiles(F.sum("weight")).alias("tiles")),
            "bucket",
        )
    )


def _find_components(
    shared_sets: DataFrame, members: DataFrame, config: JaccardJoinConfig, store: Store
) -> DataFrame:
    """Compute the connected components of the similarity graph.

    Buckets of up to two tiles are processed in one task. Larger buckets first go through two rounds of random
    partitioning, which connects most of a near-duplicate cluster at linear cost. Sets outside the bucket's largest
    component are then compared against the whole bucket.
    """
    num_groups = ceil(col("tiles") / 2)
    replicated = members.withColumn(
        "deal", explode(sequence(lit(1), least(num_groups, lit(2))))
    )
    group_id = xxhash64(
        "bucket", "deal", pmod(xxhash64("bucket", "deal", "node"), num_groups)
    )
    assignments = replicated.select(
        "node", group_id.alias("group"), lit(0).alias("side")
    )
    components = connected_components(
        _find_edges(shared_sets, assignments, config), store
    )

    large_buckets = members.where(num_groups > 1)
    if large_buckets.isEmpty():
        return components
    assignments = _tile_pairs(with_component_root(large_buckets, components), config)
    return connected_components(
        _find_edges(shared_sets, assignments, config).unionByName(components), store
    )


def _tile_pairs(members: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return (node, group, side) assignments for each bucket's tile pairs, except those within its largest component."""
    component_weights = members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "root"))["root"].alias("largest"),
        config.tiles(F.max("weight")).alias("inner"),
        config.tiles(F.sum("weight") - F.max("weight")).alias("outer"),
    )
    inner = col("inner")
    outer = col("outer")
    in_largest = col("root") == col("largest")
    tile = when(in_largest, outer + pmod(xxhash64("node"), inner)).otherwise(
        pmod(xxhash64("node"), outer)
    )
    partner_tiles = sequence(
        lit(0), when(in_largest, outer).otherwise(outer + inner) - 1
    )
    assignments = members.join(layouts.where(outer > 0), "bucket").select(
        "bucket", "node", tile.alias("tile"), explode(partner_tiles).alias("partner")
    )
    group_id = xxhash64("bucket", least("tile", "partner"), greatest("tile", "partner"))
    side = signum(col("tile") - col("partner")).cast("int")
    return assignments.select("node", group_id.alias("group"), side.alias("side"))


def _find_edges(
    shared_sets: DataFrame, assignments: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    ratio, num_orders = config.ratio, config.orders
    # Sort for determinism: the spanning forest depends on input order, and a retried task must emit the same edges.
    groups = (
        shared_sets.drop("leaders")
        .join(assignments, "node")
        .repartition("group")
        .sortWithinPartitions("group", "node")
    )
    return groups.mapInArrow(
        lambda batches: shingles.find_group_edges(batches, ratio, num_orders),
        EDGES_SCHEMA,
    )
