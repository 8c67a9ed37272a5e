"""Exact near-duplicate detection on embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2(1 - t). After a random rotation
the dimensions are split into blocks, and such a pair must be within a block's share of that distance in at least one
block. Each block is range-joined over the cells of a k-d tree, and candidates are verified on the full vectors. A pair
is counted only in the first block that finds it, which deduplicates candidates without materializing them as rows.

A vector is replicated to every cell within its search radius, so cells are as large as memory allows. The tree is
split further inside each cell, which prunes comparisons without additional replication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wickwatch.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    with_component_min,
)
from wickwatch.llm.kernels import forests, subspaces
from wickwatch.llm.tables import keep, task_count, workspace
from wickwatch.operators.joins import lookup_join

_PAYLOAD_SCHEMA = "shard int, payload binary, dimension int, block int, visiting int"
_EDGE_COUNTS_SCHEMA = "node bigint, parent bigint, links bigint"

_SAMPLE_PER_LEAF = 128

# Maximum vector elements per cell (excluding replicas), and minimum row count that justifies a separate core.
_VALUES_PER_CELL = 1 << 23
_ROWS_PER_CORE = 8192


@dataclass(frozen=True)
class SubspaceJoinConfig:
    """The minimum cosine similarity for a match, plus tuning options that affect performance but not results.

    Each block has `block_width` dimensions. A cell holds up to about `cell_rows` vectors excluding replicas, or fewer
    if vectors are high-dimensional or cores would be idle. The trees are fitted on a sample of at most `sample_values`
    vector elements; if that is too few to produce small enough leaves, leaves are further partitioned by hash.
    """

    threshold: float = 0.9
    block_width: int = 8
    cell_rows: int = 1 << 16
    sample_values: int = 1 << 23
    seed: int = 0

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1 or min(self.block_width, self.cell_rows) < 1:
            raise ValueError(
                "the threshold must lie in [-1, 1], and block width and cell rows must be positive"
            )


def find_embedding_clusters(
    embeddings: DataFrame, config: SubspaceJoinConfig = SubspaceJoinConfig()
) -> DataFrame:
    """Cluster `embeddings` (vec_id, embedding) and return vec_id, n_links, component_id and kept for each row.

    n_links counts the other rows whose cosine similarity, computed in double precision, meets the threshold.
    component_id is the smallest vec_id in the connected component, and that row is marked as kept. Vectors that are
    null, empty or all zeros, or contain a null or non-finite value, never match; neither do vectors of different
    dimensions. Identical vectors are deduplicated before the join, but duplicate rows and rows with a null id are
    each counted and returned. Other columns are ignored.
    """
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select(
        "vec_id", when(_is_valid_vector(embedding), embedding).alias("vector")
    )
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    ).alias("digest")

    with workspace(embeddings.sparkSession) as store:
        by_vector = rows.dropna(subset="vector").groupBy(digest, "vector")
        deduplicated = by_vector.agg(
            count("*").alias("copies"), F.min("vec_id").alias("component_id")
        )
        vectors = store(deduplicated.withColumn("node", monotonically_increasing_id()))
        edges = store(
            _range_join(
                vectors.select("node", "copies", "vector"),
                config,
                "f4" if is_float32 else "f8",
            )
        )

        components = connected_components(
            edges.drop("links").mapInArrow(forests.contract, EDGES_SCHEMA), store
        )
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        clusters = with_component_min(
            vectors.drop("vector"), components, "component_id", store
        ).join(degrees, "node", "left")
        n_links = zeroifnull("links") + col("copies") - 1
        duplicates = store(
            clusters.filter(n_links > 0).select(
                "digest", n_links.alias("n_links"), "component_id"
            )
        )

        component_id = coalesce("component_id", "vec_id")
        return keep(
            lookup_join(
                rows.select("vec_id", digest), duplicates, "digest", "vec_id"
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _range_join(
    vectors: DataFrame, config: SubspaceJoinConfig, precision: str
) -> DataFrame:
    """For each cell and matched vector, return its number of matching rows in that cell and a connected node."""
    spark = vectors.sparkSession
    # Safe to collect: the number of distinct dimensions is bounded by the length of the longest vector.
    dim_counts = (
        vectors.groupBy(size("vector")).count().filter(col("count") > 1).collect()
    )
    partitioners = {
        dim: _fit_space(vectors, dim, num_vectors, config, precision)
        for dim, num_vectors in dim_counts
    }
    layouts = spark.sparkContext.broadcast(
        {dim: vars(p) for dim, p in partitioners.items()}
    )
    num_cells = sum(
        p.shares << len(levels) for p in partitioners.values() for levels in p.splits
    )

    cell_keys = ("dimension", "block", "shard")
    return (
        vectors.mapInArrow(
            lambda batches: subspaces.route(batches, layouts.value), _PAYLOAD_SCHEMA
        )
        .repartition(task_count(spark, num_cells, 1), *cell_keys)
        .sortWithinPartitions(*cell_keys, "visiting")
        .mapInArrow(
            lambda batches: subspaces.join_cells(batches, layouts.value),
            _EDGE_COUNTS_SCHEMA,
        )
    )


def _fit_space(
    vectors: DataFrame,
    dim: int,
    num_vectors: int,
    config: SubspaceJoinConfig,
    precision: str,
) -> subspaces.SubspacePartitioner:
    num_blocks = math.ceil(dim / config.block_width)
    rows_per_core = max(
        _ROWS_PER_CORE,
        num_vectors
        * num_blocks
        // vectors.sparkSession.sparkContext.defaultParallelism,
    )
    cell_rows = min(config.cell_rows, math.ceil(_VALUES_PER_CELL / dim), rows_per_core)
    max_leaves = max(1, config.sample_values // (dim * _SAMPLE_PER_LEAF))
    depth = min(
        (math.ceil(num_vectors / cell_rows) - 1).bit_length(),
        max_leaves.bit_length() - 1,
    )
    partitioner = subspaces.SubspacePartitioner(
        subspaces.random_rotation(dim, config.seed),
        config.block_width,
        config.threshold,
        precision,
        shares=math.ceil(num_vectors / (cell_rows << depth)),
        splits=[[] for _ in range(num_blocks)],
    )
    if depth:
        sample_size = _SAMPLE_PER_LEAF << depth
        sample = vectors.filter(
            (size("vector") == dim)
            & (pmod(xxhash64("vector"), num_vectors) < sample_size)
        )
        partitioner.fit(
            np.concatenate(
                [
                    partitioner.records(batch)
                    for batch in sample.limit(sample_size).toArrow().to_batches()
                ]
            ),
            depth,
        )
    return partitioner
