"""Distributed connected components over an edge list, without collecting edges to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from wickwatch.llm.kernels import forests
from wickwatch.llm.tables import Store
from wickwatch.operators.joins import lookup_join

EDGES_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Reduce `edges` (node, parent) to a star forest mapping each non-root node to its component's smallest node.

    Each iteration contracts the edges within each partition, then points every node at its grandparent (pointer
    jumping). Edges are partitioned by their larger endpoint to avoid skew on the root of a large component.
    """
    forest = store(_contract_edges(edges))
    while not _is_star_forest(forest):
        lookup = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        updated = forest.join(lookup, "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        forest = store(_contract_edges(updated))
    return forest


def with_component_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `root` column with each `node`'s component root. An isolated node is its own root."""
    return (
        nodes.join(components, "node", "left")
        .withColumn("root", coalesce("parent", "node"))
        .drop("parent")
    )


def with_component_min(
    nodes: DataFrame, components: DataFrame, column: str, store: Store
) -> DataFrame:
    """Replace `column` with its minimum over each node's component. Expects one row per `node`."""
    with_root = with_component_root(nodes, components)
    stats = with_root.groupBy("root").agg(
        F.min(column).alias("smallest"), count("*").alias("nodes")
    )
    min_values = store(stats.filter(col("nodes") > 1).drop("nodes"))
    joined = lookup_join(with_root, min_values, "root", "node")
    return joined.withColumn(column, coalesce("smallest", column)).drop(
        "root", "smallest"
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    return (
        oriented.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(forests.contract, EDGES_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return node_stats.filter((col("is_child") == 1) & (col("links") > 1)).count() == 0
