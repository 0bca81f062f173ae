"""Connected components using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.joins import skew_join_lookup
from tallyward.llm.storage import Store


def connected_components(edges: DataFrame, persist: Store) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `component`, identified by its smallest node.

    Each node takes its smallest lower-valued neighbour as its parent. Both endpoints of every edge are then replaced
    by their parents, and parent edges become grandparent edges (Liu and Tarjan, 2019). Each iteration halves path
    lengths, never increases the edge count, and is materialized with `persist`. Parents are computed with partial
    aggregation and attached with a skew join, so nodes may have any degree.

    Edges are undirected. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    src, dst = F.col("one"), F.col("other")
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    edges = persist(
        edges.toDF("one", "other").filter(src != dst).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        parents = persist(edges.groupBy("high").agg(F.min("low").alias("parent")))
        edges = skew_join_lookup(edges, parents, "high")
        edges = skew_join_lookup(edges, parents.toDF("low", "low_parent"), "low")
        rewired_edges = edges.select(
            F.when(F.col("low") == F.col("parent"), F.col("high"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("low_parent", "low").alias("other"),
        )
        edges = persist(rewired_edges.filter(src != dst).select(*endpoints).distinct())
    return edges.toDF("node", "component")


def with_component(df: DataFrame, components: DataFrame, node_column: str) -> DataFrame:
    """Add a `component` column, defaulting to the node itself when it is missing from `components`."""
    labelled = skew_join_lookup(
        df, components.toDF(node_column, "component"), node_column
    )
    return labelled.withColumn("component", F.coalesce("component", node_column))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0
