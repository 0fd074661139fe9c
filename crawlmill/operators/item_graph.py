"""Structural analysis of the projected item graph, whose edges are pairs with minimum support."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.graph.communities import louvain
from crawlmill.graph.components import connected_components
from crawlmill.graph.density import core_numbers, triangle_counts
from crawlmill.operators.projection import (
    to_bidirectional_edges,
    holdings,
    item_pairs,
    project_item_pairs,
)
from crawlmill.workspace import materialize


def item_edges(incidence: DataFrame, min_support: int) -> DataFrame:
    """Return bidirectional ``(src, dst, weight)`` item graph edges, materialized for reuse."""
    return to_bidirectional_edges(materialize(item_pairs(incidence, min_support)))


def item_triangles(incidence: DataFrame, min_support: int = 2) -> DataFrame:
    """Compute the degree, triangle count and clustering coefficient of each non-isolated item."""
    degree = F.col("degree").cast("double")
    clustering = F.when(degree > 1, 2 * F.col("n_triangles") / (degree * (degree - 1)))
    return (
        triangle_counts(item_edges(incidence, min_support))
        .withColumnRenamed("node", "item")
        .withColumn("clustering", clustering.otherwise(0.0))
    )


def item_core_numbers(incidence: DataFrame, min_support: int = 2) -> DataFrame:
    """Compute each non-isolated item's core number: the largest k whose k-core contains it."""
    edges = item_edges(incidence, min_support).drop("weight")
    return core_numbers(edges).withColumnRenamed("node", "item")


def item_components(incidence: DataFrame, min_support: int = 5) -> DataFrame:
    """Assign every item to a connected component, identified by its lowest item.

    Any items that a single key connects on its own are also connected to that key's most frequent
    item, so one leader per key preserves connectivity.
    """
    nodes = incidence.select(F.col("item").alias("node")).distinct()
    pairs = project_item_pairs(
        materialize(holdings(incidence)), min_support, n_leaders=1
    )
    edges = pairs.toDF("src", "dst", "weight")
    return connected_components(nodes, edges).toDF(
        "item", "component_id", "component_size"
    )


def item_communities(
    incidence: DataFrame, min_support: int = 2, resolution: float = 1.0
) -> DataFrame:
    """Assign every item to a Louvain community, identified by its lowest item.

    Isolated items form singleton communities.
    """
    communities = louvain(item_edges(incidence, min_support), resolution)
    return (
        incidence.select("item")
        .distinct()
        .join(communities.withColumnRenamed("node", "item"), "item", "left")
        .select(
            "item",
            F.coalesce("group_id", "item").alias("community_id"),
            F.coalesce("group_size", F.lit(1)).alias("community_size"),
        )
    )
