"""Connected and strongly connected components."""

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.graph.adjacency import (
    induced_subgraph_edges,
    in_and_out_degrees,
    relabel_by_min_node,
    reverse_edges,
    with_endpoint_values,
)
from crawlmill.graph.paths import follow_pointers, lowest_values, reachable
from crawlmill.relational import hint_hash_join, skew_aware_join
from crawlmill.workspace import (
    checkpoint,
    materialize,
    save_with_metrics,
    estimate_num_partitions,
    run_concurrently,
)

CORE = "core"
IN = "in"
OUT = "out"
OTHER = "other"


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find weakly connected components and return ``(node, group_id, group_size)``.

    Each node points to its smallest neighbour with a lower id, and the resulting trees are
    contracted. Every two iterations at least halve the number of nodes with edges, regardless of
    the graph's diameter. ``group_id`` is the minimum node id in the component.
    """
    labels = nodes.select("node", F.col("node").alias("label"))
    edges = _orient_high_to_low(edges, F.col("src"), F.col("dst"))
    while True:
        edges, metrics = save_with_metrics(materialize, edges, n_edges=F.count("*"))
        if not metrics["n_edges"]:
            return relabel_by_min_node(checkpoint(labels))
        n_partitions = estimate_num_partitions(edges.sparkSession, metrics["n_edges"])
        parents = edges.groupBy("src").agg(F.min("dst")).coalesce(n_partitions)
        roots = follow_pointers(parents).select("node", "target")
        labels = skew_aware_join(
            labels, roots.toDF("label", "root"), "label", "left"
        ).select("node", F.coalesce("root", "label").alias("label"))
        edges = _orient_high_to_low(
            with_endpoint_values(edges, hint_hash_join(roots), "left"),
            F.coalesce("src_value", "src"),
            F.coalesce("dst_value", "dst"),
        )
        edges = edges.distinct().coalesce(n_partitions)


def _orient_high_to_low(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges.filter(src != dst).select(
        F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")
    )


def bow_tie(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find strongly connected components (SCCs) and the bow-tie zones around the largest one.

    Expects materialized nodes and edges. Returns ``(node, group_id, group_size, zone)``, where
    ``group_id`` is the minimum node id in the SCC. The best-connected node is almost always in the
    largest SCC, so a forward and a backward search from that pivot identify both the SCC and the
    zones. No SCC spans multiple zones, which leaves few edges for the general algorithm.
    """
    best_connected = F.max_by("node", F.struct(F.least("n_in", "n_out"), "node"))
    pivot = in_and_out_degrees(edges).agg(best_connected).first()[0]
    zones = _assign_bow_tie_zones(pivot, nodes, edges)

    non_core = zones.filter(F.col("zone") != CORE)
    scc_labels = _label_strong_components(_filter_intra_group_edges(edges, non_core))
    label = F.when(F.col("zone") == CORE, F.lit(pivot)).otherwise(
        F.coalesce("label", "node")
    )
    labels = zones.join(scc_labels, "node", "left").select("node", label)
    components, metrics = save_with_metrics(
        checkpoint,
        relabel_by_min_node(checkpoint(labels)),
        core_id=F.min_by("group_id", F.struct(-F.col("group_size"), "group_id")),
        pivot_id=F.min(F.when(F.col("node") == F.lit(pivot), F.col("group_id"))),
    )
    if metrics["core_id"] != metrics["pivot_id"]:
        zones = _assign_bow_tie_zones(metrics["core_id"], nodes, edges)
    return components.join(zones, "node")


def _assign_bow_tie_zones(
    pivot: int | None, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    start = nodes.filter(F.col("node") == F.lit(pivot))
    downstream, upstream = run_concurrently(
        nodes.sparkSession,
        lambda: reachable(start, edges).withColumn("downstream", F.lit(True)),
        lambda: reachable(start, reverse_edges(edges)).withColumn(
            "upstream", F.lit(True)
        ),
    )
    zone = (
        F.when(F.col("upstream") & F.col("downstream"), CORE)
        .when(F.col("upstream"), IN)
        .when(F.col("downstream"), OUT)
        .otherwise(OTHER)
    )
    reachability = nodes.join(downstream, "node", "left").join(upstream, "node", "left")
    return checkpoint(reachability.select("node", zone.alias("zone")))


def _label_strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)``, labelling each SCC by one member. Omitted nodes are singletons.

    Each iteration re-ranks the nodes and finds every node's minimum-rank ancestor and descendant.
    If they are the same, the node belongs to that ancestor's SCC. Nodes with different pairs of
    minima cannot share an SCC, so edges between them are dropped.
    """
    label_dfs = [edges.limit(0).toDF("node", "label")]
    for iteration in count():
        edges, n_edges = _trim_sources_and_sinks(edges)
        if not n_edges:
            return reduce(DataFrame.union, label_dfs)
        # For a fixed seed, xxhash64 permutes the 64-bit integers, so ranks are unique.
        rank = F.xxhash64(F.lit(iteration), "node")
        endpoints = edges.select(
            F.explode(F.array("src", "dst")).alias("node")
        ).distinct()
        seeds = checkpoint(endpoints.withColumn("value", rank))
        ancestor_ranks, descendant_ranks = run_concurrently(
            edges.sparkSession,
            partial(lowest_values, seeds, edges),
            partial(lowest_values, seeds, reverse_edges(edges)),
        )
        min_ranks = checkpoint(
            ancestor_ranks.toDF("node", "above").join(
                descendant_ranks.toDF("node", "below"), "node"
            )
        )
        is_resolved = F.col("above") == F.col("below")
        label_dfs.append(
            relabel_by_min_node(
                min_ranks.filter(is_resolved).select("node", "above")
            ).drop("group_size")
        )
        unresolved = min_ranks.filter(~is_resolved).select(
            "node", F.struct("above", "below")
        )
        edges = _filter_intra_group_edges(edges, unresolved)


def _filter_intra_group_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    same_group = F.col("src_value") == F.col("dst_value")
    return (
        with_endpoint_values(edges, hint_hash_join(groups))
        .filter(same_group)
        .select("src", "dst")
    )


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Repeatedly drop source and sink edges until a pass removes under a third of all edges."""
    edges, metrics = save_with_metrics(materialize, edges, n_edges=F.count("*"))
    while metrics["n_edges"]:
        prev_metrics = metrics
        internal_nodes = hint_hash_join(
            in_and_out_degrees(edges).filter("n_in > 0 AND n_out > 0").select("node")
        )
        edges, metrics = save_with_metrics(
            materialize,
            induced_subgraph_edges(edges, internal_nodes),
            n_edges=F.count("*"),
        )
        if 3 * metrics["n_edges"] > 2 * prev_metrics["n_edges"]:
            break
    return edges, metrics["n_edges"]
