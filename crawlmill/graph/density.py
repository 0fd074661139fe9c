"""Triangle counts and k-cores of an undirected graph, stored with every edge in both directions."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlmill.graph.adjacency import (
    MAX_REBROADCAST_NODES,
    Adjacency,
    out_degrees,
    with_endpoint_values,
)
from crawlmill.graph.neighbourhoods import Neighbourhoods, should_use_blocks
from crawlmill.relational import hint_hash_join, skew_aware_join
from crawlmill.workspace import (
    checkpoint,
    materialize,
    save_with_metrics,
    estimate_num_partitions,
)

ITERATIONS_PER_PHASE = 8


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, n_triangles)`` for every node with an edge.

    Edges are oriented from the lower-degree to the higher-degree endpoint. This keeps the adjacency
    lists of hubs short and bounds every list by the square root of the edge table's row count. Each
    triangle is found once, by intersecting the lists of its two lowest-ranked nodes.
    """
    degrees = materialize(out_degrees(edges))
    is_low_to_high = F.array("src_value", "src") < F.array("dst_value", "dst")
    adjacency_lists, metrics = save_with_metrics(
        checkpoint,
        with_endpoint_values(edges, degrees)
        .filter(is_low_to_high)
        .groupBy("src")
        .agg(F.collect_list("dst").alias("src_list")),
        n_probes=F.sum(F.pow(F.size("src_list"), 2)),
    )
    repartitioned = adjacency_lists.repartition(
        estimate_num_partitions(edges.sparkSession, metrics["n_probes"] or 0), "src"
    )
    triangles = skew_aware_join(
        repartitioned.withColumn("dst", F.explode("src_list")),
        adjacency_lists.toDF("dst", "dst_list"),
        "dst",
    ).select("src", "dst", F.array_intersect("src_list", "dst_list").alias("apexes"))
    triangle_nodes = triangles.select(
        F.posexplode(F.concat(F.array("src", "dst"), "apexes")).alias(
            "position", "node"
        ),
        F.size("apexes").alias("n_apexes"),
    )
    contribution = F.when(F.col("position") < 2, F.col("n_apexes")).otherwise(1)
    counts = triangle_nodes.groupBy("node").agg(
        F.sum(contribution).alias("n_triangles")
    )
    return degrees.join(counts, "node", "left").fillna({"n_triangles": 0})


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, core_number)`` for every node with an edge.

    Each node's upper bound starts at its degree and is repeatedly replaced by the h-index of its
    neighbours' bounds, converging to the core number (Montresor, De Pellegrini and Miorandi 2013).
    A node is recomputed only when a neighbour's bound has just dropped below its own. Later updates
    stay within the range of the current ones, so nodes outside it are pruned between phases.
    """
    degrees, graph_stats = save_with_metrics(
        materialize,
        out_degrees(edges),
        n_nodes=F.count("*"),
        max_degree=F.max("degree"),
    )
    if should_use_blocks(**graph_stats):
        return _compute_cores_blockwise(Neighbourhoods(edges), degrees)
    state = degrees.selectExpr(
        "node", "degree AS bound", f"bigint({graph_stats['n_nodes']}) AS before"
    )
    bound = F.col("bound")
    prev_bound = F.col("before")
    converged_dfs = []
    has_decreased = bound < prev_bound
    range_aggs = {
        "low": F.min(F.when(has_decreased, bound)),
        "high": F.max(F.when(has_decreased, prev_bound)),
    }
    while True:
        with Adjacency(
            edges, graph_stats["n_nodes"], max_broadcast=MAX_REBROADCAST_NODES
        ) as graph:
            for _ in range(ITERATIONS_PER_PHASE):
                state, update_range = save_with_metrics(
                    materialize, _tighten_core_bounds(graph, state), **range_aggs
                )
                if update_range["low"] is None:
                    bounds = reduce(DataFrame.union, converged_dfs, state)
                    cores = bounds.selectExpr("node", "int(bound) core_number")
                    return degrees.join(hint_hash_join(cores), "node")
        is_active = bound.between(update_range["low"] + 1, update_range["high"])
        senders = state.filter(has_decreased | is_active).selectExpr("node AS src")
        edges = materialize(
            skew_aware_join(edges, graph.lookup(senders), "src", "left_semi")
        )
        endpoints = edges.select(
            F.explode(F.array("src", "dst")).alias("node")
        ).distinct()
        endpoints = graph.lookup(materialize(endpoints))
        converged_dfs.append(state.join(endpoints, "node", "left_anti"))
        state, graph_stats = save_with_metrics(
            materialize, state.join(endpoints, "node"), n_nodes=F.count("*")
        )


def _compute_cores_blockwise(graph: Neighbourhoods, degrees: DataFrame) -> DataFrame:
    """Compute core numbers when the state is too large to broadcast.

    Runs the same h-index updates as `core_numbers`, with one small shuffle per iteration.
    """

    def update_bounds(
        node_state: dict, neighbour_state: dict, node_idx: np.ndarray, _: np.ndarray
    ) -> dict:
        # Build a histogram of neighbour bounds per node, with bins from its own bound down to 0.
        bound = node_state["bound"]
        bins_per_node = node_state["bound"] + 1
        last_bins = np.cumsum(bins_per_node) - 1
        first_bins = last_bins - bound
        n_bins = bins_per_node.sum()
        bins = last_bins[node_idx] - np.minimum(
            neighbour_state["bound"], bound[node_idx]
        )
        counts = np.bincount(bins, minlength=n_bins)
        cum_counts = np.cumsum(counts)
        n_at_least = cum_counts - np.repeat(
            cum_counts[first_bins] - counts[first_bins], bins_per_node
        )
        bin_values = np.repeat(last_bins, bins_per_node) - np.arange(n_bins)
        h_index = np.maximum.reduceat(np.minimum(bin_values, n_at_least), first_bins)
        return {**node_state, "bound": h_index, "fall": bound - h_index}

    state = degrees.selectExpr("node", "degree", "degree AS bound", "0L AS fall")
    schema = state.schema.toDDL()
    while True:
        updated_state = graph.apply(
            state, ["bound"], update_bounds, schema, ITERATIONS_PER_PHASE
        )
        state, metrics = save_with_metrics(
            materialize, updated_state, fall=F.max("fall")
        )
        if not metrics["fall"]:
            return state.selectExpr("node", "degree", "int(bound) AS core_number")


def _tighten_core_bounds(graph: Adjacency, state: DataFrame) -> DataFrame:
    """Run one h-index update, using a histogram to keep window partitions small even for hubs."""
    neighbour_updates = (
        graph.send(state.filter("bound < before"))
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min("bound").alias("low"), F.max("before").alias("high"))
    )
    active_nodes = state.join(graph.lookup(neighbour_updates), "node").filter(
        "low < bound AND bound <= high"
    )
    active_edges = graph.send(active_nodes.selectExpr("node", "bound AS own"))
    descending_window = Window.partitionBy("node").orderBy(F.desc("value"))
    h_indices = (
        skew_aware_join(
            active_edges, graph.lookup(state.selectExpr("node AS dst", "bound")), "dst"
        )
        .groupBy(F.col("src").alias("node"), F.least("own", "bound").alias("value"))
        .count()
        .select(
            "node",
            F.least("value", F.sum("count").over(descending_window)).alias("index"),
        )
        .groupBy("node")
        .agg(F.max("index").alias("index"))
    )
    return state.join(graph.lookup(h_indices), "node", "left").selectExpr(
        "node", "coalesce(index, bound) AS bound", "bound AS before"
    )
