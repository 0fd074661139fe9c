"""Modularity-based community detection with a parallel Louvain method (Blondel et al. 2008).

Graphs are materialized ``(src, dst, weight)`` tables with every edge in both directions.
"""

from contextlib import nullcontext

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.graph.adjacency import (
    MAX_REBROADCAST_NODES,
    Adjacency,
    relabel_by_min_node,
    with_endpoint_values,
)
from crawlmill.graph.neighbourhoods import Neighbourhoods, should_use_blocks
from crawlmill.relational import hint_hash_join, skew_aware_join
from crawlmill.workspace import checkpoint, materialize, save_with_metrics


def louvain(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 0.005
) -> DataFrame:
    """Detect communities and return ``(node, group_id, group_size)`` for nodes with an edge.

    Nodes move between communities while modularity improves by at least ``min_gain``. Communities
    are then contracted into single nodes and the process repeats until a level gains less than
    ``min_gain``. A higher ``resolution`` gives smaller communities. ``group_id`` is the minimum
    node id in the community.
    """
    labels = None
    while True:
        communities, gain = _move_nodes(edges, resolution, min_gain)
        if labels is None:
            labels = communities
        else:
            merged = communities.toDF("community", "merged")
            labels = skew_aware_join(labels, merged, "community").select(
                "node", F.col("merged").alias("community")
            )
        if gain < min_gain:
            return relabel_by_min_node(checkpoint(labels))
        edges = materialize(
            with_endpoint_values(edges, hint_hash_join(communities))
            .groupBy(F.col("src_value").alias("src"), F.col("dst_value").alias("dst"))
            .agg(F.sum("weight").alias("weight"))
        )


def _move_nodes(
    edges: DataFrame, resolution: float, min_gain: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase, starting from singleton communities.

    Returns the best ``(node, community)`` assignment found and its modularity gain.
    """
    state, graph_stats = save_with_metrics(
        materialize,
        edges.groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("strength"), F.count("*").alias("degree"))
        .withColumn("community", F.col("node")),
        n_nodes=F.count("*"),
        max_degree=F.max("degree"),
        weight=F.sum("strength"),
    )
    best_assignment = state.select("node", "community")
    if not graph_stats["weight"]:
        return best_assignment, 0.0
    history = []
    # Zero-weight self-loops ensure that each node's current community is a candidate.
    edges_with_loops = edges.filter("src <> dst").union(
        state.selectExpr("node", "node", "0")
    )
    # The blockwise implementation only supports integers.
    if isinstance(graph_stats["weight"], int) and should_use_blocks(
        graph_stats["n_nodes"], graph_stats["max_degree"]
    ):
        graph_context = nullcontext(Neighbourhoods(edges_with_loops))
    else:
        graph_context = Adjacency(
            edges_with_loops,
            graph_stats["n_nodes"],
            max_broadcast=MAX_REBROADCAST_NODES,
        )
    state = state.drop("degree")
    with graph_context as graph:
        while len(history) < 3 or max(history) - max(history[:-2]) >= min_gain:
            choices, metrics = save_with_metrics(
                materialize,
                _choose_communities(
                    graph, state, resolution / graph_stats["weight"], len(history)
                ),
                affinity=F.sum("affinity"),
            )
            modularity = round(metrics["affinity"] / graph_stats["weight"], 9)
            if not history or modularity > max(history):
                best_assignment = state.select("node", "community")
            history.append(modularity)
            state = choices.select(
                "node", "strength", F.col("choice").alias("community")
            )
    return best_assignment, max(history) - history[0]


def _choose_communities(
    graph: Adjacency | Neighbourhoods, state: DataFrame, penalty: float, iteration: int
) -> DataFrame:
    """Compute each node's ``affinity`` to its current community and its next one (``choice``).

    Affinity is the edge weight to the other members minus the weight expected by chance. Its sum
    over all nodes is the modularity, up to constants. Because nodes move simultaneously, each
    iteration orders the communities by a newly seeded hash and allows moves in one direction only,
    which prevents two nodes from swapping communities.
    """
    candidates = _compute_community_weights(graph, state).selectExpr(
        "node",
        "strength",
        "option",
        "option = community AS stays",
        f"weight - {penalty}D * strength * (total - if(stays, strength, 0)) AS affinity",
        f"xxhash64({iteration}, option) <= xxhash64({iteration}, community) AS allowed",
    )
    return (
        candidates.filter("allowed")
        .groupBy("node", "strength")
        .agg(
            F.expr("max(if(stays, affinity, NULL)) AS affinity"),
            F.expr("max_by(option, (affinity, stays, option)) AS choice"),
        )
    )


def _compute_community_weights(
    graph: Adjacency | Neighbourhoods, state: DataFrame
) -> DataFrame:
    """Sum edge ``weight`` per node and candidate community (``option``).

    Each row also includes the node's state and the candidate's ``total`` strength.
    """

    def sum_weights(
        node_state: dict,
        neighbour_state: dict,
        node_idx: np.ndarray,
        weights: np.ndarray,
    ) -> dict:
        candidates, codes = np.unique(neighbour_state["community"], return_inverse=True)
        group_keys = node_idx.astype(np.int64) * len(candidates) + codes
        order = np.argsort(group_keys)
        group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        first_idx = order[group_starts]
        return {
            **{
                name: node_state[name][node_idx[first_idx]]
                for name in ("node", "strength", "community")
            },
            "option": neighbour_state["community"][first_idx],
            "total": neighbour_state["total"][first_idx],
            "weight": np.add.reduceat(weights[order], group_starts, dtype=np.int64),
        }

    totals = state.groupBy("community").agg(F.sum("strength").alias("total"))
    if isinstance(graph, Neighbourhoods):
        members = skew_aware_join(state, hint_hash_join(totals), "community")
        columns = ("node", "strength", "community", "option", "total", "weight")
        schema = ", ".join(f"{name} bigint" for name in columns)
        weights_df = graph.apply(members, ["community", "total"], sum_weights, schema)
        id_type = state.schema["node"].dataType
        return weights_df.withColumns(
            {n: weights_df[n].cast(id_type) for n in ("node", "community", "option")}
        )
    weights_df = (
        graph.send(
            skew_aware_join(state.drop("strength"), graph.lookup(totals), "community")
        )
        .groupBy("dst", "community", "total")
        .sum("weight")
        .toDF("node", "option", "total", "weight")
    )
    return skew_aware_join(weights_df, graph.lookup(state), "node")
