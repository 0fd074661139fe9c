"""Block-partitioned PageRank.

Nodes are hash-partitioned into *blocks*, each materialized once with its outgoing edges. In each
iteration, a block sends every block one *message* with the rank contributions to that block's
nodes, summed per node and in a precomputed order, so edges and ids are not reshuffled.

A *hub* is a node whose out-degree exceeds the block size. Its edges are partitioned by destination
instead, and its per-edge contribution is included in the messages sent by its own block.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import hash_bucket
from crawlmill.graph.adjacency import out_degrees
from crawlmill.workspace import (
    HUGE_ROWS,
    checkpoint,
    materialize_bucketed,
    estimate_num_partitions,
    get_shuffle_partitions,
)

# Approximate maximum number of nodes and edges per block.
BLOCK_SIZE = 2_000_000

# Limits how many iterations must be recomputed after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 5

# For each edge, ``sources`` indexes the block's ``nodes`` and ``slots`` its flattened ``targets``.
BLOCK_SCHEMA = (
    "block int, nodes array<bigint>, degrees array<bigint>, sources array<int>, slots array<int>, "
    "bounds array<int>, hubs array<int>, hub_targets array<int>, targets array<array<bigint>>"
)
MESSAGE_SCHEMA = "block int, sender int, flows array<double>, dangling double, hub_shares map<int,double>"


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of power iterations. Scores sum to 1.

    Both inputs must be materialized, and every edge endpoint must be in ``nodes``. A score is the
    sum of incoming contributions plus a uniform base, which includes the redistributed scores of
    dangling nodes (those without outgoing edges).
    """
    spark, n_nodes = nodes.sparkSession, nodes.count()
    if not n_nodes or iterations < 1:
        return nodes.select("node", F.lit(1 / max(n_nodes, 1)).alias("score"))
    graph_size = n_nodes + edges.count()
    min_blocks = min(
        estimate_num_partitions(spark, graph_size),
        spark.sparkContext.defaultParallelism,
    )
    n_blocks = max(math.ceil(graph_size / block_size), min_blocks)
    # Safe to collect: there are fewer hubs than blocks.
    hubs = sorted(out_degrees(edges).filter(F.col("degree") > block_size).collect())
    hub_ids, hub_degrees = np.array(hubs, np.int64).reshape(-1, 2).T
    blocks = _blocks(nodes, edges, n_blocks, hub_ids, hub_degrees)

    def flatten(table: pa.Table, column: str) -> np.ndarray:
        return table[column].combine_chunks().flatten().to_numpy()

    def compute_scores(block: pa.Table, inbox: pa.Table) -> np.ndarray:
        n_local = len(flatten(block, "nodes"))
        if not inbox.num_rows:
            return np.full(n_local, 1 / n_nodes)
        inbox = inbox.sort_by("sender")
        hub_shares = sorted(
            pair for pairs in inbox["hub_shares"].to_pylist() for pair in pairs
        )
        hub_contribs = np.array([share for _, share in hub_shares])[
            flatten(block, "hubs")
        ]
        contribs = np.bincount(
            flatten(block, "receivers"), flatten(inbox, "flows"), n_local
        )
        contribs = contribs + np.bincount(
            flatten(block, "hub_targets"), hub_contribs, n_local
        )
        dangling_mass = inbox["dangling"].to_numpy().sum()
        return (1 - damping + damping * dangling_mass) / n_nodes + damping * contribs

    def build_messages(block: pa.Table, inbox: pa.Table) -> pa.Table:
        node_ids = flatten(block, "nodes")
        degrees = flatten(block, "degrees")
        scores = compute_scores(block, inbox)
        shares = scores / np.maximum(degrees, 1)
        contribs = np.bincount(
            flatten(block, "slots"), shares[flatten(block, "sources")]
        ).astype(float)
        is_hub = np.isin(node_ids, hub_ids)
        hub_shares = list(
            zip(np.searchsorted(hub_ids, node_ids[is_hub]), shares[is_hub])
        )
        return pa.table(
            {
                "block": np.arange(n_blocks, dtype=np.int32),
                "sender": pa.repeat(block["block"][0], n_blocks),
                "flows": pa.ListArray.from_arrays(flatten(block, "bounds"), contribs),
                "dangling": np.full(n_blocks, scores[degrees == 0].sum()),
                "hub_shares": pa.array(
                    [hub_shares] * n_blocks, pa.map_(pa.int32(), pa.float64())
                ),
            }
        )

    def build_result(block: pa.Table, inbox: pa.Table) -> pa.Table:
        return pa.table(
            {"node": flatten(block, "nodes"), "score": compute_scores(block, inbox)}
        )

    messages = blocks.select("block").limit(0)
    for iteration in range(1, iterations + 1):
        messages = cogroup_by_block(blocks, messages, build_messages, MESSAGE_SCHEMA)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            messages = checkpoint(messages)
    return checkpoint(
        cogroup_by_block(blocks, messages, build_result, "node bigint, score double")
    )


def _blocks(
    nodes: DataFrame,
    edges: DataFrame,
    n_blocks: int,
    hub_ids: np.ndarray,
    hub_degrees: np.ndarray,
) -> DataFrame:
    """Build one row per block; ``receivers`` maps incoming contributions to local node indices."""

    def pack_block(block_nodes: pa.Table, block_edges: pa.Table) -> pa.Table:
        node_ids = np.sort(block_nodes["node"].to_numpy())
        src, dst, dst_blocks = (
            block_edges[name].to_numpy() for name in ("src", "dst", "dst_block")
        )
        from_hub = np.isin(src, hub_ids)
        indices = {
            "hubs": np.searchsorted(hub_ids, src[from_hub]),
            "hub_targets": np.searchsorted(node_ids, dst[from_hub]),
            "sources": np.searchsorted(node_ids, src[~from_hub]),
        }
        targets, first_indices, slots = np.unique(
            dst[~from_hub], return_index=True, return_inverse=True
        )
        target_blocks = dst_blocks[~from_hub][first_indices]
        order = np.argsort(target_blocks, kind="stable")
        indices["slots"] = np.argsort(order)[slots]
        indices["bounds"] = np.searchsorted(
            target_blocks[order], np.arange(n_blocks + 1)
        )
        degrees = np.bincount(indices["sources"], minlength=len(node_ids))
        degrees[np.isin(node_ids, hub_ids)] = hub_degrees[np.isin(hub_ids, node_ids)]
        arrays = {name: values.astype(np.int32) for name, values in indices.items()}
        arrays["targets"] = pa.ListArray.from_arrays(arrays["bounds"], targets[order])
        arrays.update(nodes=node_ids, degrees=degrees)
        row = {
            name: pa.ListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
        return pa.table({"block": block_nodes["block"][:1], **row})

    def locate_receivers(block: pa.Table, inbox: pa.Table) -> pa.Table:
        targets = (
            inbox.sort_by("sender")["targets"].combine_chunks().flatten().to_numpy()
        )
        indices = np.searchsorted(block["nodes"][0].values.to_numpy(), targets).astype(
            np.int32
        )
        receivers = pa.ListArray.from_arrays([0, len(indices)], indices)
        return pa.table({"block": block["block"], "receivers": receivers})

    node, src, dst = (F.col(name).cast("bigint") for name in ("node", "src", "dst"))
    partition_key = F.when(src.isin(hub_ids.tolist()), dst).otherwise(src)
    keyed_nodes = nodes.select(hash_bucket(node, n_blocks), node).toDF("block", "node")
    keyed_edges = edges.select(
        hash_bucket(partition_key, n_blocks), src, dst, hash_bucket(dst, n_blocks)
    )
    # An explicit partition count stops AQE from coalescing many blocks into one task.
    n_partitions = max(get_shuffle_partitions(nodes.sparkSession), n_blocks)
    keyed_edges = keyed_edges.toDF("block", "src", "dst", "dst_block").repartition(
        n_partitions, "block"
    )
    packed = materialize_bucketed(
        cogroup_by_block(keyed_nodes, keyed_edges, pack_block, BLOCK_SCHEMA),
        "block",
        HUGE_ROWS,
    )
    routes = packed.select("block", F.posexplode("targets")).toDF(
        "sender", "block", "targets"
    )
    receiver_indices = cogroup_by_block(
        packed.select("block", "nodes"),
        routes,
        locate_receivers,
        "block int, receivers array<int>",
    )
    receivers = materialize_bucketed(receiver_indices, "block", HUGE_ROWS)
    return packed.drop("targets").join(receivers.hint("merge"), "block")


def cogroup_by_block(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``func`` to each pair of Arrow tables."""
    # Re-alias the columns to avoid ambiguous references when one side derives from the other.
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (left, right))
    return left.cogroup(right).applyInArrow(func, schema)
