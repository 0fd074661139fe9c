"""A block-partitioned symmetric graph for iterations that aggregate over all neighbours.

Nodes are hash-partitioned into *blocks*, each materialized once with the edges of its nodes. In
each iteration, a block sends every block the state of the nodes that have a neighbour there,
deduplicated and in a precomputed order. Edges and ids are not reshuffled, and nothing is broadcast.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import hash_bucket
from crawlmill.graph.adjacency import MAX_REBROADCAST_NODES
from crawlmill.graph.ranking import BLOCK_SIZE, cogroup_by_block
from crawlmill.workspace import (
    HUGE_ROWS,
    materialize_bucketed,
    estimate_num_partitions,
    get_shuffle_partitions,
)

# All edges of a node must fit in one block. Higher degrees require the sharding in `Adjacency`.
MAX_DEGREE = 2 * BLOCK_SIZE

# For each edge, ``owners`` indexes the local source node and ``slots`` the received neighbour state.
BLOCK = (
    "block int, owners array<int>, slots array<int>, exports array<int>, bounds array<int>, "
    "weights array<{weight}>"
)


def should_use_blocks(n_nodes: int, max_degree: int | None) -> bool:
    """Return whether the state is too large to broadcast and each node's edges fit in a block."""
    return n_nodes > MAX_REBROADCAST_NODES and max_degree <= MAX_DEGREE


class Neighbourhoods:
    """Materialized ``(src, dst)`` edges partitioned into blocks. ``weight`` defaults to 1."""

    def __init__(self, edges: DataFrame):
        spark, n_edges = edges.sparkSession, edges.count()
        min_blocks = min(
            estimate_num_partitions(spark, n_edges),
            spark.sparkContext.defaultParallelism,
        )
        self._n_blocks = n_blocks = max(math.ceil(n_edges / BLOCK_SIZE), min_blocks)

        def pack_block(block_edges: pa.Table) -> pa.Table:
            src, dst, dst_blocks = (
                block_edges[name].to_numpy() for name in ("src", "dst", "home")
            )
            nodes, owners = np.unique(src, return_inverse=True)
            _, first_indices, slots = np.unique(
                dst, return_index=True, return_inverse=True
            )
            export_keys, _ = np.unique(
                dst_blocks.astype(np.int64) * len(nodes) + owners, return_counts=True
            )
            indices = {
                "owners": owners,
                "slots": np.argsort(
                    np.argsort(dst_blocks[first_indices], kind="stable")
                )[slots],
                "exports": export_keys % len(nodes),
                "bounds": np.searchsorted(
                    export_keys // len(nodes), np.arange(n_blocks + 1)
                ),
            }
            arrays = {name: values.astype(np.int32) for name, values in indices.items()}
            arrays["weights"] = block_edges["weight"].to_numpy()
            row = {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
            return pa.table({"block": block_edges["block"][:1], **row})

        src_block, dst_block = (
            hash_bucket(endpoint, n_blocks) for endpoint in ("src", "dst")
        )
        weight = (
            F.col("weight") if "weight" in edges.columns else F.lit(1).alias("weight")
        )
        keyed_edges = edges.select(
            src_block.alias("block"), "src", "dst", dst_block.alias("home"), weight
        )
        schema = BLOCK.format(
            weight=keyed_edges.schema["weight"].dataType.simpleString()
        )
        # An explicit partition count stops AQE from coalescing many blocks into one task.
        groups = keyed_edges.repartition(
            max(get_shuffle_partitions(spark), n_blocks), "block"
        ).groupBy("block")
        self._blocks = materialize_bucketed(
            groups.applyInArrow(pack_block, schema), "block", HUGE_ROWS
        )

    def apply(
        self,
        state: DataFrame,
        message_cols: Sequence[str],
        step_fn: Callable,
        schema: str,
        iterations: int = 1,
    ) -> DataFrame:
        """Run ``step_fn(local_state, neighbour_state, owners, weights)`` on each block.

        ``state`` has one row of integers for every ``node`` with an edge, and ``local_state`` holds
        its columns for the block's nodes. The other arguments have one entry per edge: the
        destination's ``message_cols``, the source's index in ``local_state``, and the weight.

        Returns the columns produced by ``step_fn``, which must be the next state when running
        multiple ``iterations``.
        """
        state_cols = state.columns
        n_blocks = self._n_blocks
        message_schema = "block int, sender int, " + ", ".join(
            f"{name} binary" for name in state_cols
        )

        def get_arrays(block: pa.Table, *columns: str) -> list[np.ndarray]:
            return [block[name][0].values.to_numpy() for name in columns]

        def encode(values: np.ndarray) -> bytes:
            return pa.compress(values.astype(np.int64).tobytes(), "zstd", asbytes=True)

        def decode(payload: pa.Scalar) -> np.ndarray:
            return np.frombuffer(
                pa.input_stream(payload.as_buffer(), "zstd").read(), np.int64
            )

        def build_messages(
            block: pa.Table, local_state: dict[str, np.ndarray]
        ) -> pa.Table:
            # Each block sends its full state to itself as sender -1, which sorts first.
            exports, bounds = get_arrays(block, "exports", "bounds")
            block_id = block["block"][0].as_py()
            export_indices = np.split(exports, bounds[1:-1])
            columns = {
                "block": pa.array([block_id, *range(n_blocks)], pa.int32()),
                "sender": pa.array([-1, *[block_id] * n_blocks], pa.int32()),
            }
            for name in state_cols:
                payloads = [
                    encode(local_state[name][idx]) if name in message_cols else None
                    for idx in export_indices
                ]
                columns[name] = pa.array(
                    [encode(local_state[name]), *payloads], pa.binary()
                )
            return pa.table(columns)

        def run_step(block: pa.Table, inbox: pa.Table) -> dict[str, np.ndarray]:
            inbox = inbox.sort_by("sender")
            owners, slots, weights = get_arrays(block, "owners", "slots", "weights")
            neighbour_state = {
                name: np.concatenate([*map(decode, inbox[name][1:])])[slots]
                for name in message_cols
            }
            return step_fn(
                {name: decode(inbox[name][0]) for name in state_cols},
                neighbour_state,
                owners,
                weights,
            )

        def build_initial_messages(block: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("node")
            return build_messages(
                block, {name: rows[name].to_numpy() for name in state_cols}
            )

        def run_iteration(block: pa.Table, inbox: pa.Table) -> pa.Table:
            return build_messages(block, run_step(block, inbox))

        def run_final_iteration(block: pa.Table, inbox: pa.Table) -> pa.Table:
            return pa.table(run_step(block, inbox))

        keyed_state = state.withColumn("block", hash_bucket("node", n_blocks))
        messages = cogroup_by_block(
            self._blocks["block", "exports", "bounds"],
            keyed_state,
            build_initial_messages,
            message_schema,
        )
        for _ in range(iterations - 1):
            messages = cogroup_by_block(
                self._blocks, messages, run_iteration, message_schema
            )
        return cogroup_by_block(
            self._blocks.drop("exports", "bounds"),
            messages,
            run_final_iteration,
            schema,
        )
