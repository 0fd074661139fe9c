"""Graph traversal to any depth, in far fewer iterations than the length of the longest path."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.graph.adjacency import Adjacency
from crawlmill.relational import hint_hash_join, skew_aware_join, top_per_group
from crawlmill.workspace import (
    checkpoint,
    materialize,
    save_with_metrics,
    estimate_num_partitions,
)

# Number of relaxation steps before settled nodes are pruned from the graph.
STEPS_PER_PHASE = 8

# Per-node limits on the outgoing edges used to build shortcuts, and on the shortcuts per level.
MAX_ONWARD_EDGES, MAX_SHORTCUTS = 32, 4

# Number of shortcut levels added in each additional phase, with one extra step per level.
LEVELS_PER_PHASE = 7


def hop_counts(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, value)`` with each reachable node's minimum hop count from ``sources``."""
    return lowest_values(sources.withColumn("value", F.lit(0)), edges, edge_length=1)


def reachable(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``sources``, including the sources themselves."""
    return lowest_values(sources.withColumn("value", F.lit(0)), edges).select("node")


def lowest_values(
    seeds: DataFrame, edges: DataFrame, edge_length: int = 0
) -> DataFrame:
    """Propagate ``(node, value)`` seeds along materialized edges, keeping the minimum per node.

    Each edge adds ``edge_length`` to a value. Only nodes that improved in the previous step send
    messages. Between phases, nodes that no pending message can improve are pruned. If the search
    has not converged after two phases, the remaining graph contains long chains such as paginated
    lists, and shortcut edges are added along them.
    """
    edges = edges.select(
        "src", "dst", F.lit(edge_length).cast("bigint").alias("length")
    )
    state = seeds.select(
        "node", F.col("value").cast("bigint"), F.lit(True).alias("improved")
    )
    min_frontier_value = F.min(F.when(F.col("improved"), F.col("value")))
    settled_dfs, shortcuts = [], ()
    for phase in count():
        n_nodes = state.select("node").union(edges.select("dst")).distinct().count()
        with Adjacency(edges, n_nodes) as graph:
            for _ in range(STEPS_PER_PHASE + (LEVELS_PER_PHASE if shortcuts else 0)):
                state, metrics = save_with_metrics(
                    checkpoint, _relax(graph, state), floor=min_frontier_value
                )
                if metrics["floor"] is None:
                    return reduce(DataFrame.union, [*settled_dfs, state]).select(
                        "node", "value"
                    )
        is_final = F.col("value") <= metrics["floor"]
        is_settled = is_final & ~F.col("improved")
        prune = partial(
            _prune_edges, src=state.filter(is_settled), dst=state.filter(is_final)
        )
        if phase == 1:
            shortcuts = _build_shortcut_levels(prune(edges))
        edges = prune(
            reduce(DataFrame.union, islice(shortcuts, LEVELS_PER_PHASE), edges)
        )
        settled_dfs.append(state.filter(is_settled))
        state = state.filter(~is_settled)


def _prune_edges(edges: DataFrame, **closed: DataFrame) -> DataFrame:
    for endpoint, nodes in closed.items():
        closed_nodes = hint_hash_join(nodes.select(F.col("node").alias(endpoint)))
        edges = skew_aware_join(edges, closed_nodes, endpoint, "left_anti")
    return materialize(edges.select("src", "dst", "length"))


def _relax(graph: Adjacency, state: DataFrame) -> DataFrame:
    candidates = graph.send(state.filter("improved")).selectExpr(
        "dst", "NULL", "value + length"
    )
    return (
        state.selectExpr("node", "value", "NULL AS offer")
        .union(candidates)
        .groupBy("node")
        .agg(
            F.expr("least(min(value), min(offer)) AS value"),
            F.expr("coalesce(min(offer) < min(value), min(value) IS NULL) AS improved"),
        )
    )


def _build_shortcut_levels(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield levels of shortcut edges spanning 2, 4, 8, ... hops, with a few per node in each.

    A shortcut has the length of the path it represents and the original edges are retained, so
    shortcuts speed up convergence without changing the result. Each node keeps the shortcuts with
    the fewest underlying paths, which in a paginated list are the ones that reach farthest.
    """
    level_edges = edges
    while True:
        sampled_edges = top_per_group(
            level_edges, "src", [F.xxhash64("src", "dst")], MAX_ONWARD_EDGES
        )
        second_hops = sampled_edges.selectExpr("src AS node", "dst", "length AS b")
        candidates = (
            skew_aware_join(level_edges.toDF("src", "node", "a"), second_hops, "node")
            .filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst")
            .agg(
                F.min(F.col("a") + F.col("b")).alias("length"),
                F.count("*").alias("n_paths"),
            )
            .join(level_edges, ["src", "dst"], "left_anti")
        )
        shortcuts = top_per_group(
            candidates, "src", ["n_paths", F.xxhash64("src", "dst")], MAX_SHORTCUTS
        )
        level_edges, metrics = save_with_metrics(
            materialize, shortcuts.select(*edges.columns), n=F.count("*")
        )
        if not metrics["n"]:
            return
        yield level_edges


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node, given a two-column table of one successor per node.

    Returns ``(node, target, n_hops, arrived)``; ``arrived`` is false for paths that enter a cycle.
    Pointer jumping doubles the distance covered in each iteration. Once an iteration resolves no
    new path, no later one can.
    """
    paths = pointers.toDF("node", "target").withColumns(
        {"n_hops": F.lit(1).cast("bigint"), "arrived": F.lit(False)}
    )
    n_unresolved = F.count_if(~F.col("arrived"))
    paths, prev_metrics = save_with_metrics(materialize, paths, n_open=n_unresolved)
    n_partitions = estimate_num_partitions(paths.sparkSession, prev_metrics["n_open"])
    while prev_metrics["n_open"]:
        successors = paths.toDF("target", "next_target", "next_hops", "next_arrived")
        extended = skew_aware_join(
            paths.filter("NOT arrived"), successors, "target", "left"
        ).selectExpr(
            "node",
            "coalesce(next_target, target)",
            "n_hops + coalesce(next_hops, 0)",
            "coalesce(next_arrived, true)",
        )
        paths = (
            paths.filter("arrived")
            .coalesce(n_partitions)
            .union(extended.coalesce(n_partitions))
        )
        paths, metrics = save_with_metrics(materialize, paths, n_open=n_unresolved)
        if metrics == prev_metrics:
            break
        prev_metrics = metrics
    return paths
