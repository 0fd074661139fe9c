"""Test k-core decomposition when the per-node bounds are too large to broadcast."""

import random
from itertools import combinations, pairwise

from crawlmill.graph import neighbourhoods
from crawlmill.graph.adjacency import reverse_edges
from crawlmill.graph.density import core_numbers
from crawlmill.workspace import materialize
from tests import brute_force
from tests.support import assert_rows_equal, executed_plans, make_df


def test_blockwise_core_numbers_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "MAX_REBROADCAST_NODES", 0)
    monkeypatch.setattr(neighbourhoods, "BLOCK_SIZE", 60)
    pairs = random.Random(5).sample(list(combinations(range(-1, 40), 2)), 130)
    pairs += [*pairwise(range(39, 51)), (0, 2**40)]
    edges = make_df(spark, "src bigint, dst bigint", pairs + brute_force.reverse(pairs))
    assert_rows_equal(core_numbers(edges), brute_force.core_numbers(pairs))


def test_iterations_on_large_graph_do_not_broadcast_bounds(spark):
    path_edges = (
        spark.range(30_000)
        .filter("id % 3 > 0")
        .selectExpr("id AS src", "id - 1 AS dst")
    )
    edges = materialize(path_edges.union(reverse_edges(path_edges)))
    with executed_plans(spark) as plans:
        cores = core_numbers(edges)
    assert_rows_equal(
        cores.groupBy("degree", "core_number").count(), [(1, 1, 20_000), (2, 1, 10_000)]
    )
    operators = [
        operator
        for plan in plans
        for operator in plan.split("\n\n")
        if "bound#" in operator
    ]
    assert operators and not any(
        ") BroadcastExchange" in operator for operator in operators
    )
