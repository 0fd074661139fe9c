"""Tests for block-partitioned PageRank: scores and shuffle size per iteration."""

import random

from crawlmill.graph.ranking import page_rank
from tests import brute_force
from tests.support import assert_rows_equal, settings, stage_metrics
from tests.test_graphs import make_graph


def test_scores_are_exact_across_blocks_with_hubs_and_dangling_nodes(spark):
    rng = random.Random(4)
    nodes = [-1, *range(60), 2**40]
    edges = {(a, b) for a in nodes[:20] for b in rng.sample(nodes[:-2], 2) if a != b}
    edges |= {(hub, node) for hub in (7, 2**40) for node in nodes[:-2] if node != hub}
    scores = page_rank(*make_graph(spark, nodes, edges), block_size=40)
    assert_rows_equal(scores, brute_force.page_rank(nodes, edges))


def test_graph_without_edges_has_uniform_scores(spark):
    assert_rows_equal(
        page_rank(*make_graph(spark, range(4), []), 2), [(n, 0.25) for n in range(4)]
    )


def test_iteration_shuffles_at_most_one_value_per_edge(spark):
    nodes = spark.range(20_000).selectExpr("xxhash64(id) AS node")
    edges = spark.range(20_000).selectExpr(
        "xxhash64(id) AS src", "xxhash64(19999 - id) AS dst"
    )

    def measure_shuffle_bytes(iterations):
        with stage_metrics(spark) as stages:
            page_rank(nodes, edges, iterations).count()
        return sum(stage.shuffleWriteBytes() for stage in stages)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < measure_shuffle_bytes(2) - measure_shuffle_bytes(1) < 9 * 20_000
