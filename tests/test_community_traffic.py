"""Test community detection and its shuffle volume when the state is too large to broadcast."""

from crawlmill.graph import communities
from crawlmill.graph.adjacency import Adjacency
from crawlmill.graph.neighbourhoods import Neighbourhoods
from tests.support import assert_rows_equal, collect_rows, stage_metrics


def make_clique_edges(spark, n_nodes, clique_size):
    pairs = spark.range(n_nodes * clique_size).selectExpr(
        f"id div {clique_size} AS src",
        f"id div {clique_size * clique_size} * {clique_size} + id % {clique_size} AS dst",
    )
    return pairs.selectExpr("*", "if(src = dst, 0, 1 + (src + dst) % 3) AS weight")


def test_blockwise_step_matches_join_based_step_without_shuffling_edges(spark):
    edges = make_clique_edges(spark, 2000, 80)
    state = spark.range(2000).selectExpr(
        "id AS node", "1 + id % 7 strength", "id % 900 community"
    )
    with Adjacency(edges, 2000) as graph:
        expected = collect_rows(communities._choose_communities(graph, state, 1e-3, 0))
    blocks = Neighbourhoods(edges)
    with stage_metrics(spark) as stages:
        assert_rows_equal(
            communities._choose_communities(blocks, state, 1e-3, 0), expected
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < edges.count() / 10


def test_louvain_on_graph_too_large_to_broadcast(spark):
    actual = communities.louvain(make_clique_edges(spark, 26_000, 2))
    assert_rows_equal(actual, [(node, node - node % 2, 2) for node in range(26_000)])
