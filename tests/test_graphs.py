"""Test iterative graph jobs against brute-force references on realistic and edge-case graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from crawlmill.graph import paths
from crawlmill.graph.adjacency import MAX_BROADCAST_NODES, Adjacency
from crawlmill.graph.communities import louvain
from crawlmill.graph.components import bow_tie, connected_components
from crawlmill.graph.density import core_numbers
from crawlmill.plans import items, links
from crawlmill.plans.pair_files import ITEM_PAIRS_SQL
from crawlmill.plans.sql_terms import EDGES_CTE
from tests import brute_force
from tests.support import assert_rows_equal, make_df, collect_rows, settings, sql_rows


def read_site_graph(tables_dir):
    nodes = sql_rows(tables_dir, f"WITH {EDGES_CTE} SELECT url_id FROM site_pages")
    edges = sql_rows(tables_dir, f"WITH {EDGES_CTE} SELECT src_id, dst_id FROM edges")
    return [node for (node,) in nodes], edges


def make_graph(spark, nodes, edges):
    return make_df(spark, "node bigint", zip(nodes)), make_df(
        spark, "src bigint, dst bigint", edges
    )


def make_cycle_edges(nodes):
    return list(pairwise([*nodes, nodes[0]]))


def test_page_rank(spark, tables_dir):
    assert_rows_equal(
        links.page_rank(spark, tables_dir),
        brute_force.page_rank(*read_site_graph(tables_dir)),
    )


def test_click_depth(spark, tables_dir):
    nodes, edges = read_site_graph(tables_dir)
    start_nodes = {
        row[0]
        for row in sql_rows(tables_dir, "SELECT url_id FROM urlinfos WHERE depth = 0")
    }
    depths = brute_force.hop_counts(
        start_nodes & set(nodes), brute_force.successors(edges)
    )
    parent_edges = [
        (dst, src)
        for src, dst in edges
        if src in depths and depths[src] + 1 == depths[dst]
    ]
    parents = brute_force.successors(parent_edges)
    expected = [
        (node, depths.get(node), min(parents[node], default=None)) for node in nodes
    ]
    assert_rows_equal(links.click_depth(spark, tables_dir), expected)


def test_link_components(spark, tables_dir):
    assert_rows_equal(
        links.link_components(spark, tables_dir),
        brute_force.components(*read_site_graph(tables_dir)),
    )


def test_link_strong_components(spark, tables_dir):
    expected = brute_force.bow_tie(*read_site_graph(tables_dir))
    assert_rows_equal(links.link_strong_components(spark, tables_dir), expected)


def test_item_components(spark, tables_dir):
    nodes = [
        item for (item,) in sql_rows(tables_dir, "SELECT DISTINCT item FROM incidence")
    ]
    edges = [
        (a, b) for a, b, weight in sql_rows(tables_dir, ITEM_PAIRS_SQL) if weight >= 5
    ]
    assert_rows_equal(
        items.item_components(spark, tables_dir), brute_force.components(nodes, edges)
    )


def test_item_core_numbers(spark, tables_dir):
    pairs = [(a, b) for a, b, _ in sql_rows(tables_dir, ITEM_PAIRS_SQL)]
    assert_rows_equal(
        items.item_core_numbers(spark, tables_dir), brute_force.core_numbers(pairs)
    )


def test_item_communities_cover_all_items_with_high_modularity(spark, sample):
    rows = collect_rows(items.item_communities(spark, sample))
    community_by_item = {item: community_id for item, community_id, _ in rows}
    members = brute_force.successors(brute_force.reverse(community_by_item.items()))
    assert [(len(rows),)] == sql_rows(
        sample, "SELECT count(DISTINCT item) FROM incidence"
    )
    assert all(
        (min(members[community_id]), len(members[community_id])) == (community_id, size)
        for _, community_id, size in rows
    )
    assert (
        brute_force.modularity(sql_rows(sample, ITEM_PAIRS_SQL), community_by_item)
        > 0.55
    )


def test_louvain_recovers_ring_of_cliques(spark):
    pairs = [
        pair
        for start in range(0, 40, 8)
        for pair in combinations(range(start, start + 8), 2)
    ]
    pairs += make_cycle_edges(range(0, 40, 8))
    _, edges = make_graph(spark, [], pairs + brute_force.reverse(pairs))
    actual = louvain(edges.withColumn("weight", F.lit(1)))
    assert_rows_equal(actual, [(node, node - node % 8, 8) for node in range(40)])


@pytest.mark.parametrize("n_pages, reach", [(600, 1), (600, 5), (4800, 3)])
def test_hop_counts_converge_in_few_iterations_on_long_pagination_chain(
    spark, monkeypatch, n_pages, reach
):
    nodes = random.Random(1).sample(range(5000), n_pages)
    chain_edges = [
        pair for offset in range(1, reach + 1) for pair in zip(nodes, nodes[offset:])
    ]
    send_calls, original_send = [], Adjacency.send
    monkeypatch.setattr(
        Adjacency, "send", lambda *args: send_calls.append(1) or original_send(*args)
    )
    hops = paths.hop_counts(
        *make_graph(spark, nodes[:1], chain_edges + brute_force.reverse(chain_edges))
    )
    assert_rows_equal(
        hops, [(node, -(-position // reach)) for position, node in enumerate(nodes)]
    )
    assert len(send_calls) < 40


def test_k_core_iterations_process_only_neighbourhoods_of_changed_nodes(
    spark, monkeypatch
):
    pairs = [*combinations(range(60), 2), *pairwise(range(59, 75))]
    message_counts, original_send = [], Adjacency.send
    monkeypatch.setattr(
        Adjacency,
        "send",
        lambda *args: message_counts.append(original_send(*args).count())
        or original_send(*args),
    )
    _, edges = make_graph(spark, [], pairs + brute_force.reverse(pairs))
    assert_rows_equal(core_numbers(edges), brute_force.core_numbers(pairs))
    assert max(message_counts[2:]) < 100


def test_follow_pointers_resolves_long_chains_and_detects_cycles(spark):
    cyclic_edges = [(-1, -1), *make_cycle_edges([-2, -3, -4]), (-5, -2)]
    _, pointers = make_graph(spark, [], [*pairwise(range(70)), *cyclic_edges])
    actual = paths.follow_pointers(pointers)
    assert_rows_equal(
        actual.filter("arrived"), [(node, 69, 69 - node, True) for node in range(69)]
    )
    assert_rows_equal(actual.filter("NOT arrived").select("node"), zip(range(-5, 0)))


def test_connected_components_on_long_paths_with_random_node_ids(spark):
    nodes = random.Random(2).sample(range(200), 200)
    edges = [*pairwise(nodes[:150]), *pairwise(nodes[150:199])]
    actual = connected_components(*make_graph(spark, nodes, edges))
    assert_rows_equal(actual, brute_force.components(nodes, edges))


def test_bow_tie_core_is_largest_scc_even_when_hub_is_outside_it(spark):
    hub_edges = [(n, 100) for n in (101, 102, 103)] + [(100, n) for n in (104, 105, 20)]
    edges = [
        *hub_edges,
        *make_cycle_edges([20, 21, 22]),
        (22, 10),
        *make_cycle_edges([10, 11, 12]),
        (12, 30),
        *make_cycle_edges([30, 31]),
    ]
    nodes = sorted({node for edge in edges for node in edge} | {999})
    assert_rows_equal(
        bow_tie(*make_graph(spark, nodes, edges)), brute_force.bow_tie(nodes, edges)
    )


@pytest.mark.parametrize("hub_end, other_end", [("src", "dst"), ("dst", "src")])
def test_hub_in_large_graph_does_not_skew_partitions(spark, hub_end, other_end):
    edges = spark.range(1, 9001).selectExpr(
        f"id * (id % 2) AS {hub_end}", f"id AS {other_end}"
    )
    state = spark.range(9001).selectExpr("id AS node", "-id AS value")
    with Adjacency(edges, MAX_BROADCAST_NODES + 1, edges_per_task=100) as adjacency:
        messages = collect_rows(
            adjacency.send(state).select("src", "dst", "value", F.spark_partition_id())
        )
    assert sorted(row[:2] for row in messages) == sorted(
        collect_rows(edges.select("src", "dst"))
    )
    assert all(value == -src for src, _, value, _ in messages)
    assert (
        max(Counter(partition_id for *_, partition_id in messages).values())
        < len(messages) / 3
    )


def test_results_are_unchanged_after_mid_job_cache_eviction(spark, odd, monkeypatch):
    original_send = Adjacency.send

    def evict_cache_and_send(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_send(*args)

    expected = collect_rows(links.click_depth(spark, odd))
    monkeypatch.setattr(Adjacency, "send", evict_cache_and_send)
    assert_rows_equal(links.click_depth(spark, odd), expected)


@pytest.mark.parametrize(
    "check",
    [
        test_page_rank,
        test_click_depth,
        test_link_components,
        test_link_strong_components,
        test_item_components,
        test_item_core_numbers,
    ],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(spark, odd, check):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        check(spark, odd)
