"""Check the item projection and the searches built on it against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crawlmill.operators import item_graph, projection, projection_updates, similarity
from crawlmill.operators.item_sets import frequent_item_sets
from crawlmill.operators.projection_sizing import key_profile
from crawlmill.operators.recommendations import item_top_neighbors, rank_top_neighbors
from crawlmill.operators.similarity import similar_sets
from crawlmill.plans.pair_files import ITEM_PAIR_COUNT_SQL, ITEM_PAIRS_SQL
from crawlmill.sources.tables import read_table
from crawlmill.tiles import Tiling
from crawlmill.workspace import checkpoint
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows, table


def make_incidence_df(spark, rows):
    return table(spark, "incidence", "group_key item", rows)


def generate_skewed_rows(seed):
    """Generate incidence rows with skewed key sizes and duplicates."""
    rng = random.Random(seed)
    sizes = [60, 45, 45, 30, 20, 12, *[rng.randint(1, 8) for _ in range(30)]]
    return [
        (f"k{n}", rng.randrange(-5, 40))
        for n, size in enumerate(sizes)
        for _ in range(size)
    ]


def test_item_pairs_and_pair_count_match_sql(spark, tables_dir):
    incidence = read_table(spark, tables_dir, "incidence")
    assert_matches_sql(projection.item_pairs(incidence), tables_dir, ITEM_PAIRS_SQL)
    assert_matches_sql(
        projection.item_pair_count(incidence), tables_dir, ITEM_PAIR_COUNT_SQL
    )


def test_duplicates_multiply_weights_and_items_compare_numerically(spark):
    items_by_key = {"u1": [2, 10, 30], "u2": [2, 10], "u3": [5, 30, 30, 30], "u4": [7]}
    incidence = make_incidence_df(
        spark, [(key, item) for key, items in items_by_key.items() for item in items]
    )
    assert_rows_equal(projection.item_pairs(incidence, 2), [(2, 10, 2), (5, 30, 3)])
    assert_rows_equal(projection.item_pair_count(incidence, 4), [(0,)])


@pytest.mark.parametrize("min_support", [1, 2, 3, 5, 12])
def test_tiling_and_deferred_keys_preserve_exact_weights(
    spark, monkeypatch, min_support
):
    monkeypatch.setattr(projection, "MIN_TILES_TO_DEFER", 0)
    rows = generate_skewed_rows(min_support)
    pairs = projection.project_item_pairs(
        projection.holdings(make_incidence_df(spark, rows)), min_support, block_size=4
    )
    assert_rows_equal(pairs, brute_force.item_pairs(rows, min_support))


def test_hot_key_with_five_billion_pairs_is_pruned_by_min_support(spark):
    hot_key_df = spark.range(100_000).select(
        F.lit("hot").alias("group_key"), F.col("id")
    )
    extra_df = make_incidence_df(
        spark, [("hot", 7), ("a", 1), ("a", 2), ("a", -1), ("b", 7), ("b", 8)]
    )
    pairs = projection.item_pairs(extra_df.union(hot_key_df), 2)
    duplicate_item_pairs = [
        (*sorted((7, item)), 2 + (item == 8)) for item in range(100_000) if item != 7
    ]
    assert_rows_equal(pairs, [(1, 2, 2), *duplicate_item_pairs])


@pytest.fixture
def built_pairs(monkeypatch):
    """Record the pair count of each ``Tiling.pairs`` call."""
    counts, original_pairs = [], Tiling.pairs
    monkeypatch.setattr(
        Tiling,
        "pairs",
        lambda self: counts.append(self.n_pairs) or original_pairs(self),
    )
    return counts


def test_hot_key_with_duplicates_generates_near_linear_pair_count(spark, built_pairs):
    all_items, duplicates, triplicates = (
        spark.range(0, 40_000, step) for step in (1, 25, 10_000)
    )
    incidence = (
        all_items.union(duplicates)
        .union(triplicates)
        .selectExpr("'hot' AS group_key", "id AS item")
    )
    assert (
        projection.item_pairs(incidence, 5).count() == built_pairs[-1] == 4 * 1596 + 6
    )
    sizes = item_graph.item_components(incidence).groupBy("component_size").count()
    assert_rows_equal(sizes, [(1600, 1600), (1, 38_400)])
    neighbors = (
        item_top_neighbors(incidence, limit=5)
        .filter("item = 7")
        .drop("item", "rank_no")
    )
    assert_rows_equal(
        neighbors, [(0, 3), (10_000, 3), (20_000, 3), (30_000, 3), (25, 2)]
    )
    assert max(built_pairs) < 6 * 40_000


@pytest.mark.parametrize("min_support", [1, 2, 5, 9])
def test_top_item_pruning_of_large_keys_preserves_components_and_neighbors(
    spark, monkeypatch, min_support
):
    monkeypatch.setattr(projection, "MIN_TILES_TO_DEFER", 0)
    rng = random.Random(min_support)
    rows = generate_skewed_rows(0)[150:] + [
        (rng.choice("aab"), rng.randrange(120)) for _ in range(260)
    ]
    pairs = projection.project_item_pairs(
        projection.holdings(make_incidence_df(spark, rows)), min_support, 4, n_leaders=4
    )
    pruned_pairs = collect_rows(pairs)
    all_pairs = brute_force.item_pairs(rows, min_support)
    assert set(pruned_pairs) <= set(all_pairs)

    items = sorted({item for _, item in rows})
    components = [
        brute_force.components(items, [p[:2] for p in edges])
        for edges in (pruned_pairs, all_pairs)
    ]
    assert sorted(components[0]) == sorted(components[1])
    neighbors = brute_force.successors(
        (item, (-weight, neighbor))
        for a, b, weight in all_pairs
        for item, neighbor in ((a, b), (b, a))
    )
    top_neighbors = [
        (item, rank_no, neighbor, -neg_weight)
        for item in neighbors
        for rank_no, (neg_weight, neighbor) in enumerate(sorted(neighbors[item])[:3], 1)
    ]
    assert_rows_equal(
        rank_top_neighbors(projection.to_bidirectional_edges(pairs), 3), top_neighbors
    )


def test_signatures_prune_most_candidates_for_keys_with_popular_items(
    spark, built_pairs, monkeypatch
):
    rng = random.Random(4)
    incidence = make_incidence_df(
        spark, [(str(n // 6), rng.randrange(40)) for n in range(6 * 3000)]
    )
    with_signatures = collect_rows(similarity.similar_keys(incidence))
    monkeypatch.setattr(similarity, "MAX_SIGNED_SIZE", 0)
    assert_rows_equal(similarity.similar_keys(incidence), with_signatures)
    assert with_signatures and 20 * built_pairs[0] < built_pairs[1]


def test_hot_key_pairs_are_distributed_across_partitions(spark):
    entries = spark.range(1500).selectExpr(
        "'hot' AS group_key", "id AS item", "true AS active"
    )
    partition_counts = (
        Tiling(checkpoint(entries), 64).pairs().groupBy(F.spark_partition_id()).count()
    )
    pair_counts = [row["count"] for row in partition_counts.collect()]
    assert sum(pair_counts) == 1500 * 1499 // 2
    assert max(pair_counts) < sum(pair_counts) / 5


def test_added_weights_equal_delta_between_projections(spark):
    old_rows = generate_skewed_rows(1)
    new_rows = generate_skewed_rows(2)[::7]
    existing_df, added_df = (
        projection.holdings(make_incidence_df(spark, rows))
        for rows in (old_rows, new_rows)
    )
    weight_deltas = brute_force.pair_weights(
        old_rows + new_rows
    ) - brute_force.pair_weights(old_rows)
    result = projection_updates.added_weights(existing_df, added_df, block_size=4)
    assert_rows_equal(
        result, [(*pair, weight) for pair, weight in weight_deltas.items()]
    )


@pytest.mark.parametrize(
    "min_jaccard, min_shared",
    [(Fraction(1, 4), 1), (Fraction(3, 5), 5), (Fraction(1), 1)],
)
def test_prefix_filter_has_no_false_negatives(spark, min_jaccard, min_shared):
    rng = random.Random(3)
    sets = {n: set(rng.sample(range(14), rng.randint(1, 13))) for n in range(80)}
    sets |= {80 + n: set(rng.sample(range(n // 2 + 12), n // 2 + 8)) for n in range(80)}
    members = make_incidence_df(
        spark, [(f"{n:03d}", element) for n in sets for element in sets[n]]
    )
    overlaps = (
        (f"{a:03d}", f"{b:03d}", len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size >= min_shared
        and Fraction(intersection_size, union_size) >= min_jaccard
    ]
    assert expected
    assert_rows_equal(similar_sets(members, min_jaccard, min_shared), expected)


def test_frequent_item_sets_count_both_small_and_large_keys(spark):
    rows = generate_skewed_rows(4)
    baskets = brute_force.successors(rows).values()
    counts = Counter(
        s
        for items in baskets
        for n in (2, 3, 4)
        for s in combinations(sorted(items), n)
    )
    expected = [(",".join(map(str, s)), len(s), n) for s, n in counts.items() if n >= 4]
    assert {n_items for _, n_items, _ in expected} == {2, 3, 4}
    assert_rows_equal(
        frequent_item_sets(make_incidence_df(spark, rows), min_keys=4, block_size=10),
        expected,
    )


def test_key_profile_raises_on_null_item(spark):
    with pytest.raises(Exception, match="a row has no item"):
        key_profile(make_incidence_df(spark, [("a", 1), ("b", None)])).collect()
