"""Co-occurrence, similarity and graph analyses of the key/item incidence table."""

from pyspark.sql import DataFrame, SparkSession

from crawlmill.operators import (
    item_graph,
    item_sets,
    projection_sizing,
    recommendations,
    similarity,
)
from crawlmill.plans.sql_terms import KEY_ITEMS_CTE, NEIGHBORS_CTE
from crawlmill.sources.tables import read_table


def key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows and distinct keys in the incidence table as a check before projection."""
    return projection_sizing.key_profile(read_table(spark, tables_dir, "incidence"))


KEY_PROFILE_SQL = (
    "SELECT count(*) AS n_rows, count(DISTINCT group_key) AS n_keys FROM incidence"
)


def projection_cost_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the pairs the projection would generate, bucketed by the number of rows per key."""
    return projection_sizing.projection_cost_profile(
        read_table(spark, tables_dir, "incidence")
    )


PROJECTION_COST_PROFILE_SQL = """
WITH sizes AS (SELECT group_key, count(*) AS size FROM incidence GROUP BY 1),
row_pairs AS (
    SELECT group_key, count(*) AS n FROM incidence a JOIN incidence b USING (group_key)
    WHERE a.item < b.item GROUP BY 1)
SELECT pow(2, floor(log2(size)))::BIGINT AS size_from, count(*) AS n_keys,
       sum(size)::BIGINT AS n_rows, max(size) AS max_size,
       coalesce(sum(n), 0)::BIGINT AS n_row_pairs
FROM sizes LEFT JOIN row_pairs USING (group_key) GROUP BY 1
"""


def support_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the pairs and items retained at each threshold, to tune minimum support in one run."""
    return projection_sizing.support_sweep(read_table(spark, tables_dir, "incidence"))


SUPPORT_SWEEP_SQL = f"""
WITH {NEIGHBORS_CTE},
supports AS (SELECT weight AS support, count(*) AS n_pairs_at FROM weights GROUP BY 1),
strongest AS (SELECT max(weight) AS weight FROM neighbors GROUP BY item)
SELECT *, sum(n_pairs_at) OVER (ORDER BY support DESC)::BIGINT AS n_pairs_kept,
       (SELECT count(*) FROM strongest WHERE weight >= support) AS n_items_kept
FROM supports
"""


def approx_item_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the projected graph's size at supports 1, 2 and 5, and print the method used."""
    estimates = projection_sizing.approx_item_pair_count(
        read_table(spark, tables_dir, "incidence")
    )
    for row in estimates.collect():
        method = (
            "counted exactly"
            if row.n_colours == 1
            else f"estimated with {row.n_colours} colours"
        )
        print(f"support {row.support}: {method}")
    return estimates.drop("n_colours")


def item_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score item pairs by Jaccard similarity, lift and confidence to reduce popularity bias."""
    return similarity.item_pair_scores(read_table(spark, tables_dir, "incidence"))


ITEM_PAIR_SCORES_SQL = f"""
WITH {KEY_ITEMS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM held)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_both,
       n_both / (a.n + b.n - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT group_key) FROM held) / (a.n * b.n) AS lift,
       n_both / a.n AS confidence_ab, n_both / b.n AS confidence_ba
FROM counted a JOIN counted b ON a.group_key = b.group_key AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n HAVING n_both >= 2
"""


def similar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find key pairs whose item sets have high Jaccard similarity."""
    return similarity.similar_keys(read_table(spark, tables_dir, "incidence"))


SIMILAR_KEYS_SQL = f"""
WITH {KEY_ITEMS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY group_key) AS n FROM held)
SELECT a.group_key AS key_a, b.group_key AS key_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.item = b.item AND a.group_key < b.group_key
GROUP BY a.group_key, b.group_key, a.n, b.n
HAVING n_shared >= 5 AND 5 * n_shared >= 3 * (a.n + b.n - n_shared)
"""


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find item pairs with similar key sets (Jaccard), without building the full projection."""
    return similarity.similar_items(read_table(spark, tables_dir, "incidence"))


SIMILAR_ITEMS_SQL = f"""
WITH {KEY_ITEMS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM held QUALIFY n >= 5)
SELECT a.item AS item_a, b.item AS item_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.group_key = b.group_key AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n HAVING jaccard >= 0.5
"""


def item_top_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each item's top ten neighbors by edge weight in the projected graph."""
    return recommendations.item_top_neighbors(
        read_table(spark, tables_dir, "incidence")
    )


ITEM_TOP_NEIGHBORS_SQL = f"""
WITH {NEIGHBORS_CTE}
SELECT item, row_number() OVER (PARTITION BY item ORDER BY weight DESC, neighbor)::INT AS rank_no,
       neighbor, weight
FROM neighbors WHERE weight >= 2 QUALIFY rank_no <= 10
"""


def key_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend up to five new items per key using the projected graph."""
    return recommendations.key_recommendations(
        read_table(spark, tables_dir, "incidence")
    )


KEY_RECOMMENDATIONS_SQL = f"""
WITH {KEY_ITEMS_CTE}, lists AS ({ITEM_TOP_NEIGHBORS_SQL}),
scores AS (
    SELECT group_key, neighbor AS item, sum(weight)::BIGINT AS score
    FROM held JOIN lists USING (item) GROUP BY 1, 2)
SELECT group_key,
       row_number() OVER (PARTITION BY group_key ORDER BY score DESC, item)::INT AS rank_no,
       item, score
FROM scores ANTI JOIN held USING (group_key, item) QUALIFY rank_no <= 5
"""


def frequent_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four items with a minimum support of ten keys."""
    return item_sets.frequent_item_sets(read_table(spark, tables_dir, "incidence"))


FREQUENT_ITEM_SETS_SQL = f"""
WITH RECURSIVE {KEY_ITEMS_CTE},
held_sets AS (
    SELECT group_key, [item] AS items FROM held QUALIFY count(*) OVER (PARTITION BY item) >= 10
    UNION ALL
    SELECT group_key, list_append(items, item) FROM held_sets JOIN held USING (group_key)
    WHERE item > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, item) >= 10)
SELECT array_to_string(items, ',') AS item_set, len(items)::INT AS n_items, count(*) AS n_keys
FROM held_sets WHERE len(items) > 1 GROUP BY items
"""


def item_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each item's degree and triangle count to distinguish dense clusters from hubs."""
    return item_graph.item_triangles(read_table(spark, tables_dir, "incidence"))


ITEM_TRIANGLES_SQL = f"""
WITH {NEIGHBORS_CTE},
pairs AS (SELECT item_a, item_b FROM weights WHERE weight >= 2),
corners AS (
    SELECT unnest([ab.item_a, ab.item_b, bc.item_b]) AS item
    FROM pairs ab JOIN pairs bc ON bc.item_a = ab.item_b
    JOIN pairs ac ON ac.item_a = ab.item_a AND ac.item_b = bc.item_b),
degrees AS (SELECT item, count(*) AS degree FROM neighbors WHERE weight >= 2 GROUP BY 1)
SELECT item, degree, coalesce(n, 0) AS n_triangles,
       CASE WHEN degree > 1 THEN 2 * n_triangles / (degree * (degree - 1)) ELSE 0 END AS clustering
FROM degrees LEFT JOIN (SELECT item, count(*) AS n FROM corners GROUP BY 1) USING (item)
"""


def item_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each item's k-core number in the projected graph."""
    return item_graph.item_core_numbers(read_table(spark, tables_dir, "incidence"))


def item_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of the projected graph using edges of weight 5 or more."""
    return item_graph.item_components(read_table(spark, tables_dir, "incidence"))


def item_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect item communities in the weighted projected graph."""
    return item_graph.item_communities(read_table(spark, tables_dir, "incidence"))
