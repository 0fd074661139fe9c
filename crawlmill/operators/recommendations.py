"""Item neighbours and per-key item recommendations, based on the projected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import hash_bucket
from crawlmill.operators.projection import (
    to_bidirectional_edges,
    holdings,
    project_item_pairs,
)
from crawlmill.relational import skew_aware_join, top_per_group
from crawlmill.workspace import materialize, save_with_metrics, repartition_by_row_count

# Keys with more votes than this are aggregated in multiple shards to limit skew.
VOTES_PER_SHARD = 100_000


def rank_top_neighbors(edges: DataFrame, limit: int) -> DataFrame:
    """Return each item's top ``(src, dst, weight)`` edges as ``(item, rank_no, neighbor, weight)``.

    Ties are broken by neighbour in ascending order.
    """
    neighbors = edges.toDF("item", "neighbor", "weight")
    ranked = top_per_group(neighbors, "item", [F.desc("weight"), "neighbor"], limit)
    return ranked.select("item", "rank_no", "neighbor", "weight")


def item_top_neighbors(
    incidence: DataFrame, limit: int = 10, min_support: int = 2
) -> DataFrame:
    """Return each item's top neighbours by weight. The relation is not necessarily symmetric."""
    return _top_neighbors(materialize(holdings(incidence)), limit, min_support)


def _top_neighbors(key_items: DataFrame, limit: int, min_support: int) -> DataFrame:
    # Request one extra, since a key's top items may include the item itself.
    pairs = project_item_pairs(key_items, min_support, n_leaders=limit + 1)
    return rank_top_neighbors(to_bidirectional_edges(pairs), limit)


def compute_neighbor_votes(key_items: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return one ``(group_key, item, score)`` vote per neighbour of each of a key's items."""
    return skew_aware_join(key_items, neighbors, "item").select(
        "group_key", F.col("neighbor").alias("item"), F.col("weight").alias("score")
    )


def rank_unseen_items(
    votes: DataFrame, key_items: DataFrame, limit: int, votes_per_item: int
) -> DataFrame:
    """Return each key's top unseen items, ranked by total vote score.

    Seen items are unioned with the votes as null-score exclusion markers, which avoids an anti-join
    and its shuffle. Partitions are sized for about ``votes_per_item`` votes per seen item. All but
    the largest keys are aggregated in one task each, so only their top items are shuffled again.
    """
    n_votes = F.col("n_votes")
    large_keys, metrics = save_with_metrics(
        lambda vote_counts: materialize(vote_counts.filter(n_votes > VOTES_PER_SHARD)),
        key_items.groupBy("group_key").agg(
            (F.count("*") * (votes_per_item + 1)).alias("n_votes")
        ),
        n_votes=F.sum(n_votes),
    )
    shard = F.coalesce(hash_bucket("item", F.ceil(n_votes / VOTES_PER_SHARD)), F.lit(0))
    exclusions = key_items.select("group_key", "item", F.lit(None).alias("score"))
    candidates = skew_aware_join(
        votes.unionByName(exclusions), large_keys, "group_key", "left"
    )
    candidates = candidates.select(*votes.columns, shard.alias("shard"))
    scores = (
        repartition_by_row_count(
            candidates, metrics["n_votes"] or 0, "group_key", "shard"
        )
        .groupBy("group_key", "shard", "item")
        .agg(
            F.sum("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_held"),
        )
        .filter(~F.col("is_held"))
    )
    ranked = top_per_group(scores, "group_key", [F.desc("score"), "item"], limit)
    return ranked.select("group_key", "rank_no", "item", "score")


def key_recommendations(
    incidence: DataFrame, limit: int = 5, n_neighbors: int = 10, min_support: int = 2
) -> DataFrame:
    """Recommend unseen items for each key, scored by their weights in its items' neighbour lists."""
    key_items = materialize(holdings(incidence))
    neighbors = _top_neighbors(key_items, n_neighbors, min_support)
    return rank_unseen_items(
        compute_neighbor_votes(key_items, neighbors), key_items, limit, n_neighbors
    )
