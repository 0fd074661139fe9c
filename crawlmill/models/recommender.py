"""An item-based top-N recommender (Deshpande and Karypis 2004).

The model is a table of each item's nearest neighbors, so recommending is an equi-join. A matrix
factorization model would have to score every key against every item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import hash_bucket
from crawlmill.operators.projection import (
    to_bidirectional_edges,
    holdings,
    count_shared_keys,
)
from crawlmill.operators.recommendations import (
    rank_unseen_items,
    compute_neighbor_votes,
    rank_top_neighbors,
)
from crawlmill.operators.similarity import with_item_counts
from crawlmill.relational import hint_hash_join, with_running_totals, skew_aware_join
from crawlmill.workspace import (
    checkpoint,
    materialize,
    save_with_metrics,
    repartition_by_row_count,
)

# Score of the most popular item: breaks ties and backfills lists without outweighing neighbors.
POPULARITY_VOTE = 0.01

RANKS_PER_ROW, ITEMS_PER_BAND = 1024, 100_000


def learned_key_recommendations(
    incidence: DataFrame, limit: int = 10, n_neighbors: int = 20, min_keys: int = 2
) -> DataFrame:
    """Recommend ``limit`` unseen items per key, or all of its unseen items if there are fewer.

    An item's score is the sum of its cosine similarities to the key's items that have it as a
    neighbor, plus a small popularity bonus.
    """
    key_items = materialize(holdings(incidence))
    cosine = F.col("n_keys") / (F.sqrt("n_a") * F.sqrt("n_b"))
    similarities = with_item_counts(
        count_shared_keys(key_items, min_keys), key_items
    ).select("item_a", "item_b", cosine.alias("weight"))
    neighbors = rank_top_neighbors(to_bidirectional_edges(similarities), n_neighbors)
    votes = compute_neighbor_votes(key_items, neighbors).union(
        _popularity_votes(key_items, limit)
    )
    return rank_unseen_items(votes, key_items, limit, n_neighbors + 1)


def _popularity_votes(key_items: DataFrame, limit: int) -> DataFrame:
    """Score the n + ``limit`` most popular items for a key with n items, so ``limit`` are unseen."""
    max_ranks = key_items.groupBy("group_key").agg((F.count("*") + limit).alias("last"))
    max_ranks, metrics = save_with_metrics(checkpoint, max_ranks, n=F.max("last"))
    # Explode ranks in two steps, so that a hot key's ranks never end up in a single row or task.
    first, last = F.col("first"), F.col("last")
    key_ranks = (
        max_ranks.withColumn(
            "first", F.explode(F.sequence(F.lit(1), last, F.lit(RANKS_PER_ROW)))
        )
        .repartition("group_key", "first")
        .withColumn(
            "rank",
            F.explode(F.sequence(first, F.least(first + RANKS_PER_ROW - 1, last))),
        )
    )
    return skew_aware_join(
        key_ranks, _rank_popular_items(key_items, metrics["n"] or 0), "rank"
    ).select("group_key", "item", (POPULARITY_VOTE / F.col("rank")).alias("score"))


def _rank_popular_items(key_items: DataFrame, n_ranks: int) -> DataFrame:
    """Return ``(rank, item)`` for at least the ``n_ranks`` most popular items, breaking ties by hash.

    A histogram identifies which counts fall within the top ``n_ranks``, and only items with those
    counts are ranked. Items with the same count are hashed into buckets of about `ITEMS_PER_BAND`.
    """
    counts = materialize(key_items.groupBy("item").count())
    histogram = materialize(counts.groupBy("count").agg(F.count("*").alias("n_items")))
    count_bucket = -F.shiftright("count", 16)
    top_counts = with_running_totals(
        histogram, [], count_bucket, [F.desc("count")], n_through="n_items"
    )
    top_counts = top_counts.filter(F.col("n_through") - F.col("n_items") < n_ranks)
    candidates = checkpoint(
        skew_aware_join(counts, top_counts, "count").withColumn("one", F.lit(1))
    )
    item_bucket = hash_bucket("item", F.ceil(F.col("n_items") / ITEMS_PER_BAND))
    ranked = with_running_totals(
        candidates, ["count"], item_bucket, ["item"], nth="one"
    )
    return ranked.selectExpr("n_through - n_items + nth AS rank", "item")


def recommendation_hits(
    recommendations: DataFrame, incidence: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row with the number of test pairs and how many of them were recommended.

    A test pair is a known key and a known item that first appear together in ``holdout``.
    """
    pair_cols = ["group_key", "item"]
    all_pairs = (
        holdout.selectExpr(*pair_cols, "'later' AS origin")
        .union(incidence.selectExpr(*pair_cols, "'held'"))
        .union(recommendations.selectExpr(*pair_cols, "'recommended'"))
    )
    test_pairs = (
        repartition_by_row_count(all_pairs, all_pairs.count(), *pair_cols)
        .groupBy(*pair_cols)
        .agg(
            F.expr("any(origin = 'later') AND NOT any(origin = 'held') AS is_new"),
            F.expr("any(origin = 'recommended') AS is_hit"),
        )
        .filter("is_new")
    )
    for column in pair_cols:
        known_values = hint_hash_join(incidence.select(column).distinct())
        test_pairs = skew_aware_join(test_pairs, known_values, column, "left_semi")
    return test_pairs.agg(
        F.count("*").alias("n_test_pairs"), F.count_if("is_hit").alias("n_hits")
    )
