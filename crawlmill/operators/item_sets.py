"""Frequent itemset mining: sets of items that co-occur under many keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.operators.projection import count_shared_keys
from crawlmill.operators.similarity import with_item_counts
from crawlmill.relational import skew_aware_join, with_group_size
from crawlmill.tiles import BLOCK_SIZE, Tiling
from crawlmill.workspace import materialize


def frequent_item_sets(
    incidence: DataFrame,
    min_keys: int = 10,
    max_items: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_items`` items supported by at least ``min_keys`` keys.

    Itemsets are built level by level, from least to most frequent item. Only frequent itemsets
    are extended, and only through frequent pairs, to avoid enumerating a large key's subsets.
    """
    key_items = materialize(
        with_group_size(
            incidence.select("group_key", "item").distinct(), "item", "n_keys"
        )
        .filter(F.col("n_keys") >= min_keys)
        .select("group_key", "item")
    )
    pairs = materialize(
        _order_pairs_by_frequency(count_shared_keys(key_items, min_keys), key_items)
    )
    extensions = materialize(
        _find_supporting_keys(pairs.drop("n_keys"), key_items, block_size)
    )

    items = F.array("item", "next").alias("items")
    levels = [pairs.select(items, "n_keys")]
    key_itemsets = extensions.select("group_key", items, F.col("next").alias("item"))
    for _ in range(3, max_items + 1):
        candidates = skew_aware_join(
            key_itemsets, extensions, ["group_key", "item"]
        ).select(
            "group_key",
            F.array_append("items", F.col("next")).alias("items"),
            F.col("next").alias("item"),
        )
        support_counts = candidates.groupBy("items").agg(F.count("*").alias("n_keys"))
        levels.append(materialize(support_counts.filter(F.col("n_keys") >= min_keys)))
        key_itemsets = skew_aware_join(candidates, levels[-1], "items", "left_semi")
    return reduce(DataFrame.union, levels).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "item_set"
        ),
        F.size("items").alias("n_items"),
        "n_keys",
    )


def _order_pairs_by_frequency(pairs: DataFrame, key_items: DataFrame) -> DataFrame:
    a, b = F.col("item_a"), F.col("item_b")
    a_first = F.col("n_a") <= F.col("n_b")
    return with_item_counts(pairs, key_items).select(
        a,
        b,
        F.when(a_first, a).otherwise(b).alias("item"),
        F.when(a_first, b).otherwise(a).alias("next"),
        "n_keys",
    )


def _find_supporting_keys(
    pairs: DataFrame, key_items: DataFrame, block_size: int
) -> DataFrame:
    """Return ``(group_key, item, next)`` for each of ``pairs`` and each key containing both items.

    For small keys, enumerate their pairs and join them to ``pairs``. Large keys have far more
    pairs than are frequent, so join their items to ``pairs`` and semi-join on the second item.
    """
    items_with_size = materialize(with_group_size(key_items, "group_key", "size"))
    is_small = F.col("size") <= block_size
    tiling = Tiling(
        items_with_size.filter(is_small).withColumn("active", F.lit(True)), block_size
    )
    candidate_pairs = tiling.pairs().select(
        "group_key", F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")
    )
    large_key_items = items_with_size.filter(~is_small).select("group_key", "item")
    small_key_pairs = skew_aware_join(candidate_pairs, pairs, ["item_a", "item_b"])
    large_key_pairs = skew_aware_join(large_key_items, pairs, "item").join(
        large_key_items.toDF("group_key", "next"), ["group_key", "next"], "left_semi"
    )
    columns = ["group_key", "item", "next"]
    return small_key_pairs.select(*columns).union(large_key_pairs.select(*columns))
