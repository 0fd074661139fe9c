"""Bipartite projection of a key/item log onto its items.

The *weight* of two distinct items is the number of row pairs that link them through a key: the
sum, over all keys, of the product of the two items' row counts for that key.

A key with n items produces about n^2/2 pairs, so the largest key dominates the cost of a naive
self-join. Two optimizations handle this skew while keeping the result exact:

* `project_item_pairs` prunes pairs from large keys that cannot reach the minimum support.
* `Tiling` splits the remaining pairs into bounded-size tiles and distributes them across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlmill.relational import skew_aware_join, top_per_group
from crawlmill.tiles import BLOCK_SIZE, Tiling
from crawlmill.workspace import materialize

# Deferring keys costs two extra passes, so it only pays off once large keys fill this many tiles.
MIN_TILES_TO_DEFER = 64

# Caps the map of deferred keys shuffled with each item. Any other large keys are paired in tiles.
MAX_DEFERRED_KEYS = 8

# Pruning distinguishes counts up to this value. Higher counts may generate unnecessary pairs.
MAX_COUNT_CLASS = 8


def holdings(incidence: DataFrame) -> DataFrame:
    """Count the rows per key and item, returning ``(group_key, item, n)``."""
    return incidence.groupBy("group_key", "item").agg(F.count("*").alias("n"))


def item_pairs(incidence: DataFrame, min_support: int = 2) -> DataFrame:
    """Return ``(item_a, item_b, weight)`` for pairs that meet ``min_support``, lower item first."""
    return project_item_pairs(materialize(holdings(incidence)), min_support)


def item_pair_count(incidence: DataFrame, min_support: int = 2) -> DataFrame:
    """Return a single row with ``n_pairs``, the row count of `item_pairs`."""
    return item_pairs(incidence, min_support).agg(F.count("*").alias("n_pairs"))


def count_shared_keys(key_items: DataFrame, min_keys: int) -> DataFrame:
    """Return ``(item_a, item_b, n_keys)`` for item pairs that share at least ``min_keys`` keys."""
    return project_item_pairs(
        key_items.withColumn("n", F.lit(1)), min_keys
    ).withColumnRenamed("weight", "n_keys")


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each ``(item_a, item_b, ...)`` into one ``(src, dst, ...)`` edge per direction."""
    endpoints = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "src", "dst"
    )
    return pairs.select(endpoints, *pairs.columns[2:])


def project_item_pairs(
    key_items: DataFrame,
    min_support: int,
    block_size: int = BLOCK_SIZE,
    n_leaders: int | None = None,
) -> DataFrame:
    """Return the item pairs that meet ``min_support``, given materialized `holdings` output.

    Each item *defers* its largest key, plus further large keys as long as its *strength* (the sum
    of its squared counts for those keys) stays below the support. Keys deferred by both items
    contribute at most the square root of the product of their strengths, and generate the pair only
    if that bound meets the support. Every other qualifying pair is generated by another key, and
    its remaining weight is looked up in the two items' maps of deferred keys. The largest key
    therefore only generates pairs that appear in the result.

    If ``n_leaders`` is set, a pair may be omitted when all of its weight comes from one key and
    neither item is in that key's top ``n_leaders``, ordered by count descending and then by item.
    Both items have at least as high a weight with each of those top items.
    """
    tiling = Tiling(key_items.withColumn("active", F.lit(True)), block_size)
    weight = F.sum(F.col("a.n") * F.col("b.n"))
    can_prune = min_support > 1 or n_leaders
    if can_prune and tiling.n_pairs_of_large_keys > MIN_TILES_TO_DEFER * block_size**2:
        n_deferred = min(max(min_support - 1, 1), MAX_DEFERRED_KEYS)
        entries = _defer_large_keys(
            key_items, tiling.large_keys, min_support, n_deferred, n_leaders
        )
        thresholds = [] if n_leaders else _strength_thresholds(min_support)
        max_level = max(len(thresholds), 1)
        level = sum(
            (F.expr(f"int(strength >= {threshold})") for threshold in thresholds),
            F.lit(0),
        )
        is_deferred = F.map_contains_key("deferred", F.col("group_key"))
        with_level = entries.withColumn(
            "level", F.when(is_deferred, level).otherwise(max_level)
        )
        tiling = Tiling(
            with_level.withColumn("deferred_level", level),
            block_size,
            "level",
            max_level,
        )
        is_pruned = F.col("a.deferred_level") + F.col("b.deferred_level") < max_level
        weight += F.max(F.when(is_pruned, _deferred_weight(n_deferred)).otherwise(0))
    return (
        tiling.pairs()
        .groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
        .agg(weight.alias("weight"))
        .filter(F.col("weight") >= min_support)
    )


def _defer_large_keys(
    key_items: DataFrame,
    large_keys: DataFrame,
    min_support: int,
    n_deferred: int,
    n_leaders: int | None,
) -> DataFrame:
    """Add each item's ``strength`` and ``deferred``, a map from deferred key to row count."""
    deferrable = skew_aware_join(key_items, large_keys, "group_key")
    if n_leaders:
        top_items = top_per_group(
            deferrable, "group_key", [F.desc("n"), "item"], n_leaders
        )
        deferrable = deferrable.join(top_items, ["group_key", "item"], "left_anti")
    strength = F.sum(F.pow("n", 2)).over(Window.partitionBy("item").orderBy("rank_no"))
    deferred = materialize(
        top_per_group(
            deferrable, "item", [F.desc("n_entries"), "group_key"], n_deferred
        )
        .withColumn("strength", strength)
        .filter((F.col("rank_no") == 1) | (F.col("strength") < min_support))
        .groupBy("item")
        .agg(
            F.max("strength").alias("strength"),
            F.map_from_entries(F.collect_list(F.struct("group_key", "n"))).alias(
                "deferred"
            ),
        )
    )
    return skew_aware_join(key_items, deferred, "item", "left")


def _strength_thresholds(min_support: int) -> list[int]:
    """Return the strength thresholds at which an item's level increases.

    If the product of two strengths reaches the squared support, their levels sum to at least the
    number of thresholds.
    """
    low_strengths = {
        min(n * n, min_support - 1) for n in range(1, MAX_COUNT_CLASS + 1)
    } | {min_support - 1}
    return [
        threshold
        for bound in low_strengths
        for threshold in (bound + 1, -(-(min_support**2) // bound))
    ]


def _deferred_weight(n_deferred: int) -> Column:
    """Return the weight contributed by the keys that both items of a pair defer."""
    key_sql = "get(map_keys(a.deferred), {0})"
    count_sql = "get(map_values(a.deferred), {0})"
    product_sql = f"coalesce({count_sql} * try_element_at(b.deferred, {key_sql}), 0)"
    return F.expr(
        " + ".join(product_sql.format(position) for position in range(n_deferred))
    )
