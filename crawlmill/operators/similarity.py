"""Set similarity between items or between keys. Duplicate key/item rows are ignored."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import hash_bucket, truncated_ratio
from crawlmill.operators.projection import holdings, count_shared_keys
from crawlmill.relational import with_running_totals, skew_aware_join, with_group_size
from crawlmill.tiles import Tiling
from crawlmill.workspace import materialize

# Each set uses the largest signature width that yields at most `MAX_GROWTH` signatures per element.
WIDEST_SIGNATURE = 3
MAX_GROWTH = 2
MAX_SIGNED_SIZE = 64


def item_pair_scores(incidence: DataFrame, min_keys: int = 2) -> DataFrame:
    """Compute Jaccard, lift and both confidences for pairs sharing at least ``min_keys`` keys."""
    key_items = materialize(holdings(incidence))
    total_keys = key_items.agg(F.count_distinct("group_key")).scalar()
    n_both, n_a, n_b = (F.col(name).cast("double") for name in ("n_keys", "n_a", "n_b"))
    return with_item_counts(count_shared_keys(key_items, min_keys), key_items).select(
        "item_a",
        "item_b",
        F.col("n_keys").alias("n_both"),
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both * total_keys / (n_a * n_b)).alias("lift"),
        (n_both / n_a).alias("confidence_ab"),
        (n_both / n_b).alias("confidence_ba"),
    )


def with_item_counts(pairs: DataFrame, key_items: DataFrame) -> DataFrame:
    """Add ``n_a`` and ``n_b``, the number of keys containing ``item_a`` and ``item_b``."""
    counts = key_items.groupBy("item").count()
    for side in "ab":
        pairs = skew_aware_join(
            pairs, counts.toDF(f"item_{side}", f"n_{side}"), f"item_{side}"
        )
    return pairs


def similar_keys(
    incidence: DataFrame, min_jaccard: Fraction = Fraction(3, 5), min_shared: int = 5
) -> DataFrame:
    """Return all key pairs whose item sets meet ``min_jaccard`` and ``min_shared``."""
    pairs = similar_sets(
        incidence.select("group_key", "item"), min_jaccard, min_shared=min_shared
    )
    return pairs.toDF("key_a", "key_b", "n_shared", "jaccard")


def similar_items(
    incidence: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_keys: int = 5
) -> DataFrame:
    """Return all item pairs that meet ``min_jaccard`` and have at least ``min_keys`` keys each."""
    pairs = similar_sets(
        incidence.select("item", "group_key"), min_jaccard, min_size=min_keys
    )
    return pairs.drop("n_shared").toDF("item_a", "item_b", "jaccard")


def similar_sets(
    members: DataFrame, min_jaccard: Fraction, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Run an exact Jaccard self-join on the sets in a two-column ``(set, element)`` table.

    Returns ``(set_a, set_b, n_shared, jaccard)``. With elements sorted by ascending frequency, two
    sets that share t elements must share at least w in the prefixes that exclude their last t - w
    (extended prefix filter, Wang, Li and Feng 2012). Large sets are therefore joined on their rare
    elements. Small sets may have none, so they are joined on *signatures* that combine two or three
    elements. Each candidate pair is then verified by computing its exact overlap.
    """
    min_size = max(min_size, min_shared)
    members = materialize(
        with_group_size(
            members.toDF("set_id", "element").distinct(), "set_id", "size"
        ).filter(F.col("size") >= min_size)
    )
    candidates = _candidates(
        _rank_elements_by_frequency(members), min_jaccard, min_shared, min_size
    )
    n_shared = F.col("n_shared")
    union_size = F.col("total_size") - n_shared
    meets_jaccard = (
        n_shared * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    return (
        _count_shared_elements(candidates, members.select("set_id", "element"))
        .filter(meets_jaccard & (n_shared >= min_shared))
        .select(
            F.least("smaller", "larger").alias("set_a"),
            F.greatest("smaller", "larger").alias("set_b"),
            "n_shared",
            (n_shared / union_size).alias("jaccard"),
        )
    )


def _rank_elements_by_frequency(members: DataFrame) -> DataFrame:
    """Add ``n_after``, the number of later elements in the set when sorted rarest first."""
    # Any order is valid if all sets use it. Hashing within a frequency bucket keeps bands small.
    band = F.floor(4 * F.log2("frequency")) * 1024 + hash_bucket("element", 1024)
    with_frequency = materialize(with_group_size(members, "element", "frequency"))
    ordered = with_running_totals(
        with_frequency.withColumn("one", F.lit(1)),
        ["set_id"],
        band,
        ["element"],
        position="one",
    )
    return ordered.withColumn("n_after", F.col("size") - F.col("position"))


def _candidates(
    ordered: DataFrame, min_jaccard: Fraction, min_shared: int, min_size: int
) -> DataFrame:
    def get_min_overlap(ratio: Fraction, count: Column) -> Column:
        scaled = count * ratio.numerator + (ratio.denominator - 1)
        return F.greatest(
            truncated_ratio(scaled, F.lit(ratio.denominator)), F.lit(min_shared)
        )

    # Similar sets overlap by at least this fraction of their combined size. For the smaller set,
    # this bound is tighter than one based on its own size, so it can probe with a shorter prefix.
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    size, n_after = F.col("size"), F.col("n_after")
    min_matches = min(2, _min_overlap(min_size, min_jaccard, min_shared))
    tiers, max_tier_size = _signature_tiers(min_jaccard, min_shared, min_size)
    prefixes = materialize(
        ordered.filter(
            n_after + WIDEST_SIGNATURE >= get_min_overlap(min_jaccard, size)
        ).selectExpr(
            "set_id AS item", "size", "n_after", "xxhash64(element) AS group_key"
        )
    )
    entries = prefixes.filter(
        (size >= math.ceil(min_jaccard * (max_tier_size + 1)))
        & (n_after + min_matches >= get_min_overlap(min_jaccard, size))
    ).withColumns(
        {
            "width": F.lit(1),
            "active": n_after + min_matches >= get_min_overlap(overlap_ratio, 2 * size),
        }
    )

    prefix_array = F.sort_array(F.collect_list(F.struct("n_after", "group_key"))).alias(
        "prefix"
    )
    small_sets = (
        prefixes.filter(size <= max_tier_size).groupBy("item", "size").agg(prefix_array)
    )
    for width, tier_min, tier_max in tiers:
        # A pair belongs to the tier of its larger set. Sets below the tier are added as inactive.
        cross_tier_overlap = get_min_overlap(overlap_ratio, size + tier_min)
        required_overlap = F.when(
            size >= tier_min, get_min_overlap(min_jaccard, size)
        ).otherwise(cross_tier_overlap)
        tier_prefix = F.slice(
            F.reverse("prefix"), 1, (size - required_overlap + width).cast("int")
        )
        signatures = _build_prefix_signatures(
            small_sets.filter(size.between(required_overlap, tier_max)),
            tier_prefix,
            width,
        )
        entries = entries.union(signatures.select("*", F.lit(width), size >= tier_min))

    total_size = F.col("a.size") + F.col("b.size")
    min_pair_overlap = get_min_overlap(overlap_ratio, total_size)
    a_is_smaller = F.col("a.size") <= F.col("b.size")
    n_prefix_matches = F.greatest("a.width", F.lit(min_matches))
    return (
        Tiling(materialize(entries))
        .pairs()
        .filter(F.least("a.size", "b.size") >= min_pair_overlap)
        .filter(
            F.least("a.n_after", "b.n_after") + n_prefix_matches >= min_pair_overlap
        )
        .groupBy(
            F.when(a_is_smaller, F.col("a.item"))
            .otherwise(F.col("b.item"))
            .alias("smaller"),
            F.when(a_is_smaller, F.col("b.item"))
            .otherwise(F.col("a.item"))
            .alias("larger"),
            total_size.alias("total_size"),
        )
        .agg(F.sum("a.width").alias("n_witnesses"))
        .filter(F.col("n_witnesses") >= min_matches)
        .drop("n_witnesses")
    )


def _min_overlap(size: int, min_jaccard: Fraction, min_shared: int) -> int:
    return max(min_shared, math.ceil(min_jaccard * size))


def _signature_tiers(
    min_jaccard: Fraction, min_shared: int, min_size: int
) -> tuple[list[tuple[int, int, int]], int]:
    """Return the ``(width, min set size, max set size)`` tiers and the largest size they cover."""
    tiers, size = [], min_size
    for width in range(WIDEST_SIGNATURE, 1, -1):
        tier_min = size
        while size <= MAX_SIGNED_SIZE:
            overlap = _min_overlap(size, min_jaccard, min_shared)
            if (
                overlap < width
                or math.comb(size - overlap + width, width) > MAX_GROWTH * size
            ):
                break
            size += 1
        tiers += [(width, tier_min, size - 1)] * (size > tier_min)
    return tiers, size - 1


def _build_prefix_signatures(sets: DataFrame, prefix: Column, width: int) -> DataFrame:
    """Hash each combination of ``width`` prefix elements, keeping the last one's ``n_after``."""
    signatures = sets.select(
        "item", "size", prefix.alias("rest"), F.lit(width).alias("group_key")
    )
    for _ in range(width):
        signatures = signatures.select(
            "*", F.posexplode("rest").alias("at", "next")
        ).selectExpr(
            *("item", "size", "next.n_after"),
            "xxhash64(group_key, next.group_key) AS group_key",
            "slice(rest, at + 2, size(rest)) AS rest",
        )
    return signatures.drop("rest")


def _count_shared_elements(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's shared elements with a semi-join, to avoid collecting a set into one row."""
    elements = skew_aware_join(
        members.toDF("smaller", "element"), candidates, "smaller"
    )
    return (
        elements.join(
            members.toDF("larger", "element"), ["larger", "element"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
    )
