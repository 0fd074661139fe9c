"""Cost and output size estimates for choosing a support threshold before running a projection."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import WIDE_INTEGER, truncated_ratio
from crawlmill.operators.projection import (
    to_bidirectional_edges,
    holdings,
    project_item_pairs,
)
from crawlmill.relational import with_running_totals, skew_aware_join
from crawlmill.workspace import checkpoint, materialize


def key_profile(
    df: DataFrame, key: str = "group_key", value: str = "item"
) -> DataFrame:
    """Return a single row with the row and distinct key counts. A null value fails the job."""
    validated_value = F.coalesce(F.col(value), F.raise_error(f"a row has no {value}"))
    return df.agg(
        F.count(validated_value).alias("n_rows"), F.count_distinct(key).alias("n_keys")
    )


def compute_key_costs(key_items: DataFrame) -> DataFrame:
    """Compute the row count (``size``) and total weight (``n_row_pairs``) per key in `holdings`."""
    n = F.col("n").cast(WIDE_INTEGER)
    n_row_pairs = truncated_ratio(F.sum(n) * F.sum(n) - F.sum(n * n), F.lit(2))
    return key_items.groupBy("group_key").agg(
        F.sum("n").alias("size"), n_row_pairs.alias("n_row_pairs")
    )


def projection_cost_profile(incidence: DataFrame) -> DataFrame:
    """Count keys, rows and row pairs per power-of-two key size bucket, without generating pairs."""
    size_from = F.expr("shiftleft(1L, length(bin(size)) - 1)")
    return (
        compute_key_costs(holdings(incidence))
        .groupBy(size_from.alias("size_from"))
        .agg(
            F.count("*").alias("n_keys"),
            F.sum("size").alias("n_rows"),
            F.max("size").alias("max_size"),
            F.sum("n_row_pairs").alias("n_row_pairs"),
        )
    )


def support_sweep(incidence: DataFrame) -> DataFrame:
    """Count the pairs at each observed weight, and the pairs and items retained at that support.

    Pairs of weight 1 are by far the most common and are never generated. Their count is derived by
    subtracting the weight of all other pairs from the total weight.
    """
    key_items = materialize(holdings(incidence))
    keys_with_pairs = checkpoint(
        compute_key_costs(key_items).filter(F.col("n_row_pairs") > 0)
    )
    pairs = materialize(project_item_pairs(key_items, 2))
    paired_items = skew_aware_join(key_items, keys_with_pairs, "group_key", "left_semi")
    max_weight_per_item = (
        to_bidirectional_edges(pairs)
        .select(F.col("src").alias("item"), "weight")
        .union(paired_items.select("item", F.lit(1)))
        .groupBy("item")
        .agg(F.max("weight").alias("weight"))
    )
    histogram = (
        max_weight_per_item.selectExpr(
            "weight AS support", "0 AS n_pairs", "1 AS n_items"
        )
        .union(pairs.selectExpr("weight", "1", "0"))
        .union(keys_with_pairs.selectExpr("1", "n_row_pairs", "0"))
        .union(pairs.selectExpr("1", "-weight", "0"))
        .groupBy("support")
        .agg(F.sum("n_pairs").alias("n_pairs_at"), F.sum("n_items").alias("n_items_at"))
        .filter(F.col("n_pairs_at") > 0)
    )
    support = F.col("support")
    return with_running_totals(
        checkpoint(histogram),
        group=[],
        band=-F.shiftright(support, 16),
        order=[support.desc()],
        n_pairs_kept="n_pairs_at",
        n_items_kept="n_items_at",
    ).drop("n_items_at")


def approx_item_pair_count(
    incidence: DataFrame,
    supports: Sequence[int] = (1, 2, 5),
    standard_error: float = 0.02,
    n_colours: int | None = None,
) -> DataFrame:
    """Estimate how many pairs meet each support, returning ``(support, approx_pairs, n_colours)``.

    Items are hashed into c buckets, or colours, and pairs are only generated within a bucket
    (colourful sampling, Pagh and Tsourakakis 2012). All rows are used and sampled pairs get their
    exact weight, so c times their count is an unbiased estimate. Unless ``n_colours`` fixes c,
    supports with too few sampled pairs for the relative ``standard_error`` are recounted with fewer
    buckets. A single bucket gives the exact count.
    """
    key_items = materialize(holdings(incidence))
    min_sample_size = 0 if n_colours else standard_error**-2
    if not n_colours:
        total_weight = (
            compute_key_costs(key_items).agg(F.sum("n_row_pairs")).first()[0] or 0
        )
        # Oversample so that the first pass is usually enough for the higher supports too.
        n_colours = int(total_weight / (100 * min_sample_size))
    pending, estimates, colours_used = sorted(set(supports)), {}, []
    while pending:
        n_colours = max(n_colours, 1)
        counts = _count_pairs_within_buckets(key_items, pending, n_colours)
        for support, count in zip(pending, counts):
            if count >= min_sample_size or n_colours == 1:
                estimates[support] = min([count * n_colours, *estimates.values()])
                colours_used.append(n_colours)
        pending = [support for support in pending if support not in estimates]
        if pending:
            n_colours = int(
                n_colours * (counts[-len(pending)] + 1) / (2 * min_sample_size)
            )
    result = {
        "support": [*estimates],
        "approx_pairs": [*estimates.values()],
        "n_colours": colours_used,
    }
    schema = "support int, approx_pairs bigint, n_colours bigint"
    return incidence.sparkSession.createDataFrame(pa.table(result), schema)


def _count_pairs_within_buckets(
    key_items: DataFrame, supports: list[int], n_colours: int
) -> Sequence[int]:
    # Hash twice; otherwise all items in a bucket could land in the same block of a large key.
    bucket = F.pmod(F.xxhash64(F.xxhash64("item")), F.lit(n_colours)).alias("colour")
    bucketed = key_items.withColumn("group_key", F.struct("group_key", bucket))
    counts = [F.count_if(F.col("weight") >= support) for support in supports]
    return project_item_pairs(bucketed, supports[0]).agg(*counts).first()
