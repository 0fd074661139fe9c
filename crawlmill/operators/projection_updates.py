"""Incremental updates to the item projection as rows are appended to the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.tiles import BLOCK_SIZE, Tiling
from crawlmill.workspace import checkpoint, repartition_by_row_count


def added_weights(
    held: DataFrame, added: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``(item_a, item_b, weight)`` deltas for the new `holdings` rows in ``added``.

    Only pairs involving an entry with new rows are recomputed, so the existing counts in ``held``
    only need to cover the keys in ``added``. ``held`` may have multiple rows per key and item.
    """
    entries = checkpoint(
        held.withColumn("n_before", F.col("n"))
        .unionByName(added.withColumn("n_before", F.lit(0)))
        .groupBy("group_key", "item")
        .agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
        .withColumn("active", F.col("n") > F.col("n_before"))
    )
    tiling = Tiling(entries, block_size)
    weight_deltas = tiling.pairs().selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "a.n * b.n - a.n_before * b.n_before AS weight",
    )
    return (
        repartition_by_row_count(weight_deltas, tiling.n_pairs, "item_a", "item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("weight"))
    )
