"""A skew-resistant self-join that keeps tasks balanced regardless of key size.

The input consists of *entries*: one row per ``group_key`` and ``item``, each with a level from 0 to
``max_level``. Two entries with the same key form a pair if their levels sum to at least
``max_level``. By default the level is the boolean ``active`` column, so at least one entry of each
pair must be active.

A large key's entries are hash-partitioned into blocks within each level. Each pair of blocks whose
levels are high enough forms a *tile*, and the shuffle and join use tiles rather than keys. The
partition count is based on the number of output pairs, which adaptive query execution cannot infer
from the input size.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import explode_buckets, hash_bucket
from crawlmill.relational import skew_aware_join
from crawlmill.workspace import materialize, save_with_metrics, estimate_num_partitions

# Keys with more entries than this are *large* and are split into blocks of about this size.
BLOCK_SIZE = 256


class Tiling:
    """A tiled self-join of materialized entries. Pairs are counted eagerly and generated lazily."""

    def __init__(
        self,
        entries: DataFrame,
        block_size: int = BLOCK_SIZE,
        level_col: str = "active",
        max_level: int = 1,
    ):
        self._entries = entries.withColumn("level", F.col(level_col).cast("int"))
        self._top = max_level
        levels = range(max_level + 1)
        counts = [F.col(f"n_{i}") for i in levels]
        n_pairs = sum(
            counts[i] * ((counts[i] - 1) / 2) for i in levels if 2 * i >= max_level
        ) + sum(
            counts[a].cast("double") * counts[b]
            for a, b in combinations(levels, 2)
            if a + b >= max_level
        )
        # Number blocks from the highest level down, so the blocks a level joins with form a prefix.
        n_blocks = [F.ceil(counts[i] / block_size) for i in reversed(levels)]
        bounds = F.array(
            *[sum(n_blocks[:end], F.lit(0)) for end in range(max_level + 2)]
        )
        is_large = sum(counts) > block_size
        self.large_keys, totals = save_with_metrics(
            lambda key_counts: materialize(
                key_counts.filter(is_large).select(
                    "group_key",
                    sum(counts).alias("n_entries"),
                    bounds.alias("block_bounds"),
                )
            ),
            self._entries.groupBy("group_key").agg(
                *[F.count_if(F.col("level") == i).alias(f"n_{i}") for i in levels]
            ),
            all_keys=F.sum(n_pairs),
            large_keys=F.sum(F.when(is_large, n_pairs)),
        )
        self.n_pairs = totals["all_keys"] or 0
        self.n_pairs_of_large_keys = totals["large_keys"] or 0

    def pairs(self) -> DataFrame:
        """Return each pair once, with its entries aliased ``a`` and ``b``, lower item first."""
        tile_keys = ["group_key", "low_block", "high_block"]
        tiles = (
            self._copy_to_tiles().repartition(
                estimate_num_partitions(self._entries.sparkSession, self.n_pairs),
                *tile_keys,
            )
            # A tile's two blocks get opposite signs, and a block joined with itself gets 0.
            # Add this after the shuffle: a join directly on top of a repartition resets it to the
            # default partition count.
            .withColumn("side", F.expr("2 * block - low_block - high_block"))
        )
        return (
            tiles.alias("a")
            .join(tiles.alias("b").hint("merge"), tile_keys)
            .filter(
                f"a.side + b.side = 0 AND a.item < b.item AND a.level + b.level >= {self._top}"
            )
        )

    def _copy_to_tiles(self) -> DataFrame:
        """Replicate each entry once per block it joins with. A small key is a single block."""
        level = F.col("level")
        bounds = F.col("block_bounds")
        start = bounds[self._top - level]
        stop = bounds[self._top - level + 1]
        block = F.coalesce(start + hash_bucket("item", stop - start), F.lit(0))
        n_replicas = F.coalesce(bounds[level + 1], F.lit(1))
        return (
            skew_aware_join(self._entries, self.large_keys, "group_key", "left")
            .filter(n_replicas > 0)
            .select(
                *self._entries.columns,
                block.alias("block"),
                explode_buckets(n_replicas).alias("other"),
            )
            .withColumns(
                {
                    "low_block": F.least("block", "other"),
                    "high_block": F.greatest("block", "other"),
                }
            )
        )
