"""A persisted table of pair weights, updated incrementally from each key/item delivery.

Every pair with a positive weight is stored with its exact weight, since it may meet a support
threshold later. A merge writes the new weight of each updated pair; superseded rows have lower
weights and are dropped during compaction. The key/item counts (`HOLDINGS`) behind the weights are
written in the same commit, so the two tables are always consistent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmill.operators.projection import holdings
from crawlmill.operators.projection_updates import added_weights
from crawlmill.relational import hint_hash_join
from crawlmill.sources.store import Store, Table
from crawlmill.sources.tables import read_tables
from crawlmill.workspace import materialize, new_folder, repartition_by_row_count

# Number of directories merged into one at each compaction tier; see `Store`.
FAN_IN = 8

HOLDINGS = Table(
    "holdings",
    "group_key string, item bigint, n bigint",
    lambda df: df.groupBy("group_key", "item").agg(F.sum("n").alias("n")),
    key="group_key",
)

PAIRS = Table(
    "pairs",
    "item_a bigint, item_b bigint, weight bigint",
    lambda df: df.groupBy("item_a", "item_b").agg(F.max("weight").alias("weight")),
    key="item_a",
)


def merge_incidence(
    incidence: DataFrame, folder: str, delivery: str, fan_in: int | None = FAN_IN
) -> bool:
    """Upsert pair weights from a delivery; return False if ``delivery`` was already merged."""
    store = Store(incidence.sparkSession, folder, fan_in)
    return not store.has_applied(delivery) and _commit(
        store, delivery, *_compute_deltas(store, incidence)
    )


def merge_and_compare(
    incidence: DataFrame, folder: str, delivery: str, fan_in: int | None = FAN_IN
) -> DataFrame:
    """Merge a delivery and return ``(item_a, item_b, old_weight, new_weight)`` per updated pair.

    Replaying a ``delivery`` is a no-op and returns no rows. Only the key/item counts for the
    delivery's keys and the pairs involving their items are looked up.
    """
    store = Store(incidence.sparkSession, folder, fan_in)
    if store.has_applied(delivery):
        empty_pairs = store.read_parts(PAIRS).limit(0)
        return _apply_weight_deltas(empty_pairs, empty_pairs)
    count_deltas, updated_pairs = _compute_deltas(store, incidence)
    updated_pairs = materialize(updated_pairs)
    _commit(store, delivery, count_deltas, updated_pairs)
    return updated_pairs


def _compute_deltas(store: Store, incidence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a delivery's key/item count deltas and the pairs whose weights it increases."""
    count_deltas = materialize(holdings(incidence))
    weight_deltas = materialize(
        added_weights(store.read_keys(HOLDINGS, count_deltas), count_deltas)
    )
    return count_deltas, _apply_weight_deltas(
        store.read_keys(PAIRS, weight_deltas), weight_deltas
    )


def _commit(
    store: Store, delivery: str, count_deltas: DataFrame, updated_pairs: DataFrame
) -> bool:
    weights = updated_pairs.selectExpr("item_a", "item_b", "new_weight AS weight")
    return store.merge({HOLDINGS: count_deltas, PAIRS: weights}, delivery)


def _apply_weight_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return old and new weights, using ``deltas`` as a hash join build side bounded per task."""
    join_keys = ["item_a", "item_b"]
    if stored.isEmpty():
        return deltas.selectExpr(*join_keys, "0L AS old_weight", "weight AS new_weight")
    n_pairs = deltas.count()
    old_weights = repartition_by_row_count(
        stored, n_pairs, *join_keys
    ).withColumnRenamed("weight", "old_weight")
    return (
        hint_hash_join(
            repartition_by_row_count(deltas, n_pairs, *join_keys).withColumnRenamed(
                "weight", "added"
            )
        )
        .join(old_weights, join_keys, "left")
        .groupBy(*join_keys, "added")
        .agg(F.expr("coalesce(max(old_weight), 0) AS old_weight"))
        .selectExpr(*join_keys, "old_weight", "old_weight + added AS new_weight")
    )


def stored_pairs(spark: SparkSession, folder: str, min_support: int = 1) -> DataFrame:
    """Read the current weight of every pair that meets ``min_support``."""
    return Store(spark, folder).read(PAIRS).filter(F.col("weight") >= min_support)


def item_pairs_merge(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_support: int = 2,
) -> DataFrame:
    """Load the initial weights, merge the delta, and return updated pairs meeting the support."""
    folder = out_dir or new_folder(spark, "pair_table")
    incidence, delta = read_tables(spark, tables_dir, "incidence", "incidence_delta")
    merge_incidence(incidence, folder, "incidence")
    updated_pairs = merge_and_compare(delta, folder, "incidence_delta")
    return updated_pairs.filter(F.col("new_weight") >= min_support)


ITEM_PAIRS_MERGE_SQL = """
WITH log AS (
    SELECT group_key, item, true AS is_old FROM incidence
    UNION ALL
    SELECT group_key, item, false FROM incidence_delta)
SELECT a.item AS item_a, b.item AS item_b,
       count(*) FILTER (a.is_old AND b.is_old) AS old_weight, count(*) AS new_weight
FROM log a JOIN log b ON a.group_key = b.group_key AND a.item < b.item
GROUP BY 1, 2 HAVING new_weight >= 2 AND new_weight > old_weight
"""
