"""Incremental item co-occurrence projection over a key/item feed.

The job stores the key/item rows and the pairs of weight 2 or more. Pairs of weight 1, the vast
majority, are not stored, and for large keys they are never generated. Each batch therefore
recomputes the projection for the items of its keys, using every key that contains those items.

For frequent items, which nearly every batch affects, this would rescan much of the history. Such
items are promoted to *hubs*, whose keys are never looked up again. The few hub-to-hub weights are
maintained as running sums, and the weight between a hub and a non-hub item is derived from the
non-hub item's keys.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlmill.operators.projection import holdings, project_item_pairs
from crawlmill.operators.projection_updates import added_weights
from crawlmill.plans.pair_table import HOLDINGS, PAIRS
from crawlmill.relational import skew_aware_join
from crawlmill.sources.store import Store, Table
from crawlmill.streaming.runner import start_merge_stream
from crawlmill.workspace import materialize, run_concurrently

MIN_WEIGHT = 2

KEYS_BY_ITEM = replace(HOLDINGS, name="holders", key="item")

HUBS = Table("hubs", "item bigint")
HUB_KEY_ITEMS = replace(HOLDINGS, name="hub_holdings")
HUB_PAIRS = Table(
    "hub_pairs",
    PAIRS.schema,
    lambda df: df.groupBy("item_a", "item_b").agg(F.sum("weight").alias("weight")),
)


def start_item_pairs(
    incidence: DataFrame,
    folder: str,
    interval: str | None = None,
    hub_keys: int = 1000,
    max_hubs: int = 1000,
) -> StreamingQuery:
    """Incrementally update the item pairs. Rows with the same key are paired across batches.

    The first ``max_hubs`` items to reach ``hub_keys`` keys become hubs. Both settings affect only
    performance, never the result, and may be changed between restarts.
    """
    compute_changes = partial(_pair_changes, hub_keys=hub_keys, max_hubs=max_hubs)
    return start_merge_stream(incidence, compute_changes, folder, interval)


def item_pairs(
    spark: SparkSession, folder: str, min_support: int = MIN_WEIGHT
) -> DataFrame:
    """Return the pairs whose current weight is at least ``min_support``."""
    if min_support < MIN_WEIGHT:
        raise ValueError(f"the stream keeps no pairs below weight {MIN_WEIGHT}")
    pairs, hub_pairs = Store(spark, folder).read_together(PAIRS, HUB_PAIRS)
    normalized = pairs.selectExpr(
        "least(item_a, item_b)", "greatest(item_a, item_b)", "weight"
    )
    weights = HUB_PAIRS.combine(hub_pairs).union(normalized)
    return PAIRS.combine(weights.filter(F.col("weight") >= min_support))


def _pair_changes(
    batch: DataFrame, store: Store, hub_keys: int, max_hubs: int
) -> dict[Table, DataFrame]:
    """Compute changes for pairs among the items of the batch's keys; no others can gain weight."""
    hubs = [row.item for row in store.read(HUBS).collect()]
    is_hub = F.col("item").isin(hubs)
    new_rows = materialize(holdings(batch))
    affected = store.read_keys(HOLDINGS, new_rows).union(new_rows).filter(~is_hub)
    non_hub_rows = store.read_keys(KEYS_BY_ITEM, affected).union(
        new_rows.filter(~is_hub)
    )
    non_hub_rows = materialize(HOLDINGS.combine(non_hub_rows))
    hub_rows = materialize(store.read_keys(HUB_KEY_ITEMS, non_hub_rows.union(new_rows)))

    def compute_hub_changes() -> dict[Table, DataFrame]:
        frequent = (
            non_hub_rows.groupBy("item").count().filter(F.col("count") >= hub_keys)
        )
        promoted = frequent.orderBy(F.desc("count"), "item").limit(
            max(max_hubs - len(hubs), 0)
        )
        promoted = materialize(promoted.select("item"))
        # Backfill the running sums by treating a new hub's full history as part of this batch.
        delta = new_rows.filter(is_hub).union(
            skew_aware_join(non_hub_rows, promoted, "item", "left_semi")
        )
        return {
            HUBS: promoted,
            HUB_KEY_ITEMS: delta,
            HUB_PAIRS: added_weights(hub_rows, delta),
        }

    key_items = HOLDINGS.combine(hub_rows.union(new_rows.filter(is_hub))).union(
        non_hub_rows
    )
    hub_changes, updated = run_concurrently(
        store.spark,
        compute_hub_changes,
        partial(_get_updated_pairs, store, key_items, hubs),
    )
    return {
        HOLDINGS: new_rows,
        KEYS_BY_ITEM: new_rows.filter(~is_hub),
        PAIRS: updated,
        **hub_changes,
    }


def _get_updated_pairs(store: Store, held: DataFrame, hubs: list[int]) -> DataFrame:
    """Return new or changed pairs that contain at most one hub.

    The hub goes in ``item_b`` because pairs are looked up by ``item_a``.
    """
    a_is_hub, b_is_hub = (F.col(name).isin(hubs) for name in ("item_a", "item_b"))
    pairs = project_item_pairs(materialize(held), MIN_WEIGHT).filter(
        ~(a_is_hub & b_is_hub)
    )
    swapped_columns = {
        name: F.when(a_is_hub, F.col(other)).otherwise(F.col(name))
        for name, other in (("item_a", "item_b"), ("item_b", "item_a"))
    }
    pairs = materialize(pairs.withColumns(swapped_columns))
    return pairs.join(store.read_keys(PAIRS, pairs), pairs.columns, "left_anti")
