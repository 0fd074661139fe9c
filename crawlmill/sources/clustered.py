"""Parquet tables clustered by key, so a small batch reads only the rows matching its keys.

Rows are sorted by ``slot``, the hash bucket of their key. Reads push down a filter on the slot,
and Parquet statistics then skip the row groups and pages that cannot match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import hash_bucket
from crawlmill.relational import hint_hash_join, skew_aware_join
from crawlmill.workspace import materialize, save_with_metrics

SLOT = "slot int"
N_SLOTS = 2**30

# Small Parquet pages limit read amplification for point lookups.
WRITE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# Maximum slot counts for filtering by predicate pushdown and by broadcast semi join, respectively.
MAX_LISTED_SLOTS = 200
MAX_BROADCAST_SLOTS = 1_000_000

# Up to this row count, joining the full lookup table is cheaper than filtering it for each batch.
MAX_WHOLE_LOOKUP = 100_000


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Add ``slot``, then rebalance and sort by it for writing. Hot keys are split across tasks."""
    bucketed = rows.withColumn("slot", _slot(key))
    return bucketed.hint("rebalance", "slot").sortWithinPartitions("slot")


def filter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a clustered table to the rows whose ``key`` occurs in ``batch``, and drop ``slot``.

    Small key sets skip most of the data. Up to `MAX_BROADCAST_SLOTS`, the table is not shuffled.
    """
    keys = batch.select(F.col(key).cast(table.schema[key].dataType)).distinct()
    keys, metrics = save_with_metrics(
        materialize, keys.withColumn("slot", _slot(key)), n=F.count("*")
    )
    if metrics["n"] <= MAX_LISTED_SLOTS:
        # Equality predicates are checked per page; a long IN list is pushed down only as a range.
        predicates = [f"slot = {row.slot}" for row in keys.select("slot").collect()]
        table = table.filter(" OR ".join(predicates) or "false")
    elif metrics["n"] <= MAX_BROADCAST_SLOTS:
        table = table.join(F.broadcast(keys.select("slot")), "slot", "left_semi")
    else:
        keys = hint_hash_join(keys)
    return skew_aware_join(table.drop("slot"), keys.select(key), key, "left_semi")


class LookupTable:
    """A table that is materialized once and then joined to many batches."""

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._rows, metrics = save_with_metrics(materialize, rows, n=F.count("*"))
        self._is_clustered = metrics["n"] > MAX_WHOLE_LOOKUP
        if self._is_clustered:
            self._rows = materialize(cluster_by_key(self._rows, key), WRITE_OPTIONS)

    def covering(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``batch``, or the full table if it is small."""
        return (
            filter_by_keys(self._rows, batch, self._key)
            if self._is_clustered
            else self._rows
        )


def _slot(key: str) -> Column:
    return hash_bucket(key, N_SLOTS)
