"""Helpers for joining per-document results back to their source rows with minimal text shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.relational import skew_aware_join

# At a few numeric fields per entry, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ENTRIES = 500_000


def row_key() -> Column:
    """Build a join key that disambiguates a null or duplicate ``doc_id``. Sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("hash"),
    ).alias("row")


ROW_KEY_SCHEMA = "row struct<anonymous: boolean, doc_id: bigint, hash: bigint>"


def lookup_join(
    df: DataFrame, lookup: DataFrame, n_entries: int, on: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow lookup table: broadcast if ``n_entries`` is small, else shuffle."""
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if broadcast_enabled and n_entries <= MAX_BROADCAST_ENTRIES:
        return df.join(F.broadcast(lookup), on, how)
    return skew_aware_join(df, lookup, on, how)
