"""Streaming jobs over the refetch feed: deduplication, hourly counts and latency aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlmill.functions.fetches import (
    FAST,
    MEDIUM,
    SLOW,
    delay_ms,
    latency_bucket,
    mark_to_timestamp,
)
from crawlmill.functions.numbers import round_down, truncated_ratio
from crawlmill.functions.urls import UNKNOWN
from crawlmill.operators.pages import page_delays, select_pages
from crawlmill.relational import skew_aware_join
from crawlmill.sources.clustered import LookupTable
from crawlmill.sources.layouts import URLINFOS
from crawlmill.sources.store import Store, Table
from crawlmill.streaming.runner import (
    start_append_stream,
    read_committed_rows,
    start_merge_stream,
)

UNKNOWN_HOUR = -1
LATE_AFTER_MINUTES = 60


def start_fetch_dedup(
    refetches: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated fetch records, dropping duplicates no matter how late they arrive."""
    return start_append_stream(
        refetches.select(*URLINFOS.fields).dropDuplicates(), folder, interval
    )


def distinct_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by `start_fetch_dedup`."""
    return read_committed_rows(spark, folder, URLINFOS.schema)


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    key_cols = rows.columns[:2]
    count_cols = rows.columns[2:]
    return rows.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


HOURLY_COUNTS = Table(
    "hourly_counts",
    "hour_mark bigint, http_code string, n_fetches bigint, "
    "n_slow bigint, n_medium bigint, n_fast bigint, n_late bigint",
    _sum_hourly_counts,
)


def count_by_hour(refetches: DataFrame) -> DataFrame:
    """Count fetches per hour and status, including counts per latency bucket and late arrivals."""
    mark = F.col("crawl_mark")
    bucket = latency_bucket(delay_ms())
    hour_mark = F.coalesce(round_down(mark, 60), F.lit(UNKNOWN_HOUR))
    return refetches.groupBy(hour_mark.alias("hour_mark"), "http_code").agg(
        F.count("*").alias("n_fetches"),
        F.count_if(bucket == SLOW).alias("n_slow"),
        F.count_if(bucket == MEDIUM).alias("n_medium"),
        F.count_if(bucket == FAST).alias("n_fast"),
        F.count_if(
            F.col("delivered_at") > mark_to_timestamp(mark + LATE_AFTER_MINUTES)
        ).alias("n_late"),
    )


def start_hourly_fetch_counts(
    refetches: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `count_by_hour`. Late records count toward their event-time hour."""
    return start_merge_stream(
        refetches,
        lambda batch, _: {HOURLY_COUNTS: count_by_hour(batch)},
        folder,
        interval,
    )


def hourly_fetch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by `start_hourly_fetch_counts`."""
    return Store(spark, folder).read(HOURLY_COUNTS)


def _sum_delays(rows: DataFrame) -> DataFrame:
    return rows.groupBy("first_dir").agg(
        F.sum("n_fetches").alias("n_fetches"),
        F.sum("total_ms").alias("total_ms"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )


DIR_DELAYS = Table(
    "dir_delays",
    "first_dir string, n_fetches bigint, total_ms bigint, max_delay_ms bigint",
    _sum_delays,
)


def start_dir_latency(
    refetches: DataFrame, urlids: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update delay totals per directory. Unmatched URL ids count as ``unknown``."""
    lookup = LookupTable(select_pages(urlids, "first_dir"), "url_id")

    def compute_changes(batch: DataFrame, _: Store) -> dict[Table, DataFrame]:
        by_url = page_delays(batch).groupBy("url_id")
        url_totals = by_url.agg(
            F.count("*").alias("n_fetches"),
            F.sum("delay_ms").alias("total_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
        with_dir = skew_aware_join(url_totals, lookup.covering(batch), "url_id", "left")
        return {DIR_DELAYS: _sum_delays(with_dir.fillna({"first_dir": UNKNOWN}))}

    return start_merge_stream(refetches, compute_changes, folder, interval)


def dir_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Read fetch count, truncated mean and max delay per directory from `start_dir_latency`."""
    mean = truncated_ratio(F.col("total_ms"), F.col("n_fetches"))
    totals = Store(spark, folder).read(DIR_DELAYS)
    return totals.select(
        "first_dir", "n_fetches", mean.alias("avg_delay_ms"), "max_delay_ms"
    )
