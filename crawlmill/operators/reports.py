"""Standard crawl reports on HTTP status, latency and H1 coverage.

These reports count rows without deduplicating pages: an id that is listed or fetched twice counts
twice. ``dirs`` is the output of `crawlmill.operators.pages.with_first_dir`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fetches import delay_ms, latency_bucket
from crawlmill.functions.numbers import WIDE_INTEGER, truncated_ratio
from crawlmill.functions.tags import H1
from crawlmill.functions.urls import UNKNOWN
from crawlmill.operators.pages import get_h1_page_ids, page_delays
from crawlmill.relational import hint_hash_join, skew_aware_join


def status_counts(urlinfos: DataFrame) -> DataFrame:
    """Count fetch records per HTTP status, grouping on the raw string value."""
    return urlinfos.groupBy("http_code").agg(F.count("*").alias("n_pages"))


def latency_buckets(urlinfos: DataFrame) -> DataFrame:
    """Count fetch records per latency bucket (1 = slow, 2 = medium, 3 = fast)."""
    bucket = latency_bucket(delay_ms()).alias("bucket")
    return urlinfos.groupBy(bucket).agg(F.count("*").alias("n_pages"))


def dir_page_counts(dirs: DataFrame) -> DataFrame:
    """Count URL rows per top-level directory, including ``unknown``."""
    return dirs.groupBy("first_dir").agg(F.count("*").alias("n_pages"))


def dir_latency(urlinfos: DataFrame, dirs: DataFrame) -> DataFrame:
    """Compute the truncated mean latency per directory over URL rows joined to their fetches.

    Fetches are pre-aggregated per id to avoid join fan-out.
    """
    per_url = (
        page_delays(urlinfos)
        .groupBy("url_id")
        .agg(F.sum("delay_ms").alias("total"), F.count("*").alias("n"))
    )
    total_delay, n_fetches = (
        F.sum(F.col(name).cast(WIDE_INTEGER)) for name in ("total", "n")
    )
    return (
        skew_aware_join(dirs, hint_hash_join(per_url), "url_id")
        .groupBy("first_dir")
        .agg(truncated_ratio(total_delay, n_fetches).alias("avg_delay_ms"))
    )


def dir_h1_coverage(
    page_tags: DataFrame, dirs: DataFrame, legacy_sentinels: bool = False
) -> DataFrame:
    """Compute the fraction of URL rows with an H1 per directory, omitting directories with none.

    ``legacy_sentinels`` supports consumers that expect the sentinel row ``("unknown", -1.0)``
    whenever the crawl has both an invalid URL row and a tag that is not an H1 or has a null id.
    """
    h1_flags = hint_hash_join(
        get_h1_page_ids(page_tags).withColumn("has_h1", F.lit(True))
    )
    coverage = (
        skew_aware_join(
            dirs.filter(F.col("first_dir") != UNKNOWN), h1_flags, "url_id", "left"
        )
        .groupBy("first_dir")
        .agg((F.count("has_h1") / F.count("*")).alias("h1_ratio"))
        .filter(F.col("h1_ratio") > 0)
    )
    if not legacy_sentinels:
        return coverage
    other_tags = page_tags.filter(
        ~F.col("tag_type").eqNullSafe(H1) | F.col("url_id").isNull()
    )
    sentinel_rows = dirs.filter((F.col("first_dir") == UNKNOWN) & other_tags.exists())
    return coverage.union(sentinel_rows.select("first_dir", F.lit(-1.0)).distinct())
