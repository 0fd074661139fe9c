"""Redirect targets for pages that no longer exist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlmill.functions.fetches import OK_STATUS
from crawlmill.functions.urls import (
    strip_query_and_fragment,
    normalize_host,
    lower_case,
)
from crawlmill.operators.pages import get_latest_fetches, select_pages
from crawlmill.relational import skew_aware_join
from crawlmill.workspace import materialize

# HTTP 404 Not Found and 410 Gone.
GONE_STATUSES = ("404", "410")


def gone_page_redirects(urlids: DataFrame, urlinfos: DataFrame) -> DataFrame:
    """Match each 404/410 page to the live page on its host with the longest common path prefix.

    Prefixes consist of whole path segments. Ties are broken by fewest segments, then lowest id.
    The best target is computed once per prefix, and each gone page uses the target of its longest
    prefix that has one.
    """
    fetches = get_latest_fetches(urlinfos, "http_code")
    relevant_fetches = fetches.filter(
        F.col("http_code").isin(OK_STATUS, *GONE_STATUSES)
    )
    pages = materialize(
        select_pages(urlids, normalize_host().alias("host"), "path")
        .join(relevant_fetches, "url_id")
        .select(
            "url_id", "host", "path", (F.col("http_code") == OK_STATUS).alias("works")
        )
    )
    live_pages = pages.filter("works")
    gone_pages = pages.filter("NOT works").drop("works")
    prefix_targets = _explode_path_prefixes(live_pages).groupBy("folder")
    prefix_targets = prefix_targets.agg(
        F.min_by("url_id", F.struct("n_segments", "url_id")).alias("target_id")
    )
    best_matches = (
        skew_aware_join(_explode_path_prefixes(gone_pages), prefix_targets, "folder")
        .groupBy("url_id")
        .agg(
            F.max_by("target_id", "depth").alias("target_id"),
            F.max("depth").alias("n_shared"),
        )
    )
    target_paths = live_pages.selectExpr("url_id AS target_id", "path AS target_path")
    return gone_pages.join(
        skew_aware_join(best_matches, target_paths, "target_id"), "url_id", "left"
    ).select(*gone_pages.columns, "target_id", "target_path", "n_shared")


def _explode_path_prefixes(pages: DataFrame) -> DataFrame:
    """Return one row per path prefix, keyed by a cumulative 128-bit hash of the host and prefix."""
    segments = F.array_remove(F.split(lower_case(strip_query_and_fragment()), "/"), "")
    prefix_window = Window.partitionBy("url_id").orderBy("place")
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(seed), "host", "place", "segment")).over(
            prefix_window
        )
        for seed in range(2)
    ]
    return (
        pages.withColumn("segments", segments)
        .select("url_id", "host", F.size("segments").alias("n_segments"), "segments")
        .select(
            "url_id",
            "host",
            "n_segments",
            F.posexplode("segments").alias("place", "segment"),
        )
        .withColumns({"depth": F.col("place") + 1, "folder": F.array(*hash_parts)})
    )
