"""Page-level link audits: broken targets, orphan pages and the most linked pages."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fetches import OK_STATUS, is_failed
from crawlmill.functions.urls import CANONICAL, NO_ID
from crawlmill.operators.link_matrix import with_dir
from crawlmill.operators.pages import (
    get_latest_fetches,
    exclude_self_links,
    build_page_edges,
    page_ids,
    select_pages,
)
from crawlmill.operators.projection import count_shared_keys
from crawlmill.relational import skew_aware_join, top_per_group
from crawlmill.workspace import materialize

# Maximum number of partial sketches in the final merge stage.
SKETCH_FAN_IN = 256


def broken_link_targets(urlinfos: DataFrame, links: DataFrame) -> DataFrame:
    """Find link targets whose latest fetch failed, with inbound link and source page counts."""
    failed_targets = (
        get_latest_fetches(urlinfos, "http_code")
        .filter(is_failed())
        .toDF("dst_id", "http_code")
    )
    return (
        skew_aware_join(exclude_self_links(links), failed_targets, "dst_id")
        .groupBy("dst_id", "http_code")
        .agg(
            F.count("*").alias("n_links"),
            F.count_distinct("src_id").alias("n_sources"),
            F.min("src_id").alias("first_src_id"),
        )
    )


def canonical_audit(urlinfos: DataFrame, links: DataFrame) -> DataFrame:
    """Find pages whose canonical link is unusable by search engines and report the first issue.

    A page may declare ``several`` targets, in which case the lowest is reported. A single target
    may be ``external`` or, if it is another page, ``chained`` to a third, ``unfetched``, or
    ``not_ok`` by HTTP status. External targets are distinguished by ``canonical_url``.
    """
    external_url = F.when(F.col("dst_id") == NO_ID, F.col("external_url"))
    target = F.struct(
        F.col("dst_id").alias("canonical_id"), external_url.alias("canonical_url")
    )
    canonicals = (
        links.filter(F.col("link_type") == CANONICAL)
        .groupBy(F.col("src_id").alias("url_id"))
        .agg(
            F.min(target).alias("lowest"),
            (F.min(target) != F.max(target)).alias("several"),
        )
        .select("url_id", "lowest.*", "several")
    )
    has_multiple = F.col("several")
    is_self_link = F.col("canonical_id") == F.col("url_id")
    chain_flags = canonicals.select(
        "url_id", (has_multiple | ~is_self_link).alias("is_chained")
    )
    targets = get_latest_fetches(urlinfos, "http_code").join(
        chain_flags, "url_id", "full"
    )
    issue = (
        F.when(has_multiple, "several")
        .when(F.col("canonical_id") == NO_ID, "external")
        .when(is_self_link, None)
        .when(F.col("is_chained"), "chained")
        .when(F.col("http_code").isNull(), "unfetched")
        .when(F.col("http_code") != OK_STATUS, "not_ok")
    )
    targets = targets.withColumnRenamed("url_id", "canonical_id")
    return (
        skew_aware_join(canonicals, targets, "canonical_id", "left")
        .select(
            "url_id", "canonical_id", "canonical_url", "http_code", issue.alias("issue")
        )
        .filter(F.col("issue").isNotNull())
    )


def orphan_pages(urlids: DataFrame, urlinfos: DataFrame, links: DataFrame) -> DataFrame:
    """Find pages that no other page links to, with their latest HTTP status."""
    source_ids = page_ids(urlids).toDF("src_id")
    linked_ids = (
        skew_aware_join(exclude_self_links(links), source_ids, "src_id", "left_semi")
        .select(F.col("dst_id").alias("url_id"))
        .distinct()
    )
    return (
        select_pages(urlids, "first_dir", "path")
        .join(linked_ids, "url_id", "left_anti")
        .join(get_latest_fetches(urlinfos, "http_code"), "url_id", "left")
    )


def top_linked_pages(urlids: DataFrame, links: DataFrame, limit: int = 10) -> DataFrame:
    """Return each directory's top pages by distinct linking pages, with cross-directory counts."""
    lookup = select_pages(urlids, "first_dir")
    per_source_dir = (
        with_dir(exclude_self_links(links).distinct(), lookup, "src")
        .groupBy("dst_id", "src_dir")
        .agg(F.count("*").alias("n"))
    )
    cross_dir_count = F.when(
        F.col("src_dir") != F.col("dst_dir"), F.col("n")
    ).otherwise(0)
    per_page = (
        with_dir(per_source_dir, lookup, "dst")
        .groupBy(F.col("dst_dir").alias("first_dir"), F.col("dst_id").alias("url_id"))
        .agg(
            F.sum("n").alias("n_sources"),
            F.sum(cross_dir_count).alias("n_outside_sources"),
        )
    )
    return top_per_group(
        per_page, "first_dir", [F.desc("n_sources"), "url_id"], limit
    ).select("first_dir", "rank_no", "url_id", "n_sources", "n_outside_sources")


def cocited_pages(
    urlids: DataFrame, links: DataFrame, min_sources: int = 3
) -> DataFrame:
    """Find page pairs that have at least ``min_sources`` linking pages in common."""
    citations = build_page_edges(page_ids(urlids), links).select(
        F.col("src").alias("group_key"), F.col("dst").alias("item")
    )
    pairs = count_shared_keys(materialize(citations), min_sources)
    return pairs.toDF("page_a", "page_b", "n_sources")


def approx_heavy_link_targets(
    links: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find heavy hitters in one scan: targets that receive at least ``min_share`` of all links.

    The count error is at most ``max_error`` times the number of links, so targets within that
    margin below the threshold may also be returned. Each task builds a fixed-size frequent-items
    sketch, and the sketches are merged in two stages; link rows are never shuffled.
    """
    # Sketch error is at most 3.5 / n_counters of the input size; keep it within max_error / 2.
    n_counters = math.ceil(8 / max_error)
    cutoff = min_share - max_error / 2
    top_k = min(n_counters, math.ceil(2 / cutoff))
    partial_sketches = (
        links.select("dst_id", (F.spark_partition_id() % SKETCH_FAN_IN).alias("merger"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(dst_id, {n_counters})").alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input yields no groups.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n").alias("total_links"),
    )
    top_targets = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        top_targets.alias("dst_id", "approx_links"), "total_links"
    ).filter(F.col("approx_links") >= cutoff * F.col("total_links"))
