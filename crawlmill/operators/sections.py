"""Summaries of a crawl by directory, host, folder and depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fetches import is_failed, status_class
from crawlmill.functions.numbers import truncated_mean, truncated_ratio
from crawlmill.functions.urls import normalize_host, parent_dir
from crawlmill.operators.link_matrix import link_matrix
from crawlmill.operators.pages import (
    get_latest_fetches,
    select_pages,
    pages_with_fetch_and_h1,
)
from crawlmill.relational import with_running_totals
from crawlmill.workspace import checkpoint, materialize, save_with_metrics

ROLLUP_ALL_LABEL = "*"
UNKNOWN_DEPTH = -1


def dir_scorecard(
    urlids: DataFrame, urlinfos: DataFrame, page_tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Summarize distinct pages, failures, latency, H1 coverage and link flow per directory.

    Pages are materialized once and reused for the page metrics and the link lookups. Pages and
    link flow then share one aggregation, because the number of directories grows with the crawl.
    """
    page_rows = materialize(
        pages_with_fetch_and_h1(
            urlids, urlinfos, page_tags, ["first_dir"], ["http_code", "delay_ms"]
        )
    )
    link_flow = _link_flow(link_matrix(links, page_rows.select("url_id", "first_dir")))
    return (
        page_rows.unionByName(link_flow, allowMissingColumns=True)
        .groupBy("first_dir")
        .agg(
            F.count("url_id").alias("n_pages"),
            F.count("http_code").alias("n_fetched"),
            F.count_if(is_failed()).alias("n_failed"),
            truncated_mean("delay_ms").alias("avg_delay_ms"),
            F.try_divide(F.count_if("has_h1"), F.count("url_id")).alias("h1_ratio"),
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in link_flow.columns[1:]
            ],
        )
        .filter(F.col("n_pages") > 0)
    )


def _link_flow(matrix: DataFrame) -> DataFrame:
    endpoints = matrix.select(
        F.posexplode(F.array("src_dir", "dst_dir")).alias("end", "first_dir"),
        (F.col("src_dir") == F.col("dst_dir")).alias("within"),
        "n_links",
    )
    is_source = F.col("end") == 0
    is_same_dir = F.col("within")
    n_links = F.col("n_links")
    return endpoints.select(
        "first_dir",
        F.when(is_same_dir & is_source, n_links).alias("n_links_within"),
        F.when(~is_same_dir & is_source, n_links).alias("n_links_out"),
        F.when(~is_same_dir & ~is_source, n_links).alias("n_links_in"),
    )


def host_dir_status_rollup(urlids: DataFrame, urlinfos: DataFrame) -> DataFrame:
    """Roll up fetches, pages and bytes per status class at directory, host and site level.

    Each page belongs to one host and directory, so after aggregating to one row per page and status
    class, a plain count gives the distinct page count at every level.
    """
    per_page = urlinfos.groupBy("url_id", status_class().alias("status_class")).agg(
        F.count("*").alias("n_fetches"),
        F.sum(F.coalesce("byte_size", F.lit(0))).alias("total_bytes"),
    )
    with_host_dir = per_page.join(
        select_pages(urlids, normalize_host().alias("host"), "first_dir"), "url_id"
    )
    group_cols = ["status_class", "host", "first_dir"]
    totals = with_host_dir.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("n_fetches").alias("n_fetches"),
        F.count("*").alias("n_pages"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    scope = (
        F.when(F.col("host").isNull(), "site")
        .when(F.col("first_dir").isNull(), "host")
        .otherwise("dir")
    )
    return totals.select(
        scope.alias("scope"),
        F.coalesce("host", F.lit(ROLLUP_ALL_LABEL)).alias("host"),
        F.coalesce("first_dir", F.lit(ROLLUP_ALL_LABEL)).alias("first_dir"),
        "status_class",
        "n_fetches",
        "n_pages",
        "total_bytes",
    )


def path_tree_rollup(
    urlids: DataFrame, urlinfos: DataFrame, page_tags: DataFrame
) -> DataFrame:
    """Roll up page count, H1 page count and mean latency for every folder in the path tree.

    Pages are pre-aggregated by parent folder, so only those totals are exploded to the ancestors.
    """
    leaf = parent_dir().alias("leaf")
    leaf_totals = (
        pages_with_fetch_and_h1(urlids, urlinfos, page_tags, [leaf], ["delay_ms"])
        .groupBy("leaf")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if("has_h1").alias("n_h1"),
            F.sum("delay_ms").alias("total_ms"),
            F.count("delay_ms").alias("n_fetched"),
        )
    )
    levels = F.sequence(F.lit(0), F.regexp_count("leaf", F.lit("/")) - 1)
    folder = F.concat(F.expr("substring_index(leaf, '/', tree_level + 1)"), F.lit("/"))
    return (
        leaf_totals.withColumn("tree_level", F.explode(levels))
        .groupBy(folder.alias("folder"), "tree_level")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_h1").alias("n_h1"),
            truncated_ratio(F.sum("total_ms"), F.sum("n_fetched")).alias(
                "avg_delay_ms"
            ),
        )
    )


def depth_profile(urlinfos: DataFrame) -> DataFrame:
    """Summarize pages, failures, mean latency and the cumulative share of pages per crawl depth.

    Null and negative depths are grouped as depth -1 and excluded from the cumulative share.
    """
    depth = F.col("depth")
    per_depth = (
        get_latest_fetches(urlinfos, "depth", "http_code", "delay_ms")
        .groupBy(F.when(depth >= 0, depth).otherwise(UNKNOWN_DEPTH).alias("depth"))
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(is_failed()).alias("n_failed"),
            truncated_mean("delay_ms").alias("avg_delay_ms"),
        )
        .withColumn("n_placed", F.when(depth >= 0, F.col("n_pages")))
    )
    per_depth, metrics = save_with_metrics(
        checkpoint, per_depth, n_placed=F.sum("n_placed")
    )
    running_totals = with_running_totals(
        per_depth, [], F.shiftright(depth, 16), [depth], n_so_far="n_placed"
    )
    cumulative_share = F.col("n_so_far") / F.lit(metrics["n_placed"])
    return running_totals.select(
        "depth",
        "n_pages",
        "n_failed",
        "avg_delay_ms",
        cumulative_share.alias("cumulative_share"),
    )
