"""The page link graph aggregated by first directory.

The URL dictionary grows with the crawl, so it is joined rather than collected. Links are streamed
through the source and target lookup joins and aggregated only by directory pair: pre-aggregating by
target would still leave about one row per two links. Adaptive query execution splits partitions
skewed by hot keys such as the home page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.urls import EXTERNAL, UNKNOWN, url_host
from crawlmill.operators.pages import exclude_self_links, select_pages
from crawlmill.relational import hint_hash_join, latest_per_key, skew_aware_join

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13


def dir_lookup(dirs: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Deduplicate the output of `with_first_dir` to one ``(url_id, first_dir)`` row per id.

    Keep the last row by ``line_no`` or, if that column is absent, the greatest directory.
    """
    filtered_dirs = dirs if keep_unknown else dirs.filter(F.col("first_dir") != UNKNOWN)
    order_column = "line_no" if "line_no" in dirs.columns else "first_dir"
    return latest_per_key(filtered_dirs, "url_id", [order_column], ["first_dir"])


def with_dir(
    df: DataFrame, lookup: DataFrame, prefix: str, default: str | None = None
) -> DataFrame:
    """Look up ``<prefix>_dir`` by ``<prefix>_id``. Drop unmatched rows if ``default`` is None."""
    id_column = f"{prefix}_id"
    dir_column = f"{prefix}_dir"
    renamed_lookup = lookup.withColumnsRenamed(
        {"url_id": id_column, "first_dir": dir_column}
    )
    if default is None:
        return skew_aware_join(df, renamed_lookup, id_column)
    return skew_aware_join(df, renamed_lookup, id_column, "left").fillna(
        {dir_column: default}
    )


def link_matrix(
    links: DataFrame, lookup: DataFrame, default_src_dir: str = UNKNOWN
) -> DataFrame:
    """Count each link once into ``(src_dir, dst_dir, n_links)``; unmatched targets are external."""
    with_src_dir = with_dir(
        links.select("src_id", "dst_id"), hint_hash_join(lookup), "src", default_src_dir
    )
    resolved = with_dir(with_src_dir, hint_hash_join(lookup), "dst", EXTERNAL)
    return sum_links(resolved.withColumn("n_links", F.lit(1)))


def sum_links(cells: DataFrame) -> DataFrame:
    """Sum ``n_links`` per directory pair."""
    return cells.groupBy("src_dir", "dst_dir").agg(F.sum("n_links").alias("n_links"))


def dir_outbound_links(
    links: DataFrame, dirs: DataFrame, legacy_sentinels: bool = False
) -> DataFrame:
    """Count outbound links per directory pair, including external, duplicate and self-links.

    With ``legacy_sentinels``, invalid URL rows match id -1, so a single invalid row relabels all
    external links as ``unknown``. This is for compatibility with consumers expecting those labels.
    """
    return link_matrix(links, dir_lookup(dirs, keep_unknown=legacy_sentinels))


def dir_inbound_links(links: DataFrame, dirs: DataFrame) -> DataFrame:
    """Count inbound links per directory pair. Unmatched source and target ids are ``external``."""
    return link_matrix(links, dir_lookup(dirs), EXTERNAL).select(
        "dst_dir", "src_dir", "n_links"
    )


def dir_internal_links(
    links: DataFrame, dirs: DataFrame, as_map: bool = False
) -> DataFrame:
    """Count links with both ids in the URL dictionary, once per matching pair of URL rows.

    ``as_map`` returns one row per source directory with a ``targets`` map from directory to count.
    That row grows with the number of directories, so large sites should use the long format.
    """
    url_row_counts = hint_hash_join(
        dirs.filter(F.col("first_dir") != UNKNOWN)
        .groupBy("url_id", "first_dir")
        .agg(F.count("*").alias("n_rows"))
    )
    with_src_dir = with_dir(links, url_row_counts, "src").selectExpr(
        "src_dir", "dst_id", "n_rows n_links"
    )
    weight = F.col("n_links") * F.col("n_rows")
    matrix = sum_links(
        with_dir(with_src_dir, url_row_counts, "dst").withColumn("n_links", weight)
    )
    if not as_map:
        return matrix
    targets = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("dst_dir", "n_links")))
    )
    return matrix.groupBy("src_dir").agg(targets.alias("targets"))


def dir_link_reciprocity(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """Count distinct page-to-page links, and how many are reciprocal, per directory pair.

    Grouping by the unordered page pair puts both directions of a link in the same group, which
    avoids a self-join.
    """
    lookup = select_pages(urlids, "first_dir")
    is_ascending = F.col("src_id") < F.col("dst_id")
    page_pairs = (
        exclude_self_links(links)
        .select(
            F.least("src_id", "dst_id").alias("low_id"),
            F.greatest("src_id", "dst_id").alias("high_id"),
            is_ascending.alias("upward"),
        )
        .groupBy("low_id", "high_id")
        .agg(F.bool_or("upward").alias("up"), F.bool_or(~F.col("upward")).alias("down"))
    )
    resolved = with_dir(with_dir(page_pairs, lookup, "low"), lookup, "high")
    edges = resolved.select(
        F.stack(
            F.lit(2), "low_dir", "high_dir", "up", "high_dir", "low_dir", "down"
        ).alias("src_dir", "dst_dir", "linked"),
        (F.col("up") & F.col("down")).alias("mutual"),
    ).filter("linked")
    return (
        edges.groupBy("src_dir", "dst_dir")
        .agg(F.count("*").alias("n_edges"), F.count_if("mutual").alias("n_mutual"))
        .withColumn("mutual_ratio", F.col("n_mutual") / F.col("n_edges"))
    )


def dir_external_hosts(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """Count external links, linking pages and nofollow links per directory and target host."""
    per_source = (
        links.filter(F.col("external_url").isNotNull())
        .groupBy("src_id", url_host("external_url").alias("host"))
        .agg(
            F.count("*").alias("n_links"),
            F.count_if(F.col("follow") == 0).alias("n_nofollow"),
        )
    )
    return (
        with_dir(per_source, select_pages(urlids, "first_dir"), "src", UNKNOWN)
        .groupBy("src_dir", "host")
        .agg(
            F.sum("n_links").alias("n_links"),
            F.count("*").alias("n_sources"),
            F.sum("n_nofollow").alias("n_nofollow"),
        )
    )


def approx_dir_linking_pages(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link matrix with an approximate distinct count of linking pages per cell.

    Tasks shuffle one HyperLogLog sketch per cell instead of every distinct source id.
    """
    lookup = select_pages(urlids, "first_dir")
    resolved = with_dir(
        with_dir(links, lookup, "dst", EXTERNAL), lookup, "src", UNKNOWN
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("src_id", SKETCH_BITS))
    return resolved.groupBy("src_dir", "dst_dir").agg(
        F.count("*").alias("n_links"),
        F.least(estimate, F.count("*")).alias("approx_sources"),
    )
