"""URL selection for a site's XML sitemaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fetches import OK_STATUS
from crawlmill.functions.numbers import hash_bucket
from crawlmill.functions.urls import (
    CANONICAL,
    REDIRECT,
    WEB_PROTOCOLS,
    lower_case,
    percent_encode,
)
from crawlmill.operators.pages import get_latest_fetches, select_pages
from crawlmill.relational import with_running_totals, with_group_size
from crawlmill.workspace import materialize

# The sitemap protocol requires URLs to be shorter than this many characters.
LOC_LIMIT = 2048


def sitemap_entries(
    urlids: DataFrame,
    urlinfos: DataFrame,
    links: DataFrame,
    locs_per_file: int = 10_000,
) -> DataFrame:
    """Return ``(site, loc, url_id, file_no)`` for each live, canonical, non-redirecting URL.

    Pages are deduplicated by URL, keeping the lowest id. Each site uses as few files as possible,
    and its URLs are numbered in hash buckets of about one file each.
    """
    link_type = F.col("link_type")
    is_alias = (link_type == REDIRECT) | (link_type == CANONICAL) & (
        F.col("src_id") != F.col("dst_id")
    )
    aliases = links.filter(is_alias).select(F.col("src_id").alias("url_id")).distinct()
    live_pages = get_latest_fetches(urlinfos, "http_code").filter(
        F.col("http_code") == OK_STATUS
    )
    site = F.concat("protocol", F.lit("://"), lower_case("host"))
    loc = percent_encode(F.concat(site, F.substring_index("path", "#", 1)))
    locs = materialize(
        select_pages(urlids, "protocol", "host", "path")
        .filter(F.col("protocol").isin(*WEB_PROTOCOLS) & (F.col("host") != ""))
        .join(live_pages, "url_id", "left_semi")
        .join(aliases, "url_id", "left_anti")
        .groupBy(site.alias("site"), loc.alias("loc"))
        .agg(F.min("url_id").alias("url_id"))
        .filter(F.length("loc") < LOC_LIMIT)
    )
    with_site_size = with_group_size(locs, "site", "n_locs").withColumn("one", F.lit(1))
    band = hash_bucket("loc", F.ceil(F.col("n_locs") / locs_per_file))
    return with_running_totals(
        with_site_size, ["site"], band, ["loc"], nth="one"
    ).selectExpr(*locs.columns, f"int((nth - 1) div {locs_per_file} + 1) AS file_no")
