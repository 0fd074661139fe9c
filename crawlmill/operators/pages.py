"""Page-level tables shared by the crawl analyses.

A *page* is an id with a valid row in the URL dictionary; if there are several, the last is used.
A page's *fetch* is its latest fetch record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fetches import delay_ms
from crawlmill.functions.tags import H1
from crawlmill.functions.urls import (
    NO_ID,
    UNKNOWN,
    first_dir,
    normalize_host,
    is_valid_url,
)
from crawlmill.graph.adjacency import induced_subgraph_edges, in_and_out_degrees
from crawlmill.relational import hint_hash_join, latest_per_key
from crawlmill.workspace import repartition_by_row_count


def with_first_dir(urlids: DataFrame) -> DataFrame:
    """Label every URL row with its first directory. Invalid rows get id -1 and ``unknown``.

    ``line_no`` is preserved if present.
    """
    is_valid = is_valid_url()
    return urlids.select(
        *[name for name in urlids.columns if name == "line_no"],
        F.when(is_valid, F.col("url_id")).otherwise(NO_ID).alias("url_id"),
        F.when(is_valid, first_dir()).otherwise(UNKNOWN).alias("first_dir"),
    )


def select_pages(urlids: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per page with ``url_id`` and ``columns``, which may include ``first_dir``."""
    valid_urls = urlids.filter(is_valid_url()).withColumn("first_dir", first_dir())
    return latest_per_key(valid_urls, "url_id", ["line_no"], columns)


def page_hosts(urlids: DataFrame) -> DataFrame:
    """Return ``(url_id, host)`` per page, with the host normalized for grouping in reports."""
    return select_pages(urlids, normalize_host().alias("host"))


def page_ids(urlids: DataFrame) -> DataFrame:
    return urlids.filter(is_valid_url()).select("url_id").distinct()


def page_delays(urlinfos: DataFrame) -> DataFrame:
    """Return ``(url_id, delay_ms)`` for every fetch record."""
    return urlinfos.select("url_id", delay_ms().alias("delay_ms"))


def get_latest_fetches(urlinfos: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest fetch per ``url_id`` with ``columns``, which may include ``delay_ms``."""
    with_delay = urlinfos.withColumn("delay_ms", delay_ms())
    return latest_per_key(with_delay, "url_id", ["line_no"], columns)


def get_latest_refetches(refetches: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `get_latest_fetches`, but order by fetch time because refetches arrive out of order."""
    with_delay = refetches.withColumn("delay_ms", delay_ms())
    return latest_per_key(with_delay, "url_id", ["crawl_mark", "line_no"], columns)


def get_h1_page_ids(page_tags: DataFrame) -> DataFrame:
    """Return the distinct ids with at least one H1, regardless of its text."""
    is_h1 = (F.col("tag_type") == H1) & F.col("url_id").isNotNull()
    return page_tags.filter(is_h1).select("url_id").distinct()


def with_h1_flag(
    pages: DataFrame, page_tags: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Add ``has_h1`` to a table with one row per page.

    The partition count is based on ``n_rows``, which defaults to the number of tags.
    """
    h1_flags = get_h1_page_ids(page_tags).withColumn("has_h1", F.lit(True))
    n_rows = page_tags.count() if n_rows is None else n_rows
    return _join_page_attributes(pages, h1_flags, n_rows).fillna({"has_h1": False})


def _join_page_attributes(
    pages: DataFrame, attributes: DataFrame, n_rows: int
) -> DataFrame:
    """Left-join one attribute row per id, hash-joining bounded-size partitions to avoid a sort."""
    build_side = hint_hash_join(repartition_by_row_count(attributes, n_rows, "url_id"))
    return repartition_by_row_count(pages, n_rows, "url_id").join(
        build_side, "url_id", "left"
    )


def pages_with_fetch_and_h1(
    urlids: DataFrame,
    urlinfos: DataFrame,
    page_tags: DataFrame,
    url_columns: Sequence[Column | str],
    fetch_columns: Sequence[Column | str],
) -> DataFrame:
    """Return one row per page with ``url_id``, ``url_columns``, ``fetch_columns`` and ``has_h1``.

    Each input is deduplicated by id before repartitioning to prevent skew. The inputs are counted
    eagerly so that the number of join partitions, rather than their size, grows with the crawl.
    """
    n_rows = urlids.select().union(urlinfos.select()).union(page_tags.select()).count()
    fetches = get_latest_fetches(urlinfos, *fetch_columns)
    pages_with_fetch = _join_page_attributes(
        select_pages(urlids, *url_columns), fetches, n_rows
    )
    return with_h1_flag(pages_with_fetch, page_tags, n_rows)


def with_link_counts(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_inlinks`` and ``n_outlinks`` to a table with one row per page, in one links scan."""
    degrees = in_and_out_degrees(links.select("src_id", "dst_id").toDF("src", "dst"))
    link_counts = degrees.toDF("url_id", "n_inlinks", "n_outlinks")
    return pages.join(link_counts, "url_id", "left").fillna(
        {"n_inlinks": 0, "n_outlinks": 0}
    )


def exclude_self_links(links: DataFrame) -> DataFrame:
    """Return ``(src_id, dst_id)`` for all links except self-links."""
    return links.filter(F.col("src_id") != F.col("dst_id")).select("src_id", "dst_id")


def build_page_edges(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Build the site graph: distinct ``(src, dst)`` edges among ``ids``, excluding self-links."""
    edges = induced_subgraph_edges(
        exclude_self_links(links).toDF("src", "dst"), hint_hash_join(ids)
    )
    return repartition_by_row_count(edges, links.count(), "src", "dst").distinct()


def page_facts(
    urlids: DataFrame, urlinfos: DataFrame, page_tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per page with its URL components, latest fetch, H1 flag and link counts.

    Every input is first reduced to one row per id, so the joins cannot be skewed.
    """
    url_columns = ["host", "path", "first_dir"]
    fetch_columns = ["http_code", "depth", "delay_ms"]
    pages = pages_with_fetch_and_h1(
        urlids, urlinfos, page_tags, url_columns, fetch_columns
    )
    return with_link_counts(pages, links)
