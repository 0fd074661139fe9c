"""Build link matrices, link audits and site graph metrics from the crawl tables."""

from pyspark.sql import DataFrame, SparkSession

from crawlmill.operators import link_audit, link_matrix, site_graph
from crawlmill.plans.directories import first_dirs
from crawlmill.plans.sql_terms import (
    EDGES_CTE,
    FETCHES_CTE,
    VALID_URLS_CTE,
    RESOLVED_LINKS_CTE,
)
from crawlmill.sources.tables import read_table, read_tables


def dir_outbound_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each first directory's outbound links by target directory, including external links."""
    links = read_table(spark, tables_dir, "links")
    return link_matrix.dir_outbound_links(links, first_dirs(spark, tables_dir))


DIR_OUTBOUND_LINKS_SQL = f"""
WITH {RESOLVED_LINKS_CTE}
SELECT coalesce(src_dir, 'unknown') AS src_dir, coalesce(dst_dir, 'external') AS dst_dir,
       count(*) AS n_links
FROM resolved_links GROUP BY 1, 2
"""


def dir_inbound_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each first directory's inbound links by source directory."""
    links = read_table(spark, tables_dir, "links")
    return link_matrix.dir_inbound_links(links, first_dirs(spark, tables_dir))


DIR_INBOUND_LINKS_SQL = f"""
WITH {RESOLVED_LINKS_CTE}
SELECT coalesce(dst_dir, 'external') AS dst_dir, coalesce(src_dir, 'external') AS src_dir,
       count(*) AS n_links
FROM resolved_links GROUP BY 1, 2
"""


def dir_internal_links(
    spark: SparkSession, tables_dir: str, as_map: bool = False
) -> DataFrame:
    """Build the directory-to-directory matrix of links between valid URLs in ``urlids``."""
    links = read_table(spark, tables_dir, "links")
    return link_matrix.dir_internal_links(links, first_dirs(spark, tables_dir), as_map)


DIR_INTERNAL_LINKS_SQL = f"""
WITH {VALID_URLS_CTE}
SELECT s.first_dir AS src_dir, d.first_dir AS dst_dir, count(*) AS n_links
FROM links JOIN good_urls s ON s.url_id = src_id JOIN good_urls d ON d.url_id = dst_id
GROUP BY 1, 2
"""


def dir_link_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count and fraction of reciprocal page links for each pair of directories."""
    return link_matrix.dir_link_reciprocity(
        *read_tables(spark, tables_dir, "urlids", "links")
    )


DIR_LINK_RECIPROCITY_SQL = f"""
WITH {EDGES_CTE}
SELECT e.src_dir, e.dst_dir, count(*) AS n_edges, count(back.src_id) AS n_mutual,
       n_mutual / n_edges AS mutual_ratio
FROM edges e LEFT JOIN edges back ON back.src_id = e.dst_id AND back.dst_id = e.src_id
GROUP BY 1, 2
"""


def dir_external_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each directory's external links by target host."""
    return link_matrix.dir_external_hosts(
        *read_tables(spark, tables_dir, "urlids", "links")
    )


DIR_EXTERNAL_HOSTS_SQL = f"""
WITH {RESOLVED_LINKS_CTE}
SELECT coalesce(src_dir, 'unknown') AS src_dir,
       regexp_extract(lower(external_url), '^https?://([^/?#]*@)?([^/?#:]*)', 2) AS host,
       count(*) AS n_links, count(DISTINCT src_id) AS n_sources,
       count(*) FILTER (follow = 0) AS n_nofollow
FROM resolved_links WHERE external_url IS NOT NULL GROUP BY 1, 2
"""


def approx_dir_linking_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct linking pages for each cell of the link matrix."""
    return link_matrix.approx_dir_linking_pages(
        *read_tables(spark, tables_dir, "urlids", "links")
    )


def approx_heavy_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters, such as navigation pages, that receive at least 0.5% of all links."""
    return link_audit.approx_heavy_link_targets(read_table(spark, tables_dir, "links"))


def broken_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List failing URLs that the site still links to."""
    return link_audit.broken_link_targets(
        *read_tables(spark, tables_dir, "urlinfos", "links")
    )


BROKEN_LINK_TARGETS_SQL = f"""
WITH {FETCHES_CTE}
SELECT dst_id, http_code, count(*) AS n_links, count(DISTINCT src_id) AS n_sources,
       min(src_id) AS first_src_id
FROM links JOIN fetches ON url_id = dst_id WHERE failed AND src_id <> dst_id GROUP BY 1, 2
"""


def canonical_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List pages whose canonical target is ambiguous, external, chained, unfetched or non-200."""
    return link_audit.canonical_audit(
        *read_tables(spark, tables_dir, "urlinfos", "links")
    )


CANONICAL_AUDIT_SQL = f"""
WITH {FETCHES_CTE},
canonicals AS (
    SELECT DISTINCT src_id, dst_id, CASE WHEN dst_id = -1 THEN external_url END AS canonical_url
    FROM links WHERE link_type = 'canonical'),
declared AS (
    SELECT src_id, dst_id AS canonical_id, canonical_url, count(*) OVER (PARTITION BY src_id) AS n
    FROM canonicals
    QUALIFY row_number() OVER (PARTITION BY src_id ORDER BY dst_id, canonical_url NULLS FIRST) = 1)
SELECT src_id AS url_id, canonical_id, canonical_url, http_code,
       CASE WHEN n > 1 THEN 'several' WHEN canonical_id = -1 THEN 'external'
            WHEN canonical_id = src_id THEN NULL
            WHEN canonical_id IN (SELECT src_id FROM canonicals WHERE dst_id <> src_id)
                THEN 'chained'
            WHEN http_code IS NULL THEN 'unfetched' WHEN http_code <> '200' THEN 'not_ok'
       END AS issue
FROM declared LEFT JOIN fetches f ON f.url_id = canonical_id WHERE issue IS NOT NULL
"""


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the pages that no other page links to."""
    return link_audit.orphan_pages(
        *read_tables(spark, tables_dir, "urlids", "urlinfos", "links")
    )


ORPHAN_PAGES_SQL = f"""
WITH {EDGES_CTE}, {FETCHES_CTE}
SELECT url_id, first_dir, path, http_code FROM site_pages LEFT JOIN fetches USING (url_id)
WHERE url_id NOT IN (SELECT dst_id FROM edges)
"""


def top_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the top ten pages per directory by in-degree."""
    return link_audit.top_linked_pages(
        *read_tables(spark, tables_dir, "urlids", "links")
    )


TOP_LINKED_PAGES_SQL = f"""
WITH {EDGES_CTE},
counts AS (
    SELECT dst_dir AS first_dir, dst_id AS url_id, count(*) AS n_sources,
           count(*) FILTER (src_dir <> dst_dir) AS n_outside_sources
    FROM edges GROUP BY 1, 2)
SELECT first_dir,
       row_number() OVER (PARTITION BY first_dir ORDER BY n_sources DESC, url_id)::INT AS rank_no,
       url_id, n_sources, n_outside_sources
FROM counts QUALIFY rank_no <= 10
"""


def cocited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find page pairs co-cited by at least three source pages."""
    return link_audit.cocited_pages(*read_tables(spark, tables_dir, "urlids", "links"))


COCITED_PAGES_SQL = f"""
WITH {EDGES_CTE}
SELECT a.dst_id AS page_a, b.dst_id AS page_b, count(*) AS n_sources
FROM edges a JOIN edges b ON a.src_id = b.src_id AND a.dst_id < b.dst_id
GROUP BY 1, 2 HAVING n_sources >= 3
"""


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank over the site's internal link graph."""
    return site_graph.page_rank(*read_tables(spark, tables_dir, "urlids", "links"))


def click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the shortest path length, in clicks, from the start page to each page."""
    return site_graph.click_depth(
        *read_tables(spark, tables_dir, "urlids", "urlinfos", "links")
    )


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final target and flag redirect loops."""
    return site_graph.redirect_chains(
        *read_tables(spark, tables_dir, "links", "urlinfos")
    )


REDIRECT_CHAINS_SQL = f"""
WITH RECURSIVE {FETCHES_CTE},
redirects AS (
    SELECT src_id, min(dst_id) AS next_id FROM links WHERE link_type = 'redirect' GROUP BY 1),
arrivals AS (
    SELECT src_id, next_id AS final_id, 1 AS n_hops FROM redirects
    WHERE next_id NOT IN (SELECT src_id FROM redirects)
    UNION ALL
    SELECT r.src_id, final_id, n_hops + 1 FROM redirects r JOIN arrivals a ON a.src_id = r.next_id)
SELECT src_id AS url_id, final_id, n_hops, http_code AS final_code, final_id IS NULL AS is_loop
FROM redirects LEFT JOIN arrivals USING (src_id) LEFT JOIN fetches f ON f.url_id = final_id
"""


def redirected_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List redirecting URLs that pages still link to, along with their final targets."""
    return site_graph.redirected_links(
        *read_tables(spark, tables_dir, "links", "urlinfos")
    )


REDIRECTED_LINKS_SQL = f"""
WITH RECURSIVE {FETCHES_CTE},
redirects AS (
    SELECT src_id AS id, min(dst_id) AS next_id, min(external_url) FILTER (dst_id = -1) AS url
    FROM links WHERE link_type = 'redirect' AND src_id <> -1 GROUP BY 1),
arrivals AS (
    SELECT id, next_id AS final_id, url AS final_url, 1 AS n_hops FROM redirects
    WHERE next_id NOT IN (SELECT id FROM redirects)
    UNION ALL
    SELECT r.id, final_id, final_url, n_hops + 1 FROM redirects r JOIN arrivals a ON a.id = next_id)
SELECT dst_id, final_id, n_hops, http_code AS final_code, final_id IS NULL AS is_loop, final_url,
       count(*) AS n_links, count(DISTINCT src_id) AS n_sources
FROM redirects LEFT JOIN arrivals USING (id) LEFT JOIN fetches f ON f.url_id = final_id
JOIN links ON dst_id = id WHERE link_type = 'a' GROUP BY ALL
"""


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of the link graph to identify isolated groups of pages."""
    return site_graph.link_components(
        *read_tables(spark, tables_dir, "urlids", "links")
    )


def link_strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify pages into bow-tie regions: strongly connected core, in, out and other."""
    return site_graph.link_strong_components(
        *read_tables(spark, tables_dir, "urlids", "links")
    )
