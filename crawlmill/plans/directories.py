"""Aggregate the crawl tables by status, directory, host, folder and depth."""

from pyspark.sql import DataFrame, SparkSession

from crawlmill.operators import latency, pages, reports, sections
from crawlmill.plans.sql_terms import (
    DELAY_EXPR,
    DIRS_CTE,
    FETCHES_CTE,
    VALID_URLS_CTE,
    H1_IDS_CTE,
    MEAN_DELAY_EXPR,
    RESOLVED_LINKS_CTE,
    SITE_PAGES_CTE,
)
from crawlmill.sources.tables import read_table, read_tables


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the crawl's fetches per HTTP status."""
    return reports.status_counts(read_table(spark, tables_dir, "urlinfos"))


STATUS_COUNTS_SQL = "SELECT http_code, count(*) AS n_pages FROM urlinfos GROUP BY 1"


def latency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the crawl's fetches per latency bucket (slow, medium, fast)."""
    return reports.latency_buckets(read_table(spark, tables_dir, "urlinfos"))


LATENCY_BUCKETS_SQL = f"""
SELECT CASE WHEN {DELAY_EXPR} >= 1000 THEN 1 WHEN {DELAY_EXPR} > 500 THEN 2 ELSE 3 END AS bucket,
       count(*) AS n_pages
FROM urlinfos GROUP BY 1
"""


def first_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each URL with its first directory, the grouping key for all directory reports."""
    return pages.with_first_dir(read_table(spark, tables_dir, "urlids"))


FIRST_DIRS_SQL = f"WITH {DIRS_CTE} SELECT * FROM dirs"


def dir_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count URLs per first directory, including invalid URLs."""
    return reports.dir_page_counts(first_dirs(spark, tables_dir))


DIR_PAGE_COUNTS_SQL = (
    f"WITH {DIRS_CTE} SELECT first_dir, count(*) AS n_pages FROM dirs GROUP BY 1"
)


def dir_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean response time per first directory."""
    urlinfos = read_table(spark, tables_dir, "urlinfos")
    return reports.dir_latency(urlinfos, first_dirs(spark, tables_dir))


DIR_LATENCY_SQL = f"""
WITH {DIRS_CTE}
SELECT first_dir, (sum({DELAY_EXPR}) // count(*))::BIGINT AS avg_delay_ms
FROM dirs JOIN urlinfos USING (url_id) GROUP BY 1
"""


def dir_h1_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fraction of URLs with an H1 tag per first directory."""
    page_tags = read_table(spark, tables_dir, "page_tags")
    return reports.dir_h1_coverage(page_tags, first_dirs(spark, tables_dir))


DIR_H1_COVERAGE_SQL = f"""
WITH {VALID_URLS_CTE}, {H1_IDS_CTE}
SELECT first_dir, count(has_h1) / count(*) AS h1_ratio
FROM good_urls LEFT JOIN h1_ids USING (url_id) GROUP BY 1 HAVING count(has_h1) > 0
"""


def dir_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize page counts, errors, latency, H1 coverage and link counts per directory."""
    tables = read_tables(spark, tables_dir, "urlids", "urlinfos", "page_tags", "links")
    return sections.dir_scorecard(*tables)


DIR_SCORECARD_SQL = f"""
WITH {RESOLVED_LINKS_CTE}, {FETCHES_CTE}, {H1_IDS_CTE},
leaving AS (
    SELECT src_dir AS first_dir, count(*) AS n_from,
           count(*) FILTER (src_dir = dst_dir) AS n_within
    FROM resolved_links GROUP BY 1),
arriving AS (SELECT dst_dir AS first_dir, count(*) AS n_to FROM resolved_links GROUP BY 1),
health AS (
    SELECT first_dir, count(*) AS n_pages, count(http_code) AS n_fetched,
           count(*) FILTER (failed) AS n_failed, {MEAN_DELAY_EXPR} AS avg_delay_ms,
           count(has_h1) / count(*) AS h1_ratio
    FROM site_pages LEFT JOIN fetches USING (url_id) LEFT JOIN h1_ids USING (url_id) GROUP BY 1)
SELECT health.*, coalesce(n_within, 0) AS n_links_within,
       coalesce(n_from, 0) - n_links_within AS n_links_out,
       coalesce(n_to, 0) - n_links_within AS n_links_in
FROM health LEFT JOIN leaving USING (first_dir) LEFT JOIN arriving USING (first_dir)
"""


def host_dir_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate fetches and bytes by host, directory and status class, with subtotals."""
    return sections.host_dir_status_rollup(
        *read_tables(spark, tables_dir, "urlids", "urlinfos")
    )


HOST_DIR_STATUS_ROLLUP_SQL = f"""
WITH {SITE_PAGES_CTE},
records AS (
    SELECT url_id, coalesce(lower(host), '') AS host, first_dir, coalesce(byte_size, 0) AS bytes,
           CASE WHEN regexp_full_match(http_code, '[1-5][0-9][0-9]')
                THEN http_code[1] || 'xx' ELSE 'other' END AS status_class
    FROM site_pages JOIN urlinfos USING (url_id)),
scoped AS (
    SELECT 'dir' AS scope, * FROM records
    UNION ALL SELECT 'host', * REPLACE ('*' AS first_dir) FROM records
    UNION ALL SELECT 'site', * REPLACE ('*' AS host, '*' AS first_dir) FROM records)
SELECT scope, host, first_dir, status_class, count(*) AS n_fetches,
       count(DISTINCT url_id) AS n_pages, sum(bytes)::BIGINT AS total_bytes
FROM scoped GROUP BY 1, 2, 3, 4
"""


def path_tree_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up page count, H1 count and mean latency at every level of the URL path tree."""
    tables = read_tables(spark, tables_dir, "urlids", "urlinfos", "page_tags")
    return sections.path_tree_rollup(*tables)


PATH_TREE_ROLLUP_SQL = f"""
WITH {SITE_PAGES_CTE}, {FETCHES_CTE}, {H1_IDS_CTE},
parts AS (
    SELECT url_id, string_split(lower(regexp_extract(path, '^[^?#]*')), '/') AS parts
    FROM site_pages),
levels AS (SELECT url_id, parts, unnest(range(1, len(parts))) AS n_slashes FROM parts)
SELECT array_to_string(parts[:n_slashes], '/') || '/' AS folder, (n_slashes - 1)::INT AS tree_level,
       count(*) AS n_pages, count(has_h1) AS n_h1, {MEAN_DELAY_EXPR} AS avg_delay_ms
FROM levels LEFT JOIN fetches USING (url_id) LEFT JOIN h1_ids USING (url_id) GROUP BY 1, 2
"""


def depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute page count, failure count and mean response time per crawl depth."""
    return sections.depth_profile(read_table(spark, tables_dir, "urlinfos"))


DEPTH_PROFILE_SQL = f"""
WITH {FETCHES_CTE},
depths AS (
    SELECT CASE WHEN depth >= 0 THEN depth ELSE -1 END AS depth, count(*) AS n_pages,
           count(*) FILTER (failed) AS n_failed, {MEAN_DELAY_EXPR} AS avg_delay_ms
    FROM fetches GROUP BY 1)
SELECT *, CASE WHEN depth >= 0 THEN
    sum(n_pages) OVER (PARTITION BY depth >= 0 ORDER BY depth)
        / sum(n_pages) OVER (PARTITION BY depth >= 0) END AS cumulative_share
FROM depths
"""


def dir_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact median and tail latency per directory, since the mean can mask outliers."""
    return latency.dir_latency_percentiles(
        *read_tables(spark, tables_dir, "urlids", "urlinfos")
    )


DIR_LATENCY_PERCENTILES_SQL = f"""
WITH {SITE_PAGES_CTE},
sorted AS (
    SELECT first_dir, count(*) AS n, list_sort(list({DELAY_EXPR})) AS delays
    FROM site_pages JOIN urlinfos USING (url_id) GROUP BY 1)
SELECT first_dir, n AS n_fetches, delays[(50 * n + 99) // 100] AS p50_ms,
       delays[(90 * n + 99) // 100] AS p90_ms, delays[(99 * n + 99) // 100] AS p99_ms,
       delays[n] AS max_ms
FROM sorted
"""


def approx_host_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate median and tail latency per host across the crawl and all refetches."""
    tables = read_tables(spark, tables_dir, "urlids", "urlinfos", "refetches")
    return latency.approx_host_latency_quantiles(*tables)


def slowest_pages_per_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ten slowest pages per directory, which contribute most to its mean latency."""
    return latency.slowest_pages_per_dir(
        *read_tables(spark, tables_dir, "urlids", "urlinfos")
    )


SLOWEST_PAGES_PER_DIR_SQL = f"""
WITH {SITE_PAGES_CTE}, {FETCHES_CTE}
SELECT first_dir,
       row_number() OVER (PARTITION BY first_dir ORDER BY delay_ms DESC, url_id)::INT AS rank_no,
       url_id, path, http_code, delay_ms
FROM site_pages JOIN fetches USING (url_id) QUALIFY rank_no <= 10
"""
