"""Page-level facts and audits computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from crawlmill.operators import content_audit, integrity, pages
from crawlmill.plans.sql_terms import (
    DELAY_EXPR,
    FETCHES_CTE,
    VALID_URLS_CTE,
    H1_IDS_CTE,
    SITE_PAGES_CTE,
)
from crawlmill.sources.store import Store, Table
from crawlmill.sources.tables import read_table, read_tables
from crawlmill.workspace import results_folder

CRAWL_TABLES = ("urlids", "urlinfos", "page_tags", "links")

PAGE_FACTS = Table(
    "page_facts",
    "url_id bigint, host string, path string, first_dir string, http_code string, depth int, "
    "delay_ms bigint, has_h1 boolean, n_inlinks bigint, n_outlinks bigint",
)


def page_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the response time of each fetch record."""
    return pages.page_delays(read_table(spark, tables_dir, "urlinfos"))


PAGE_DELAYS_SQL = f"SELECT url_id, {DELAY_EXPR} AS delay_ms FROM urlinfos"


def h1_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the IDs of pages that have an H1."""
    return pages.get_h1_page_ids(read_table(spark, tables_dir, "page_tags"))


H1_PAGES_SQL = f"WITH {H1_IDS_CTE} SELECT url_id FROM h1_ids"


def page_facts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a fact table with one row per page; a rerun replaces the table atomically.

    Downstream jobs read it with `stored_page_facts`. ``out_dir`` defaults to its `results_folder`.
    """
    store = Store(spark, out_dir or results_folder(spark, "page_facts", tables_dir))
    store.replace(
        {PAGE_FACTS: pages.page_facts(*read_tables(spark, tables_dir, *CRAWL_TABLES))}
    )
    return store.read(PAGE_FACTS)


def stored_page_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest table written to ``folder`` by `page_facts`."""
    return Store(spark, folder).read(PAGE_FACTS)


PAGE_FACTS_SQL = f"""
WITH {SITE_PAGES_CTE}, {FETCHES_CTE}, {H1_IDS_CTE}
SELECT p.url_id, host, path, first_dir, http_code, depth, delay_ms,
       coalesce(has_h1, false) AS has_h1,
       (SELECT count(*) FROM links WHERE dst_id = p.url_id) AS n_inlinks,
       (SELECT count(*) FROM links WHERE src_id = p.url_id) AS n_outlinks
FROM site_pages p LEFT JOIN fetches USING (url_id) LEFT JOIN h1_ids USING (url_id)
"""


def crawl_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the invalid, duplicate and orphaned IDs that silently distort the reports."""
    return integrity.crawl_integrity_audit(
        *read_tables(spark, tables_dir, *CRAWL_TABLES)
    )


CRAWL_INTEGRITY_AUDIT_SQL = f"""
WITH {VALID_URLS_CTE}
SELECT 'bad_url' AS check_name, count(*) AS n_rows, count(DISTINCT url_id) AS n_ids
FROM urlids ANTI JOIN good_urls USING (line_no)
UNION ALL SELECT 'repeated_url', count(*), count(DISTINCT url_id) FROM good_urls
WHERE url_id IN (SELECT url_id FROM good_urls GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'conflicting_url', count(*), count(DISTINCT url_id) FROM good_urls
WHERE url_id IN (SELECT url_id FROM good_urls GROUP BY 1 HAVING count(DISTINCT path) > 1)
UNION ALL SELECT 'unfetched_url', count(*), count(DISTINCT url_id)
FROM good_urls ANTI JOIN urlinfos USING (url_id)
UNION ALL SELECT 'repeated_fetch', count(*), count(DISTINCT url_id) FROM urlinfos
WHERE url_id IN (SELECT url_id FROM urlinfos GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'unlisted_fetch', count(*), count(DISTINCT url_id)
FROM urlinfos ANTI JOIN good_urls USING (url_id)
UNION ALL SELECT 'unlisted_tag', count(*), count(DISTINCT url_id)
FROM page_tags ANTI JOIN good_urls USING (url_id)
UNION ALL SELECT 'unlisted_source', count(*), count(DISTINCT src_id)
FROM links ANTI JOIN good_urls ON url_id = src_id
UNION ALL SELECT 'unlisted_target', count(*), count(DISTINCT dst_id)
FROM links ANTI JOIN good_urls ON url_id = dst_id WHERE dst_id <> -1
"""


def tag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find HTTP 200 pages whose title or H1 is missing or has multiple distinct values."""
    return content_audit.tag_audit(
        *read_tables(spark, tables_dir, "urlinfos", "page_tags")
    )


TAG_AUDIT_SQL = f"""
WITH {FETCHES_CTE},
expected AS (SELECT url_id, unnest([1, 2]) AS tag_type FROM fetches WHERE http_code = '200'),
found AS (
    SELECT url_id, tag_type, count(DISTINCT nullif(trim(text, ' '), '')) AS n_texts
    FROM expected LEFT JOIN page_tags USING (url_id, tag_type) GROUP BY 1, 2)
SELECT url_id, tag_type, CASE WHEN n_texts = 0 THEN 'missing' ELSE 'several' END AS issue, n_texts
FROM found WHERE n_texts <> 1
"""


def duplicate_tag_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find titles, H1s and descriptions that are duplicated across pages."""
    return content_audit.duplicate_tag_texts(read_table(spark, tables_dir, "page_tags"))


DUPLICATE_TAG_TEXTS_SQL = """
SELECT tag_type, trim(regexp_replace(lower(text), ' +', ' ', 'g'), ' ') AS norm_text,
       count(DISTINCT url_id) AS n_pages, min(url_id) AS first_url_id
FROM page_tags WHERE tag_type IN (1, 2, 4)
GROUP BY 1, 2 HAVING n_pages > 1 AND norm_text <> ''
"""


def duplicate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map URLs that differ only in protocol, case, trailing slash or query to a canonical URL."""
    return content_audit.duplicate_urls(read_table(spark, tables_dir, "urlids"))


DUPLICATE_URLS_SQL = f"""
WITH {SITE_PAGES_CTE},
addresses AS (
    SELECT url_id,
           lower(coalesce(host, '') || rtrim(regexp_extract(path, '^[^?#]*'), '/')) AS address
    FROM site_pages)
SELECT url_id, address, min(url_id) OVER same AS kept_id, count(*) OVER same AS n_pages
FROM addresses WINDOW same AS (PARTITION BY address) QUALIFY n_pages > 1
"""


def query_parameter_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize query parameter usage per directory to show which ones create URL variants."""
    return content_audit.query_parameter_usage(read_table(spark, tables_dir, "urlids"))


QUERY_PARAMETER_USAGE_SQL = f"""
WITH {SITE_PAGES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY first_dir) AS dir_size FROM site_pages),
pieces AS (
    SELECT url_id, first_dir, dir_size,
           unnest(string_split(regexp_extract(path, '^[^?#]*[?]([^#]*)', 1), '&')) AS piece
    FROM sized)
SELECT first_dir, split_part(piece, '=', 1) AS param, count(DISTINCT url_id) AS n_pages,
       count(DISTINCT regexp_extract(piece, '=(.*)', 1)) AS n_values,
       n_pages / any_value(dir_size) AS dir_share
FROM pieces GROUP BY 1, 2 HAVING param <> ''
"""
