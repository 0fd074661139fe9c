"""Common table expressions for the ``*_SQL`` constants of this package.

Each of those constants is a DuckDB reference query for the job defined above it. They are written
for clarity, not for scale; the tests compare each job's output against them.
"""

VALID_URLS_CTE = """good_urls AS (
    SELECT *, lower(regexp_extract(path, '^/[^/]*/?')) AS first_dir
    FROM urlids WHERE url_id IS NOT NULL AND starts_with(path, '/'))"""

DIRS_CTE = """dirs AS (
    SELECT line_no,
           CASE WHEN good THEN url_id ELSE -1 END AS url_id,
           CASE WHEN good THEN lower(regexp_extract(path, '^/[^/]*/?')) ELSE 'unknown' END
               AS first_dir
    FROM (SELECT *, url_id IS NOT NULL AND starts_with(path, '/') AS good FROM urlids))"""

SITE_PAGES_CTE = f"""{VALID_URLS_CTE},
site_pages AS (
    SELECT * FROM good_urls
    QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY line_no DESC) = 1)"""

DELAY_EXPR = "(delay_a::BIGINT + delay_b) // 2"

FAILED_EXPR = "regexp_full_match(http_code, '[45][0-9][0-9]')"

MEAN_DELAY_EXPR = "(sum(delay_ms) // nullif(count(delay_ms), 0))::BIGINT"

FETCHES_CTE = f"""fetches AS (
    SELECT *, {DELAY_EXPR} AS delay_ms, {FAILED_EXPR} AS failed FROM urlinfos
    QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY line_no DESC) = 1)"""

H1_IDS_CTE = """h1_ids AS (
    SELECT DISTINCT url_id, true AS has_h1 FROM page_tags
    WHERE tag_type = 2 AND url_id IS NOT NULL)"""

RESOLVED_LINKS_CTE = f"""{SITE_PAGES_CTE},
resolved_links AS (
    SELECT links.*, s.first_dir AS src_dir, d.first_dir AS dst_dir
    FROM links
    LEFT JOIN site_pages s ON s.url_id = src_id
    LEFT JOIN site_pages d ON d.url_id = dst_id)"""

EDGES_CTE = f"""{RESOLVED_LINKS_CTE},
edges AS (
    SELECT DISTINCT src_id, dst_id, src_dir, dst_dir FROM resolved_links
    WHERE src_id <> dst_id AND src_dir IS NOT NULL AND dst_dir IS NOT NULL)"""

KEY_ITEMS_CTE = "held AS (SELECT DISTINCT group_key, item FROM incidence)"

WEIGHTS_CTE = """weights AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS weight
    FROM incidence a JOIN incidence b ON a.group_key = b.group_key AND a.item < b.item
    GROUP BY 1, 2)"""

NEIGHBORS_CTE = f"""{WEIGHTS_CTE},
neighbors AS (
    SELECT item_a AS item, item_b AS neighbor, weight FROM weights
    UNION ALL
    SELECT item_b, item_a, weight FROM weights)"""
