"""Track changes across refetches: latest state per URL, status history and latency trends."""

from pyspark.sql import DataFrame, SparkSession

from crawlmill.operators import history, latency
from crawlmill.operators.history import to_fetch_records, newest_records
from crawlmill.plans.sql_terms import DELAY_EXPR, FETCHES_CTE, SITE_PAGES_CTE
from crawlmill.sources.store import Store, Table
from crawlmill.sources.tables import read_tables
from crawlmill.workspace import results_folder

FETCH_STATE = Table(
    "fetch_state",
    "url_id bigint, crawl_mark bigint, http_code string, byte_size bigint, "
    "delay_a int, delay_b int, origin string, line_no bigint",
    newest_records,
)

STATUS_HISTORY = Table(
    "status_history",
    "url_id bigint, valid_from bigint, valid_to bigint, http_code string, n_seen bigint",
)


def merge_fetches(
    rows: DataFrame, origin: str, folder: str, delivery: str, fan_in: int | None = None
) -> bool:
    """Upsert fetch records by URL. Return False if this ``delivery`` was already merged.

    ``origin`` is ``"urlinfos"`` for the initial load from the crawl, or ``"refetches"``.
    Deliveries may overlap or arrive out of order: an older record never overwrites a newer one.
    Set ``fan_in`` to avoid a full table rewrite for relatively small deliveries; see `Store`.
    """
    changes = {FETCH_STATE: newest_records(to_fetch_records(rows, origin))}
    return Store(rows.sparkSession, folder, fan_in).merge(
        changes, f"{origin}/{delivery}"
    )


def fetch_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest fetch record for each URL, with its origin (crawl or refetch feed)."""
    return Store(spark, folder).read(FETCH_STATE).drop("line_no")


_ALL_RECORDS = """records AS (
    SELECT *, 'urlinfos' AS origin FROM urlinfos
    UNION ALL BY NAME
    SELECT *, 'refetches' AS origin FROM refetches)"""

FETCH_STATE_SQL = f"""
WITH {_ALL_RECORDS}
SELECT url_id, crawl_mark, http_code, byte_size, delay_a, delay_b, origin FROM records
QUALIFY row_number() OVER (
    PARTITION BY url_id
    ORDER BY crawl_mark DESC NULLS LAST, origin = 'refetches' DESC, line_no DESC) = 1
"""


def status_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each URL's HTTP status history as an SCD Type 2 table, overwriting previous output.

    Downstream jobs read it with `stored_status_history`. ``out_dir`` defaults to the table's
    `results_folder`.
    """
    history_df = history.status_history(
        *read_tables(spark, tables_dir, "urlinfos", "refetches")
    )
    store = Store(spark, out_dir or results_folder(spark, "status_history", tables_dir))
    store.replace({STATUS_HISTORY: history_df})
    return store.read(STATUS_HISTORY)


def stored_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table most recently written to ``folder`` by `status_history`."""
    return Store(spark, folder).read(STATUS_HISTORY)


STATUS_HISTORY_SQL = f"""
WITH {_ALL_RECORDS},
minutes AS (
    SELECT url_id, crawl_mark, http_code FROM records WHERE crawl_mark IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY url_id, crawl_mark ORDER BY origin = 'refetches' DESC, line_no DESC) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url_id ORDER BY crawl_mark)
              - row_number() OVER (PARTITION BY url_id, http_code ORDER BY crawl_mark) AS run
    FROM minutes)
SELECT url_id, min(crawl_mark) AS valid_from,
       lead(min(crawl_mark)) OVER (PARTITION BY url_id ORDER BY min(crawl_mark)) AS valid_to,
       http_code, count(*) AS n_seen
FROM numbered GROUP BY url_id, http_code, run
"""


def dir_recrawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare status and latency between the crawl and the latest refetches, per directory."""
    tables = read_tables(spark, tables_dir, "urlids", "urlinfos", "refetches")
    return history.dir_recrawl_changes(*tables)


DIR_RECRAWL_CHANGES_SQL = f"""
WITH {SITE_PAGES_CTE}, {FETCHES_CTE},
newest AS (
    SELECT *, {DELAY_EXPR} AS delay_ms FROM refetches
    QUALIFY row_number() OVER (
        PARTITION BY url_id ORDER BY crawl_mark DESC NULLS LAST, line_no DESC) = 1)
SELECT first_dir, f.http_code AS old_code, n.http_code AS new_code, count(*) AS n_pages,
       avg(n.delay_ms - f.delay_ms) AS avg_delay_change_ms
FROM site_pages JOIN fetches f USING (url_id) JOIN newest n USING (url_id) GROUP BY 1, 2, 3
"""


def dir_latency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each directory's daily mean latency with its mean over the previous seven days."""
    return latency.dir_latency_trend(
        *read_tables(spark, tables_dir, "urlids", "refetches")
    )


DIR_LATENCY_TREND_SQL = f"""
WITH {SITE_PAGES_CTE},
records AS (
    SELECT DISTINCT * EXCLUDE (line_no, delivered_at) FROM refetches WHERE crawl_mark IS NOT NULL),
days AS (
    SELECT first_dir, DATE '2000-01-01' + floor(crawl_mark / 1440)::INT AS fetch_day,
           count(*) AS n_fetches, sum({DELAY_EXPR}) AS total_ms
    FROM records JOIN site_pages USING (url_id) GROUP BY 1, 2)
SELECT first_dir, fetch_day, n_fetches, (total_ms // n_fetches)::BIGINT AS avg_delay_ms,
       (SELECT sum(p.total_ms) // sum(p.n_fetches) FROM days p
        WHERE p.first_dir = d.first_dir AND d.fetch_day - p.fetch_day BETWEEN 1 AND 7)::BIGINT
           AS prior_avg_ms
FROM days d
"""
