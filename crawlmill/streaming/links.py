"""Streaming jobs over the links emitted by a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlmill.functions.fetches import is_failed
from crawlmill.operators.link_matrix import link_matrix, sum_links
from crawlmill.operators.pages import exclude_self_links, select_pages
from crawlmill.relational import skew_aware_join
from crawlmill.sources.clustered import LookupTable
from crawlmill.sources.store import Store, Table
from crawlmill.streaming.runner import start_merge_stream
from crawlmill.workspace import materialize

LINK_MATRIX = Table(
    "link_matrix", "src_dir string, dst_dir string, n_links bigint", sum_links
)


def start_dir_outbound_links(
    links: DataFrame, urlids: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the directory link matrix by adding each batch's link counts."""
    lookup = LookupTable(select_pages(urlids, "first_dir"), "url_id")

    def compute_changes(batch: DataFrame, _: Store) -> dict[Table, DataFrame]:
        endpoints = batch.select(F.explode(F.array("src_id", "dst_id")).alias("url_id"))
        return {LINK_MATRIX: link_matrix(batch, lookup.covering(endpoints))}

    return start_merge_stream(links, compute_changes, folder, interval)


def dir_outbound_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by `start_dir_outbound_links`."""
    return Store(spark, folder).read(LINK_MATRIX)


SEEN_LINKS = Table(
    "links", "src_id bigint, dst_id bigint", lambda df: df.distinct(), "dst_id"
)
FAILURES = Table("failures", "dst_id bigint, http_code string", key="dst_id")
ALERTS = Table("alerts", "src_id bigint, dst_id bigint, http_code string", key="src_id")


def start_broken_links(
    links: DataFrame, urlinfos: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per link and failure status of its target, regardless of arrival order.

    Any link may break later, so a stream-stream join would keep all of the crawl's links in state,
    with every link to the same target in one task. Instead, links are stored in a Parquet table
    clustered by target, and each batch reads only the parts that match its new failures.
    """
    failures = urlinfos.filter(is_failed()).select(
        F.col("url_id").alias("dst_id"), "http_code"
    )
    events = exclude_self_links(links).unionByName(failures, allowMissingColumns=True)
    return start_merge_stream(events, _alert_changes, folder, interval)


def _alert_changes(batch: DataFrame, store: Store) -> dict[Table, DataFrame]:
    """Compute the links, failures and alerts to add for a batch.

    Alerts for new failures are always new. Alerts for known failures are deduplicated against the
    stored alerts of their source page.
    """
    events = materialize(batch.distinct())
    is_link = F.col("http_code").isNull()
    links = events.filter(is_link).drop("http_code")
    known_failures = materialize(store.read_keys(FAILURES, events))
    new_failures = materialize(
        events.filter(~is_link).drop("src_id").subtract(known_failures)
    )

    candidate_links = store.read_keys(SEEN_LINKS, new_failures).union(links)
    new_failure_alerts = skew_aware_join(
        candidate_links, new_failures, "dst_id"
    ).distinct()
    matches = materialize(skew_aware_join(links, known_failures, "dst_id"))
    new_link_alerts = matches.join(
        store.read_keys(ALERTS, matches), matches.columns, "left_anti"
    )
    return {
        SEEN_LINKS: links,
        FAILURES: new_failures,
        ALERTS: new_failure_alerts.union(new_link_alerts),
    }


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by `start_broken_links`."""
    return Store(spark, folder).read(ALERTS)
