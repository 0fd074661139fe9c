"""Detect outages by sessionizing each host's server errors into bursts.

An *error* is a distinct (page, minute) with a 5xx response. A host's errors belong to the same
burst as long as no gap exceeds `MAX_GAP_MINUTES`. Spark's session windows would either drop late
errors or re-emit every burst with each batch, and would process all of a host's errors in one
task. Bursts are therefore stored in a table, and each batch recomputes only those it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlmill.functions.fetches import is_server_error
from crawlmill.functions.numbers import round_down
from crawlmill.operators.pages import page_hosts
from crawlmill.relational import skew_aware_join
from crawlmill.sources.clustered import LookupTable
from crawlmill.sources.store import Store, Table
from crawlmill.streaming.runner import start_merge_stream
from crawlmill.workspace import checkpoint, materialize, save_with_metrics

MAX_GAP_MINUTES = 30


def _cancel_retracted_bursts(bursts: DataFrame) -> DataFrame:
    return (
        bursts.groupBy(*bursts.drop("sign").columns)
        .agg(F.sum("sign").cast("int").alias("sign"))
        .filter(F.col("sign") != 0)
    )


ERRORS = Table(
    "errors", "host string, url_id bigint, crawl_mark bigint", lambda df: df.distinct()
)

# A burst is inserted with sign 1, and retracted with sign -1 when it grows or merges with another.
BURSTS = Table(
    "bursts",
    "host string, start_mark bigint, end_mark bigint, n_errors bigint, n_pages bigint, sign int",
    _cancel_retracted_bursts,
)


def start_host_error_bursts(
    refetches: DataFrame, urlids: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the bursts. A late error can extend an earlier burst or merge two."""
    hosts = LookupTable(page_hosts(urlids), "url_id")

    def compute_changes(batch: DataFrame, store: Store) -> dict[Table, DataFrame]:
        failures = batch.filter(is_server_error() & F.col("crawl_mark").isNotNull())
        with_host = skew_aware_join(failures, hosts.covering(failures), "url_id")
        errors, metrics = save_with_metrics(
            checkpoint,
            with_host.select("host", "url_id", "crawl_mark").distinct(),
            reach=F.min("crawl_mark") - MAX_GAP_MINUTES,
        )
        candidate_bursts = store.read(BURSTS).filter(
            F.col("end_mark") >= F.lit(metrics["reach"])
        )
        all_errors = store.read_parts(ERRORS).union(errors)
        return {
            ERRORS: errors,
            BURSTS: _burst_changes(errors, all_errors, candidate_bursts),
        }

    return start_merge_stream(refetches, compute_changes, folder, interval)


def host_error_bursts(
    spark: SparkSession, folder: str, min_errors: int = 3
) -> DataFrame:
    """Return the bursts with at least ``min_errors`` errors, including ongoing ones."""
    return (
        Store(spark, folder)
        .read(BURSTS)
        .filter(F.col("n_errors") >= min_errors)
        .drop("sign")
    )


def _burst_changes(
    new_errors: DataFrame, all_errors: DataFrame, bursts: DataFrame
) -> DataFrame:
    new_spans = new_errors.groupBy(
        "host", _time_bucket("crawl_mark").alias("slot")
    ).agg(
        F.min("crawl_mark").alias("start_mark"), F.max("crawl_mark").alias("end_mark")
    )
    spans = bursts.unionByName(new_spans, allowMissingColumns=True)
    affected, metrics = save_with_metrics(
        materialize, _merge_affected_spans(spans), start=F.min("burst_start")
    )
    buckets = F.sequence(
        _time_bucket("burst_start"), _time_bucket("burst_end"), F.lit(MAX_GAP_MINUTES)
    )
    burst_buckets = (
        affected.select("host", "burst_start", "burst_end")
        .distinct()
        .withColumn("slot", F.explode(buckets))
    )
    # A literal bound allows predicate pushdown, so the Parquet scan skips older history.
    recent_errors = all_errors.filter(F.col("crawl_mark") >= F.lit(metrics["start"]))
    bucketed_errors = recent_errors.withColumn("slot", _time_bucket("crawl_mark"))
    inserts = (
        skew_aware_join(bucketed_errors, burst_buckets, ["slot", "host"])
        .groupBy("host", "burst_start", "burst_end", "url_id")
        .agg(F.count_distinct("crawl_mark").alias("n"))
        .groupBy("host", "burst_start", "burst_end")
        .agg(F.sum("n"), F.count("*"), F.lit(1))
    )
    retractions = affected.filter(F.col("sign") == 1).withColumn("sign", F.lit(-1))
    return retractions.select(*bursts.columns).union(inserts)


def _time_bucket(mark_col: str) -> Column:
    """Round down to a time bucket short enough that a host's errors in it always share a burst."""
    return round_down(F.col(mark_col), MAX_GAP_MINUTES)


def _merge_affected_spans(spans: DataFrame) -> DataFrame:
    """Sessionize existing bursts and new spans, keeping only the bursts that contain a new span.

    A host's window partition has at most two rows per time bucket, regardless of its error count.
    """
    host_window = Window.partitionBy("host").orderBy("start_mark")
    prev_max_end = F.max("end_mark").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy("host", "burst_no")
    return (
        spans.withColumn(
            "after_gap", F.col("start_mark") - prev_max_end > MAX_GAP_MINUTES
        )
        .withColumn("burst_no", F.count_if("after_gap").over(host_window))
        .withColumns(
            {
                "burst_start": F.min("start_mark").over(burst_window),
                "burst_end": F.max("end_mark").over(burst_window),
                "is_touched": F.bool_or(F.col("sign").isNull()).over(burst_window),
            }
        )
        .filter("is_touched")
    )
