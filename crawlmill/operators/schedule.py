"""Recrawl scheduling with per-host rate limiting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlmill.functions.fetches import MINUTES_PER_DAY
from crawlmill.functions.urls import WEB_PROTOCOLS, normalize_host
from crawlmill.operators.history import status_history
from crawlmill.operators.pages import select_pages
from crawlmill.workspace import materialize, save_with_metrics


def recrawl_schedule(
    urlids: DataFrame, urlinfos: DataFrame, refetches: DataFrame
) -> DataFrame:
    """Return ``(url_id, host, n_changes, due_mark, fetch_second)`` for every web page.

    A page is due at its last fetch time plus the mean duration of its statuses, or immediately if
    it has never been fetched. ``fetch_second`` is an offset from the latest fetch across all pages.
    Each host's pages are scheduled in order of due time, at most one per second.
    """
    fetch_times = urlinfos.select("url_id", "crawl_mark").union(
        refetches.select("url_id", "crawl_mark")
    )
    fetch_spans = fetch_times.groupBy("url_id").agg(
        F.min("crawl_mark").alias("first"), F.max("crawl_mark").alias("last")
    )
    fetch_spans, metrics = save_with_metrics(
        materialize, fetch_spans, mark=F.max("last")
    )
    run_counts = (
        status_history(urlinfos, refetches)
        .groupBy("url_id")
        .agg(F.count("*").alias("n_runs"))
    )
    due_times = (
        select_pages(urlids, "protocol", normalize_host().alias("host"))
        .filter(F.col("protocol").isin(*WEB_PROTOCOLS))
        .join(fetch_spans.join(run_counts, "url_id"), "url_id", "left")
        .selectExpr(
            *("url_id", "host", "coalesce(n_runs - 1, 0) AS n_changes"),
            f"last + (last - first + {MINUTES_PER_DAY}) div n_runs AS due_mark",
        )
    )
    earliest_second = F.greatest(
        60 * (F.col("due_mark") - (metrics["mark"] or 0)), F.lit(0)
    )
    return _with_fetch_second(
        materialize(due_times.withColumn("earliest", earliest_second))
    ).drop("earliest")


def _with_fetch_second(due_times: DataFrame) -> DataFrame:
    """Add ``fetch_second``: a page's position in its host's queue plus the running maximum *lag*.

    The lag is a page's ``earliest`` second minus its position. The queue is range-partitioned, and
    rows are numbered within each partition, then offset using one summary row per preceding
    partition.
    """
    partitioned = due_times.repartitionByRange("host", "due_mark", "url_id")
    partitioned = materialize(partitioned.withColumn("part", F.spark_partition_id()))
    partition_window = Window.partitionBy("host", "part").orderBy("due_mark", "url_id")
    ranked = partitioned.withColumn(
        "place", F.row_number().over(partition_window)
    ).withColumn(
        "lag", F.max(F.col("earliest") - F.col("place")).over(partition_window)
    )
    preceding_window = (
        Window.partitionBy("host")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranked.groupBy("host", "part")
        .agg(F.count("*").alias("n"), F.max("lag").alias("own_lag"))
        .withColumn("n_before", F.coalesce(F.sum("n").over(preceding_window), F.lit(0)))
        .withColumn(
            "lag_before",
            F.max(F.col("own_lag") - F.col("n_before")).over(preceding_window),
        )
    )
    return ranked.join(offsets, ["host", "part"]).selectExpr(
        *due_times.columns,
        "place + greatest(lag, n_before + lag_before) AS fetch_second",
    )
