"""Latency analysis: percentiles, slowest pages and daily trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlmill.functions.fetches import delay_ms, mark_to_date
from crawlmill.functions.numbers import truncated_ratio
from crawlmill.operators.pages import (
    get_latest_fetches,
    page_delays,
    page_hosts,
    select_pages,
)
from crawlmill.relational import with_running_totals, skew_aware_join, top_per_group
from crawlmill.sources.layouts import URLINFOS
from crawlmill.workspace import checkpoint

# The quantile sketch's rank error is at most the row count divided by this value.
SKETCH_ACCURACY = 5000


def dir_latency_percentiles(
    urlids: DataFrame, urlinfos: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank latency percentiles per directory over all its fetch records.

    Percentiles are derived from a cumulative latency histogram, so no task sorts or buffers the
    fetches of a whole directory.
    """
    histogram = (
        skew_aware_join(
            page_delays(urlinfos), select_pages(urlids, "first_dir"), "url_id"
        )
        .groupBy("first_dir", "delay_ms")
        .agg(F.count("*").alias("n"))
    )
    histogram = checkpoint(histogram)
    delay = F.col("delay_ms")
    cumulative = with_running_totals(
        histogram, ["first_dir"], F.shiftright(delay, 16), [delay], rank="n"
    )
    fetch_counts = histogram.groupBy("first_dir").agg(F.sum("n").alias("n_fetches"))
    percentiles = [
        F.min(F.when(F.col("rank") * 100 >= F.col("n_fetches") * p, delay)).alias(
            f"p{p}_ms"
        )
        for p in percents
    ]
    return (
        skew_aware_join(cumulative, fetch_counts, "first_dir")
        .groupBy("first_dir", "n_fetches")
        .agg(*percentiles, F.max(delay).alias("max_ms"))
    )


def approx_host_latency_quantiles(
    urlids: DataFrame,
    urlinfos: DataFrame,
    refetches: DataFrame,
    percents: tuple[int, ...] = (50, 95, 99),
) -> DataFrame:
    """Estimate latency percentiles over crawl and refetches, with one mergeable sketch per host."""
    delays = page_delays(urlinfos).union(page_delays(refetches))
    quantiles = F.percentile_approx(
        "delay_ms", [p / 100 for p in percents], SKETCH_ACCURACY
    )
    return (
        skew_aware_join(delays, page_hosts(urlids), "url_id", "left")
        .fillna({"host": ""})
        .groupBy("host")
        .agg(
            F.count("*").alias("n_fetches"),
            *[quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percents)],
        )
    )


def slowest_pages_per_dir(
    urlids: DataFrame, urlinfos: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each directory's slowest pages by their latest fetch, breaking ties by lowest id."""
    fetched_pages = select_pages(urlids, "first_dir", "path").join(
        get_latest_fetches(urlinfos, "http_code", "delay_ms"), "url_id"
    )
    return top_per_group(
        fetched_pages, "first_dir", [F.desc("delay_ms"), "url_id"], limit
    ).select("first_dir", "rank_no", "url_id", "path", "http_code", "delay_ms")


def dir_latency_trend(
    urlids: DataFrame, refetches: DataFrame, prior_days: int = 7
) -> DataFrame:
    """Compute each directory's daily mean latency and its trailing mean over prior calendar days.

    Redelivered records are deduplicated. The window runs over one row per directory and day.
    """
    records = (
        refetches.filter(F.col("crawl_mark").isNotNull())
        .select(*URLINFOS.fields)
        .distinct()
        .select(
            "url_id",
            mark_to_date(F.col("crawl_mark")).alias("fetch_day"),
            delay_ms().alias("delay_ms"),
        )
    )
    daily_totals = (
        skew_aware_join(records, select_pages(urlids, "first_dir"), "url_id")
        .groupBy("first_dir", "fetch_day")
        .agg(F.count("*").alias("n_fetches"), F.sum("delay_ms").alias("total_ms"))
    )
    window = (
        Window.partitionBy("first_dir")
        .orderBy(F.unix_date("fetch_day"))
        .rangeBetween(-prior_days, -1)
    )
    total_ms = F.col("total_ms")
    n_fetches = F.col("n_fetches")
    trailing_mean = truncated_ratio(
        F.sum(total_ms).over(window), F.sum(n_fetches).over(window)
    )
    return daily_totals.select(
        "first_dir",
        "fetch_day",
        "n_fetches",
        truncated_ratio(total_ms, n_fetches).alias("avg_delay_ms"),
        trailing_mean.alias("prior_avg_ms"),
    )
