"""URL change history across the crawl and later refetches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlmill.functions.fetches import MINUTES_PER_DAY
from crawlmill.functions.numbers import round_down
from crawlmill.operators.pages import (
    get_latest_fetches,
    get_latest_refetches,
    select_pages,
)
from crawlmill.relational import latest_per_key

# Source of a fetch record. Within the same minute, a refetch takes precedence over the crawl.
CRAWL, REFETCH = "urlinfos", "refetches"

RECORD_COLUMNS = (
    "crawl_mark",
    "http_code",
    "byte_size",
    "delay_a",
    "delay_b",
    "origin",
    "line_no",
)


def to_fetch_records(df: DataFrame, origin: str) -> DataFrame:
    """Convert crawl or refetch rows to the common fetch record schema."""
    return df.withColumn("origin", F.lit(origin)).select("url_id", *RECORD_COLUMNS)


def newest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per URL by fetch time, then refetch over crawl, then line number.

    The ordering is total and the result retains all ordering columns, so merging records is
    order-independent and idempotent.
    """
    order_by = ["crawl_mark", F.col("origin") == REFETCH, "line_no"]
    return latest_per_key(records, "url_id", order_by, RECORD_COLUMNS)


def status_history(urlinfos: DataFrame, refetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of HTTP status per URL; the open period has a null ``valid_to``.

    Runs of the same status are first computed per day, with at most one record per minute. Only
    a day's first and last runs can cross a day boundary, so the window over a URL's full history
    processes at most two rows per day, regardless of fetch frequency.
    """
    records = to_fetch_records(urlinfos, CRAWL).union(
        to_fetch_records(refetches, REFETCH)
    )
    latest_code = F.max_by("http_code", F.struct(F.col("origin") == REFETCH, "line_no"))
    status_per_minute = (
        records.filter(F.col("crawl_mark").isNotNull())
        .groupBy("url_id", F.col("crawl_mark").alias("valid_from"))
        .agg(latest_code.alias("http_code"))
        .withColumns(
            {
                "day": round_down(F.col("valid_from"), MINUTES_PER_DAY),
                "valid_to": F.lit(None).cast("bigint"),
                "n_seen": F.lit(1),
            }
        )
    )
    daily_runs = _merge_adjacent_periods(status_per_minute, ["url_id", "day"])
    is_boundary_run = (F.col("run_no") == 1) | F.col("valid_to").isNull()
    columns = ["url_id", "valid_from", "valid_to", "http_code", "n_seen"]
    merged_runs = _merge_adjacent_periods(
        daily_runs.filter(is_boundary_run), ["url_id"]
    )
    return merged_runs.select(*columns).union(
        daily_runs.filter(~is_boundary_run).select(*columns)
    )


def _merge_adjacent_periods(periods: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Close each open period at the next one's start and merge adjacent periods of equal status."""
    window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    prev_open_code = F.lag(F.when(F.col("valid_to").isNull(), F.col("http_code"))).over(
        window
    )
    return (
        periods.withColumns(
            {
                "starts_run": ~prev_open_code.eqNullSafe(F.col("http_code")),
                "ends_at": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("run_no", F.count_if("starts_run").over(window))
        .groupBy(*partition_keys, "run_no", "http_code")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("ends_at", "valid_from").alias("valid_to"),
            F.sum("n_seen").alias("n_seen"),
        )
    )


def dir_recrawl_changes(
    urlids: DataFrame, urlinfos: DataFrame, refetches: DataFrame
) -> DataFrame:
    """Compute page count and mean latency change per directory and (old, new) status pair."""
    old = get_latest_fetches(urlinfos, "http_code", "delay_ms").toDF(
        "url_id", "old_code", "old_ms"
    )
    new = get_latest_refetches(refetches, "http_code", "delay_ms").toDF(
        "url_id", "new_code", "new_ms"
    )
    avg_delay_change = F.sum(F.col("new_ms") - F.col("old_ms")) / F.count("*")
    return (
        select_pages(urlids, "first_dir")
        .join(old, "url_id")
        .join(new, "url_id")
        .groupBy("first_dir", "old_code", "new_code")
        .agg(
            F.count("*").alias("n_pages"), avg_delay_change.alias("avg_delay_change_ms")
        )
    )
