"""Audits for missing and duplicate tags, duplicate URLs and the query parameters causing them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fetches import OK_STATUS
from crawlmill.functions.tags import DESCRIPTION, H1, TITLE, normalize_text
from crawlmill.functions.urls import normalize_url, query_string, text_after
from crawlmill.operators.pages import get_latest_fetches, select_pages
from crawlmill.relational import skew_aware_join


def tag_audit(urlinfos: DataFrame, page_tags: DataFrame) -> DataFrame:
    """Find OK-status pages whose title or H1 is ``missing`` or has ``several`` distinct values."""
    audited_tags = [TITLE, H1]
    expected_tags = (
        get_latest_fetches(urlinfos, "http_code")
        .filter(F.col("http_code") == OK_STATUS)
        .select("url_id", F.explode(F.lit(audited_tags)).alias("tag_type"))
    )
    text = F.trim("text")
    text_counts = (
        page_tags.filter(F.col("tag_type").isin(audited_tags) & (text != ""))
        .groupBy("url_id", "tag_type")
        .agg(F.count_distinct(text).alias("n_texts"))
    )
    issue = F.when(F.col("n_texts") == 0, "missing").otherwise("several")
    return (
        expected_tags.join(text_counts, ["url_id", "tag_type"], "left")
        .fillna({"n_texts": 0})
        .filter(F.col("n_texts") != 1)
        .select("url_id", "tag_type", issue.alias("issue"), "n_texts")
    )


def duplicate_tag_texts(page_tags: DataFrame) -> DataFrame:
    """Find titles, H1s and descriptions duplicated across pages, ignoring case and extra spaces."""
    return (
        page_tags.filter(
            F.col("tag_type").isin(TITLE, H1, DESCRIPTION) & (F.trim("text") != "")
        )
        .groupBy("tag_type", normalize_text().alias("norm_text"))
        .agg(
            F.count_distinct("url_id").alias("n_pages"),
            F.min("url_id").alias("first_url_id"),
        )
        .filter(F.col("n_pages") > 1)
    )


def duplicate_urls(urlids: DataFrame) -> DataFrame:
    """Find pages that share a normalized URL and map each to the lowest id for that URL."""
    normalized_urls = select_pages(urlids, normalize_url().alias("address"))
    duplicates = (
        normalized_urls.groupBy("address")
        .agg(F.min("url_id").alias("kept_id"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
    )
    return skew_aware_join(normalized_urls, duplicates, "address").select(
        "url_id", "address", "kept_id", "n_pages"
    )


def query_parameter_usage(urlids: DataFrame) -> DataFrame:
    """Compute page count, distinct value count and page share per directory and query parameter."""
    queries = select_pages(urlids, "first_dir", query_string().alias("query"))
    usage = (
        queries.filter(F.col("query") != "")
        .withColumn("piece", F.explode(F.split("query", "&")))
        .withColumn("param", F.substring_index("piece", "=", 1))
        .filter(F.col("param") != "")
        .groupBy("first_dir", "param")
        .agg(
            F.count_distinct("url_id").alias("n_pages"),
            F.count_distinct(text_after("piece", "=")).alias("n_values"),
        )
    )
    dir_sizes = queries.groupBy("first_dir").agg(F.count("*").alias("dir_size"))
    return (
        skew_aware_join(usage, dir_sizes, "first_dir")
        .withColumn("dir_share", F.col("n_pages") / F.col("dir_size"))
        .drop("dir_size")
    )
