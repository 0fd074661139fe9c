"""Data quality checks to run before reporting: malformed lines and referential integrity."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fields import split_fields
from crawlmill.functions.urls import NO_ID, is_valid_url
from crawlmill.sources.layouts import LAYOUTS, URLIDS, FileLayout
from crawlmill.sources.text import required_field_error, typed_field

OK = "ok"


def line_verdicts(raw_lines: DataFrame) -> DataFrame:
    """Validate raw lines in one pass and return ``(file_name, verdict, line_no, line, n_lines)``.

    Each malformed line gets its own row, with its first error as the verdict. A file's valid lines
    are aggregated into one ``ok`` row with their minimum ``line_no`` and a null ``line``.
    """
    fields = F.col("fields")
    verdict = F.coalesce(
        *[
            F.when(
                F.col("file_name") == layout.file_name, _validate_fields(fields, layout)
            )
            for layout in LAYOUTS
        ],
        F.lit("unknown_file"),
    )
    malformed_line = F.when(F.col("verdict") != OK, F.struct("line_no", "line"))
    return (
        raw_lines.withColumn("fields", split_fields("line"))
        .withColumn("verdict", verdict)
        .groupBy("file_name", "verdict", malformed_line.alias("damage"))
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("n_lines"))
        .select("file_name", "verdict", "line_no", "damage.line", "n_lines")
    )


def _validate_fields(fields: Column, layout: FileLayout) -> Column:
    errors = [required_field_error(fields, layout)]
    if layout is URLIDS:
        errors.append(
            F.when(~typed_field(fields, layout, "path").startswith("/"), "bad_path")
        )
    return F.coalesce(*errors, F.lit(OK))


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and verdict."""
    return verdicts.groupBy("file_name", "verdict").agg(
        F.sum("n_lines").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def crawl_integrity_audit(
    urlids: DataFrame, urlinfos: DataFrame, page_tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Count rows and distinct ids failing each of nine checks for invalid, duplicate or orphan ids.

    All checks use the same per-id counts, so each table is scanned once and no joins are needed.
    """
    url_id = F.col("url_id")
    n_valid = F.col("n_good")
    n_fetches = F.col("n_fetches")
    is_unlisted = n_valid == 0
    failure_counts = {
        "bad_url": F.col("n_bad"),
        "repeated_url": F.when(n_valid > 1, n_valid),
        "conflicting_url": F.when(F.col("n_conflicts") > 0, n_valid),
        "unfetched_url": F.when(n_fetches == 0, n_valid),
        "repeated_fetch": F.when(n_fetches > 1, n_fetches),
        "unlisted_fetch": F.when(is_unlisted, n_fetches),
        "unlisted_tag": F.when(is_unlisted, F.col("n_tags")),
        "unlisted_source": F.when(is_unlisted, F.col("n_outlinks")),
        "unlisted_target": F.when(is_unlisted & (url_id != NO_ID), F.col("n_inlinks")),
    }
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(n_rows), F.lit(0)).alias("n_rows"),
            F.count(F.when(n_rows > 0, url_id)).alias("n_ids"),
        )
        for name, n_rows in failure_counts.items()
    ]
    id_counts = _count_id_occurrences(urlids, urlinfos, page_tags, links)
    return id_counts.agg(F.array(*check_results).alias("findings")).select(
        F.inline("findings")
    )


def _count_id_occurrences(
    urlids: DataFrame, urlinfos: DataFrame, page_tags: DataFrame, links: DataFrame
) -> DataFrame:
    is_valid = is_valid_url()
    one = F.lit(1)
    zero = F.lit(0)
    valid_path = F.when(is_valid, F.col("path"))
    count_dfs = [
        urlids.groupBy("url_id").agg(
            F.count_if(is_valid).alias("n_good"),
            F.count_if(~is_valid).alias("n_bad"),
            (F.min(valid_path) != F.max(valid_path)).cast("int").alias("n_conflicts"),
        ),
        urlinfos.select("url_id", one.alias("n_fetches")),
        page_tags.select("url_id", one.alias("n_tags")),
        links.select(
            F.stack(F.lit(2), "src_id", one, zero, "dst_id", zero, one).alias(
                "url_id", "n_outlinks", "n_inlinks"
            )
        ),
    ]
    occurrences = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    count_columns = occurrences.columns[1:]
    return occurrences.groupBy("url_id").agg(
        *[F.coalesce(F.sum(name), zero).alias(name) for name in count_columns]
    )
