"""Post-crawl outputs: sitemaps, a redirect map, a recrawl schedule and a search index.

``out_dir`` defaults to each job's `results_folder`.
"""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmill.functions.tags import words
from crawlmill.functions.urls import percent_encode
from crawlmill.operators import redirect_map, schedule, term_index
from crawlmill.operators.sitemaps import sitemap_entries
from crawlmill.relational import skew_aware_join
from crawlmill.sources.files import join_path
from crawlmill.sources.store import Store, Table
from crawlmill.sources.tables import read_table, read_tables
from crawlmill.workspace import materialize, results_folder, get_shuffle_partitions

SITEMAP_NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"

REDIRECT_MAP = Table("redirect_map", "host string, path string, target_path string")
SCHEDULE = Table(
    "schedule",
    "url_id bigint, host string, n_changes bigint, due_mark bigint, fetch_second bigint",
)
TERM_INDEX = Table(
    "terms",
    "term string, url_id bigint, n_hits bigint, n_pages bigint, score double",
    key="term",
)


def sitemap_export(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    locs_per_file: int = 10_000,
) -> DataFrame:
    """Write each site's XML sitemaps and sitemap index, and return the URL-to-file assignments.

    Each site has a directory under ``sitemaps/``, to be served at its root, and one of the same
    name under ``indexes/``. Indexes are written last and reference the files actually produced.
    """
    tables = read_tables(spark, tables_dir, "urlids", "urlinfos", "links")
    entries = materialize(sitemap_entries(*tables, locs_per_file))
    out_dir = out_dir or join_path(
        results_folder(spark, "sitemaps", tables_dir), uuid.uuid4().hex
    )
    site_slug = F.left(F.regexp_replace("site", "[^a-z0-9.-]+", "_"), F.lit(100))
    site_entries = entries.withColumn("for", F.concat_ws("-", site_slug, F.md5("site")))
    sitemaps_dir = join_path(out_dir, "sitemaps")
    _write_xml(
        site_entries.select("loc", "for", "file_no"), "urlset", "url", sitemaps_dir
    )

    written_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(sitemaps_dir)
    )
    site_dir, file_path = (
        F.regexp_extract("path", "/for=([^/]+)(/[^/]+/[^/]+)$", n) for n in (1, 2)
    )
    sitemap_files = written_files.select(site_dir.alias("for"), file_path.alias("file"))
    index_entries = skew_aware_join(
        sitemap_files, site_entries.select("for", "site").distinct(), "for"
    ).select(F.concat(percent_encode("site"), "file").alias("loc"), "for")
    _write_xml(index_entries, "sitemapindex", "sitemap", join_path(out_dir, "indexes"))
    return entries


def _write_xml(df: DataFrame, root_tag: str, row_tag: str, out_dir: str) -> None:
    """Write XML partitioned by the columns after ``loc``, with one file per partition value.

    File creation overhead dominates for small files, so the task count is set explicitly:
    adaptive execution would otherwise coalesce thousands of small files into a single task.
    """
    partition_cols = df.columns[1:]
    repartitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), *partition_cols
    )
    writer = repartitioned.sortWithinPartitions(
        *partition_cols, "loc"
    ).write.partitionBy(*partition_cols)
    writer.xml(
        out_dir, rowTag=row_tag, rootTag=f'{root_tag} xmlns="{SITEMAP_NAMESPACE}"'
    )


def gone_page_redirects(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each removed page to the nearest live page, and write the result as a redirect map."""
    tables = read_tables(spark, tables_dir, "urlids", "urlinfos")
    redirects = materialize(redirect_map.gone_page_redirects(*tables))
    resolved = redirects.filter("target_id IS NOT NULL").select(
        "host", "path", "target_path"
    )
    folder = out_dir or results_folder(spark, "redirect_map", tables_dir)
    Store(spark, folder).replace({REDIRECT_MAP: resolved})
    return redirects


def stored_redirect_map(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest redirect map written to ``folder`` by `gone_page_redirects`."""
    return Store(spark, folder).read(REDIRECT_MAP)


def recrawl_schedule(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the recrawl schedule: changing pages first, limited to one fetch/second per host."""
    tables = read_tables(spark, tables_dir, "urlids", "urlinfos", "refetches")
    folder = out_dir or results_folder(spark, "recrawl_schedule", tables_dir)
    Store(spark, folder).replace({SCHEDULE: schedule.recrawl_schedule(*tables)})
    return stored_schedule(spark, folder)


def stored_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest schedule written to ``folder`` by `recrawl_schedule`."""
    return Store(spark, folder).read(SCHEDULE)


def page_term_index(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an inverted index of all titles, headings and descriptions for `search_pages`."""
    index = term_index.page_term_index(read_table(spark, tables_dir, "page_tags"))
    folder = out_dir or results_folder(spark, "page_term_index", tables_dir)
    Store(spark, folder).replace({TERM_INDEX: index})
    return stored_term_index(spark, folder)


def stored_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest index written to ``folder`` by `page_term_index`."""
    return Store(spark, folder).read(TERM_INDEX)


def search_pages(
    spark: SparkSession, folder: str, terms: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return ``(url_id, score)`` of the top pages for ``terms``, reading only their postings."""
    query_df = spark.createDataFrame(pa.table({"text": pa.array(terms, pa.string())}))
    query_terms = query_df.select(F.explode(words()).alias("term"))
    postings = Store(spark, folder).read_keys(TERM_INDEX, query_terms)
    scores = postings.groupBy("url_id").agg(F.sum("score").alias("score"))
    return scores.orderBy(F.desc("score"), "url_id").limit(limit)
