"""Typed input tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from crawlmill.sources.files import join_path
from crawlmill.sources.layouts import INCIDENCE, LINKS, PAGE_TAGS, URLIDS, URLINFOS

SCHEMAS = {
    "urlids": f"line_no bigint, {URLIDS.schema}",
    "urlinfos": f"line_no bigint, {URLINFOS.schema}",
    "page_tags": PAGE_TAGS.schema,
    "links": LINKS.schema,
    "refetches": f"line_no bigint, {URLINFOS.schema}, delivered_at timestamp_ntz",
    "incidence": INCIDENCE.schema,
    "incidence_delta": INCIDENCE.schema,
    "raw_lines": "line_no bigint, file_name string, line string",
}


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def quarantine_path(out_dir: str, name: str) -> str:
    """Return the path under ``out_dir`` where a table's malformed lines are quarantined."""
    return table_path(join_path(out_dir, "quarantine"), name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]
