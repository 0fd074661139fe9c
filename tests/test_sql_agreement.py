"""Check that every job with a reference SQL query returns the same rows as that query."""

import inspect

import pytest

from crawlmill.plans import (
    directories,
    history,
    ingest,
    items,
    links,
    pages,
    pair_table,
)
from crawlmill.plans.catalog import ANALYSES
from tests.support import assert_matches_sql, collect_rows

JOBS = {
    name: (job, getattr(module, f"{name.upper()}_SQL"))
    for module in (directories, history, ingest, items, links, pages, pair_table)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if hasattr(module, f"{name.upper()}_SQL")
    and "tables_dir" in inspect.signature(job).parameters
}

EMPTY_INPUT_ROW_COUNTS = {
    "crawl_integrity_audit": 9,
    "key_profile": 1,
    "approx_item_pair_count": 3,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, tables_dir, name):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_accepts_empty_tables(spark, empty, name):
    assert len(
        collect_rows(ANALYSES[name](spark, empty))
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
