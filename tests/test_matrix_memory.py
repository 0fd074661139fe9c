"""Directory reports build hash tables on pages and stream the links through the join."""

import re

import pytest

from crawlmill.operators import link_matrix
from crawlmill.operators.pages import with_first_dir
from crawlmill.plans import crawl_reports, directories, links
from crawlmill.sources.tables import read_tables
from tests.support import assert_rows_equal, settings, stage_metrics
from tests.test_scaling import LARGE_SCALE_SETTINGS, get_final_plan


def standard_link_report(spark, tables_dir):
    urlids, edges = read_tables(spark, tables_dir, "urlids", "links")
    return crawl_reports.find_report("fd_outbound").build(edges, with_first_dir(urlids))


QUERIES = [
    links.dir_inbound_links,
    links.dir_outbound_links,
    directories.dir_scorecard,
    links.dir_internal_links,
    standard_link_report,
]


@pytest.mark.parametrize("query", QUERIES)
def test_directory_lookup_uses_hash_joins_without_sorting_links(
    spark, odd, capsys, query
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(query(spark, odd), capsys)
    assert plan.count("ShuffledHashJoin") == 2 and "Sort [greatest(" not in plan


def groups_by_link_endpoint(plan):
    return re.search(r"Aggregate\(keys?=\[[^\]]*\b(src|dst)_id#", plan) is not None


def make_single_directory_df(spark, n_pages):
    urlids = spark.range(n_pages).selectExpr(
        "id AS line_no", "id AS url_id", "'/a/' AS path"
    )
    return with_first_dir(urlids)


@pytest.mark.parametrize(
    "query",
    [links.dir_outbound_links, links.dir_inbound_links, links.dir_internal_links],
)
def test_link_matrix_does_not_aggregate_per_page(spark, odd, capsys, query):
    assert not groups_by_link_endpoint(get_final_plan(query(spark, odd), capsys))


def test_peak_memory_does_not_grow_with_link_count(spark):
    def measure_peak_memory(n_links):
        edges = spark.range(n_links).selectExpr("id % 100 AS src_id", "id AS dst_id")
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}), stage_metrics(
            spark
        ) as stages:
            matrix = link_matrix.dir_outbound_links(
                edges, make_single_directory_df(spark, 100).coalesce(1)
            )
            assert_rows_equal(
                matrix, [("/a/", "/a/", 100), ("/a/", "external", n_links - 100)]
            )
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(1_500_000) < 1.5 * measure_peak_memory(1_000)


def test_skewed_link_target_triggers_skew_join(spark, capsys):
    skewed_links = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS src_id", "if(id % 3 = 0, 1, id) AS dst_id"
    )
    dirs = spark.range(90_000).selectExpr(
        "id AS url_id", "md5(string(id % 5000)) AS first_dir"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_final_plan(
            link_matrix.dir_outbound_links(skewed_links, dirs), capsys
        )


def test_scorecard_does_not_aggregate_links_per_page(spark, odd, capsys):
    assert not groups_by_link_endpoint(
        get_final_plan(directories.dir_scorecard(spark, odd), capsys)
    )


def test_standard_link_report_does_not_aggregate_per_page(spark, odd, capsys):
    assert not groups_by_link_endpoint(
        get_final_plan(standard_link_report(spark, odd), capsys)
    )
