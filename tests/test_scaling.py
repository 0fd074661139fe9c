"""Tests for scalability properties of query plans that results on small data cannot reveal."""

import warnings
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from crawlmill import relational, workspace
from crawlmill.operators import link_matrix, reports
from crawlmill.operators.pages import with_first_dir, build_page_edges
from crawlmill.plans import directories, links
from crawlmill.plans.pages import CRAWL_TABLES, page_facts, stored_page_facts
from crawlmill.sources import files
from crawlmill.sources.tables import read_tables
from tests.support import assert_rows_equal, make_df, settings

# Lower Spark's thresholds so that a few thousand rows are planned like a large table.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_skewed_link_source_triggers_skew_join(spark, capsys):
    urlids = spark.range(2000).selectExpr(
        "id AS line_no", "id AS url_id", "'/a/' AS path"
    )
    skewed_links = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id % 2000) AS src_id", "xxhash64(id) AS dst_id"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        matrix = link_matrix.dir_outbound_links(skewed_links, with_first_dir(urlids))
        assert "skew=true" in get_final_plan(matrix, capsys)
        assert_rows_equal(matrix, [("/a/", "external", 90_000)])


def test_skewed_link_target_triggers_skew_handling_in_semi_join(spark, capsys):
    skewed_links = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS src_id", "if(id % 3 = 0, 1, id + 1) AS dst_id"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        edges = build_page_edges(spark.range(90_000), skewed_links)
        assert "skew=true" in get_final_plan(edges, capsys)


def test_top_n_limit_is_applied_before_shuffle(spark, odd, capsys):
    plan = get_final_plan(directories.slowest_pages_per_dir(spark, odd), capsys)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_link_matrix_prunes_columns_and_does_not_force_broadcast(spark, odd, capsys):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(links.dir_outbound_links(spark, odd), capsys)
    assert "ReadSchema: struct<src_id:bigint,dst_id:bigint>" in plan
    assert not any(node in plan for node in ("Broadcast", "Cartesian", "Python"))


def test_building_standard_reports_triggers_no_spark_jobs(spark, odd):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building")
    urlids, urlinfos, tags, edges = read_tables(spark, odd, *CRAWL_TABLES)
    reports.dir_latency(urlinfos, with_first_dir(urlids))
    reports.dir_h1_coverage(tags, with_first_dir(urlids))
    link_matrix.dir_outbound_links(edges, with_first_dir(urlids))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("building") == []


def test_running_totals_accumulate_across_range_buckets(spark):
    df = make_df(
        spark,
        "name string, x bigint",
        [(name, x) for name in "ab" for x in range(-7, 8)],
    )
    totals = relational.with_running_totals(
        df, ["name"], F.shiftright("x", 2), ["x"], total="x"
    )
    assert_rows_equal(
        totals,
        [(name, x, sum(range(-7, x + 1))) for name in "ab" for x in range(-7, 8)],
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file, *_] = workspace.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_job_cleans_up_only_its_own_temporary_tables(spark):
    existing_df = workspace.materialize(spark.range(3))
    with workspace.temporary_tables(spark):
        [temp_df] = workspace.run_concurrently(
            spark, lambda: workspace.materialize(existing_df)
        )
        assert files.exists(spark, temp_df.inputFiles()[0])
    assert not files.exists(spark, temp_df.inputFiles()[0])
    assert existing_df.count() == 3


def test_stored_analysis_writes_to_configured_results_dir(spark, odd, tmp_path):
    with settings(spark, {"spark.crawlmill.results.dir": str(tmp_path)}):
        n_pages = page_facts(spark, odd).count()
    [output_dir] = tmp_path.iterdir()
    assert stored_page_facts(spark, output_dir).count() == n_pages > 0


def test_warns_when_high_partition_count_would_hide_skew(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2001"}
    ), warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        relational.skew_aware_join(spark.range(1), spark.range(1), "id")
    external_session_df = MagicMock(
        sparkSession=SimpleNamespace(conf={"spark.sql.shuffle.partitions": "2001"})
    )
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        relational.skew_aware_join(external_session_df, external_session_df, "id")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
