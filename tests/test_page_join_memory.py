"""Pages are joined to fetches and tags without sorting, with bounded rows per task."""

import pytest

from crawlmill import workspace
from crawlmill.operators import sections
from crawlmill.plans import directories
from tests.support import assert_rows_equal, executed_plans, settings, stage_metrics

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "query", [directories.dir_scorecard, directories.path_tree_rollup]
)
def test_page_and_directory_joins_avoid_sort_merge_join(spark, odd, query):
    with settings(spark, NO_BROADCAST_SETTINGS), executed_plans(spark) as plans:
        query(spark, odd).collect()
    assert plans and not any("SortMergeJoin" in plan for plan in plans)


@pytest.mark.parametrize("n_pages", [4_000, 16_000])
def test_join_task_count_scales_with_pages_despite_hot_key(spark, monkeypatch, n_pages):
    monkeypatch.setattr(workspace, "MAX_HELD_ROWS", 2_000)
    base_df = spark.range(2 * n_pages).selectExpr(
        "id AS line_no", f"if(id < {n_pages}, id, 0) url_id"
    )
    urlids = base_df.selectExpr("*", "'/a/' AS path")
    urlinfos = base_df.selectExpr(
        "*", "'404' AS http_code", "2 AS delay_a", "4 AS delay_b"
    )
    page_tags = base_df.selectExpr("url_id", "2 AS tag_type")
    links = spark.range(3).selectExpr("id AS src_id", "id - 1 AS dst_id")
    with settings(spark, NO_BROADCAST_SETTINGS), stage_metrics(spark) as stages:
        scorecard = sections.dir_scorecard(urlids, urlinfos, page_tags, links)
        assert_rows_equal(
            scorecard, [("/a/", n_pages, n_pages, n_pages, 3, 1.0, 2, 1, 0)]
        )
    [join_stage] = [
        stage for stage in stages if stage.shuffleReadRecords() >= 3 * n_pages
    ]
    assert join_stage.shuffleReadRecords() / join_stage.numTasks() <= 2_000
    assert join_stage.shuffleReadRecords() == 3 * n_pages
