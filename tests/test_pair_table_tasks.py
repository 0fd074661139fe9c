"""Tests for how a batch's item pairs are partitioned across tasks."""

from itertools import combinations

from crawlmill import workspace
from crawlmill.plans import pair_table
from tests.support import assert_rows_equal, stage_metrics


def test_aggregate_and_compare_task_counts_scale_with_pair_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_HELD_ROWS", 100)
    incidence = spark.range(60).selectExpr("'all' AS group_key", "id AS item")
    expected = [(a, b, 1, 4) for a, b in combinations(range(60), 2)]
    pair_table.merge_incidence(incidence, tmp_path, "first")
    with stage_metrics(spark) as stages:
        updated_pairs = pair_table.merge_and_compare(incidence, tmp_path, "second")
    assert_rows_equal(updated_pairs, expected)
    aggregate_stage, compare_stage, *_ = [
        stage for stage in stages if stage.shuffleReadRecords() >= len(expected)
    ]
    assert aggregate_stage.numTasks() == compare_stage.numTasks() == 18
