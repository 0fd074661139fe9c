"""Tests for partitioning recommendation votes across Spark tasks."""

from crawlmill import workspace
from crawlmill.models import recommender
from crawlmill.operators import recommendations
from tests.support import assert_rows_equal, make_df, stage_metrics


def test_hot_key_aggregation_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_HELD_ROWS", 100)
    monkeypatch.setattr(recommendations, "VOTES_PER_SHARD", 50)
    seen_df = spark.range(500).selectExpr("'all' AS group_key", "2 * id + 1 AS item")
    votes_df = spark.range(2000).selectExpr(
        "'all' AS group_key", "id % 1000 AS item", "id AS score"
    )
    with stage_metrics(spark) as stages:
        top_items_df = recommendations.rank_unseen_items(votes_df, seen_df, 2, 4)
        assert_rows_equal(top_items_df, [("all", 1, 998, 2996), ("all", 2, 996, 2992)])
    [agg_stage] = [stage for stage in stages if stage.shuffleReadRecords() == 2500]
    assert agg_stage.numTasks() == 25 and 20 < agg_stage.shuffleWriteRecords() <= 50


def test_evaluation_counts_only_unseen_pairs_of_known_keys_and_items(spark):
    schema = "group_key string, item bigint"
    train_df = make_df(spark, schema, [("a", 1), ("a", 1), ("b", 2), ("b", 3)])
    holdout_rows = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("a", 3),
        ("a", 9),
        ("c", 1),
        (None, 1),
        ("a", None),
    ]
    recommendations_df = make_df(
        spark, f"{schema}, rank_no int", [("a", 2, 1), ("b", 1, 1)]
    )
    hits_df = recommender.recommendation_hits(
        recommendations_df, train_df, make_df(spark, schema, holdout_rows)
    )
    assert_rows_equal(hits_df, [(2, 1)])
