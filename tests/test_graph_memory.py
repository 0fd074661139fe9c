"""Test that site graph jobs keep pages in task memory and stream the links side of joins."""

import pytest

from crawlmill import workspace
from crawlmill.operators.pages import build_page_edges
from crawlmill.plans import links
from tests.support import executed_plans, settings

QUERIES = [
    links.link_components,
    links.link_strong_components,
    links.click_depth,
]


def test_link_deduplication_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_HELD_ROWS", 100)
    duplicated_links = spark.range(2000).selectExpr(
        "id % 1000 + 2 AS src_id", "id % 2 AS dst_id"
    )
    edges = build_page_edges(spark.range(1002), duplicated_links)
    assert (edges.count(), edges.rdd.getNumPartitions()) == (1000, 20)


@pytest.mark.parametrize("query", QUERIES)
def test_endpoint_joins_do_not_sort_edges(spark, odd, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with executed_plans(spark) as plans:
            query(spark, odd).collect()
    assert plans and not any("Arguments: [greatest(dst#" in plan for plan in plans)
