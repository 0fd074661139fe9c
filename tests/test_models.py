"""Tests for the machine learning analyses, evaluated on held-out rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlmill.models import page_models, recommender, url_templates
from crawlmill.plans.sql_terms import FETCHES_CTE, SITE_PAGES_CTE
from crawlmill.sources.tables import read_tables
from tests.support import assert_rows_equal, collect_rows, sql_rows, table


def collect_columns(df):
    return [np.array(column) for column in zip(*collect_rows(df))]


def test_delay_model_keeps_edge_case_pages_and_does_not_leak_held_out_delays(
    spark, odd
):
    urlids, urlinfos = read_tables(spark, odd, "urlids", "urlinfos")
    result = page_models.page_delay_model(urlids, urlinfos)
    expected_sql = f"""WITH {SITE_PAGES_CTE}, {FETCHES_CTE} SELECT url_id, url_id % 5 = 0, ln(delay_ms)
        FROM site_pages JOIN fetches USING (url_id) WHERE delay_ms > 0"""
    assert_rows_equal(result.drop("predicted"), sql_rows(odd, expected_sql))
    assert all(math.isfinite(row.predicted) for row in result.collect())

    is_held_out = "url_id % 5 = 0 AND delay_a + bigint(delay_b) > 1"
    altered_delays = {
        name: F.expr(f"if({is_held_out}, 77, {name})")
        for name in ("delay_a", "delay_b")
    }
    retrained_result = page_models.page_delay_model(
        urlids, urlinfos.withColumns(altered_delays)
    )
    assert_rows_equal(
        retrained_result.drop("log_delay"), collect_rows(result.drop("log_delay"))
    )


def test_failure_risk_does_not_leak_held_out_labels(spark, odd):
    urlids, urlinfos, refetches = read_tables(
        spark, odd, "urlids", "urlinfos", "refetches"
    )
    risks = []
    for code in ("200", "404"):
        altered_code = F.expr(f"if(url_id % 5 = 0, '{code}', http_code)")
        altered_refetches = refetches.withColumn("http_code", altered_code)
        risks.append(
            page_models.page_failure_risk(urlids, urlinfos, altered_refetches)[
                "url_id", "risk"
            ]
        )
    assert_rows_equal(risks[0], collect_rows(risks[1]))


def test_cluster_features_are_log_scaled_latest_fetch_metrics_and_link_counts(spark):
    fetches = [
        (1, 5, 0, 0),
        (1, 99, 10, 29),
        (2, None, -9, 2),
        (3, -4, 2**31 - 1, 2**31 - 1),
    ]
    result = page_models.page_profile_clusters(
        table(spark, "urlinfos", "url_id byte_size delay_a delay_b", fetches),
        table(
            spark, "links", "src_id dst_id", [(1, 2), (1, 2), (1, 1), (9, 2), (2, -1)]
        ),
    )
    features_plus_one = {1: (100, 20, 2, 4), 2: (1, 1, 4, 2), 3: (1, 2**31, 1, 1)}
    assert_rows_equal(
        result.drop("cluster_id"),
        [(n, *map(math.log, features_plus_one[n])) for n in features_plus_one],
    )


def test_failure_risk_is_zero_without_failed_refetches(spark, odd):
    urlids, urlinfos, refetches = read_tables(
        spark, odd, "urlids", "urlinfos", "refetches"
    )
    result = page_models.page_failure_risk(
        urlids, urlinfos, refetches.filter("http_code = '200'")
    )
    assert {row.risk for row in result.collect()} == {0.0}


def test_recommends_exactly_the_missing_items_for_nearly_complete_key(spark):
    rows = [("all", n) for n in range(2500)] + [("most", n) for n in range(2, 2500)]
    incidence = table(spark, "incidence", "group_key item", rows)
    result = recommender.learned_key_recommendations(incidence, min_keys=3)
    assert_rows_equal(result.select("group_key", "item"), [("most", 0), ("most", 1)])


def test_template_discovery_recovers_known_templates(spark):
    hex_digits = "0123456789abcdef" * 12
    topics = ["tea", "bikes", "maps"] * 12
    paths = {
        "/blog/{n}/{name}.html": [
            f"/Blog/{2000 + n % 2}/post-{n}.html#?x" for n in range(24)
        ],
        "/news/{n}/{name}.html": [f"/news/{n}/story-{n}.html" for n in range(24)],
        "/news/{n}/{name}.html?page&x": [
            f"/news/1/s-{n}.html?X=/&page={n}&x" for n in range(12)
        ],
        "/img/files/{hex}/{name}.png": [
            f"/img/files/{h}/p{n}.png" for n, h in enumerate(hex_digits)
        ],
        "/docs/files/{hex}/{name}.pdf": [
            f"/docs/files/{h}/p{n}.pdf" for n, h in enumerate(hex_digits)
        ],
        "/shop/{name}/{name}/": [
            f"/shop/{c}x/item{n}/" for n, c in enumerate(hex_digits[:48])
        ],
        "/shop/search/{name}/": [f"/shop/search/term{n}/" for n in range(12)],
        "/user/{n}/edit": [f"/user/{n}/edit" for n in range(12)],
        "/user/{n}/view": [f"/user/{n}/view" for n in range(12)],
        "/tag/{name}/{n}.htm": [
            f"/tag/{topic}/{n}.htm" for n, topic in enumerate(topics)
        ],
        "/{name}.pdf": ["/terms.pdf", "/prices.PDF"],
        "/": ["/"],
        "//{name}": ["//x"],
    }
    url_rows = list(enumerate(path for group in paths.values() for path in group))
    headings = [
        (url_id, 2, f"On {path.upper()}" if "/tag/" in path else "Welcome")
        for url_id, path in url_rows
        if "search" not in path
    ]
    result = url_templates.url_template_discovery(
        table(spark, "urlids", "url_id path", [*url_rows, (None, "/x"), (9999, "")]),
        table(
            spark, "urlinfos", "url_id http_code delay_a delay_b", [(0, "404", 10, 30)]
        ),
        table(spark, "page_tags", "url_id tag_type text", headings),
    )
    assert_rows_equal(
        result.select("template", "n_pages"), [(t, len(p)) for t, p in paths.items()]
    )
    fetched = result.filter("n_fetched > 0").select(
        "template", "n_failed", "avg_delay_ms"
    )
    assert_rows_equal(fetched, [("/blog/{n}/{name}.html", 1, 20)])
