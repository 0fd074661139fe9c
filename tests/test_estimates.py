"""Test that approximate queries stay within their error bounds of the exact results."""

import math

from pyspark.sql import functions as F

from crawlmill.operators.link_audit import approx_heavy_link_targets
from crawlmill.operators.projection_sizing import approx_item_pair_count
from crawlmill.plans import directories, items, links
from crawlmill.plans.sql_terms import (
    DELAY_EXPR,
    RESOLVED_LINKS_CTE,
    SITE_PAGES_CTE,
    WEIGHTS_CTE,
)
from crawlmill.sources.tables import read_table
from tests.support import collect_rows, sample_tables_dir, sql_rows


def test_host_quantiles_are_within_rank_error_bound(spark, tables_dir):
    latencies_by_host = dict(
        sql_rows(
            tables_dir,
            f"""WITH {SITE_PAGES_CTE}
            SELECT coalesce(lower(host), ''), list_sort(list({DELAY_EXPR}))
            FROM (FROM urlinfos UNION ALL BY NAME FROM refetches)
            LEFT JOIN site_pages USING (url_id) GROUP BY 1""",
        )
    )
    estimates = collect_rows(
        directories.approx_host_latency_quantiles(spark, tables_dir)
    )
    assert sorted(row[:2] for row in estimates) == sorted(
        (host, len(latencies)) for host, latencies in latencies_by_host.items()
    )
    for host, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for percentile, estimate in zip((50, 95, 99), quantiles):
            rank = math.ceil(percentile * n / 100)
            tolerance = int(0.002 * n + 1)
            assert (
                estimate
                in latencies_by_host[host][
                    max(rank - 1 - tolerance, 0) : rank + tolerance
                ]
            )


def test_linking_page_counts_are_within_five_percent(spark, tables_dir):
    exact_rows = sql_rows(
        tables_dir,
        f"""WITH {RESOLVED_LINKS_CTE}
        SELECT coalesce(src_dir, 'unknown'), coalesce(dst_dir, 'external'), count(*),
               count(DISTINCT src_id)
        FROM resolved_links GROUP BY 1, 2""",
    )
    exact_counts = {row[:3]: row[3] for row in exact_rows}
    approx_counts = {
        row[:3]: row[3]
        for row in collect_rows(links.approx_dir_linking_pages(spark, tables_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    for key, estimate in approx_counts.items():
        assert 1 <= estimate <= key[2]
        assert abs(estimate - exact_counts[key]) <= 2 + 0.05 * exact_counts[key]


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {dst for dst, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for dst_id, estimate, total_links in estimates:
        assert total_links == total
        assert exact_counts[dst_id] >= 0.004 * total
        assert abs(estimate - exact_counts[dst_id]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, tables_dir):
    exact_counts = dict(
        sql_rows(tables_dir, "SELECT dst_id, count(*) FROM links GROUP BY 1")
    )
    assert_heavy_hitters(
        collect_rows(links.approx_heavy_link_targets(spark, tables_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    target = (
        F.when(F.col("id") < 1000, -1)
        .when(F.col("id") >= 199_201, -2)
        .otherwise(F.col("id"))
    )
    estimates = approx_heavy_link_targets(
        spark.range(0, 200_000, 1, 4).select(target.alias("dst_id"))
    )
    assert_heavy_hitters(
        collect_rows(estimates), {-1: 1000, -2: 799, **dict.fromkeys(range(198_201), 1)}
    )


def assert_pair_counts(estimates, tables_dir):
    count_exprs = ", ".join(
        f"count(*) FILTER (weight >= {support})" for support in (1, 2, 5)
    )
    [exact_counts] = sql_rows(
        tables_dir, f"WITH {WEIGHTS_CTE} SELECT {count_exprs} FROM weights"
    )
    supports, approx_counts = zip(*sorted(collect_rows(estimates)))
    assert supports == (1, 2, 5)
    assert list(approx_counts) == sorted(approx_counts, reverse=True)
    assert all(
        abs(estimate - n) <= 20 + 0.1 * n
        for estimate, n in zip(approx_counts, exact_counts)
    )


def test_pair_counts_are_within_error_bounds(spark, tables_dir):
    assert_pair_counts(items.approx_item_pair_count(spark, tables_dir), tables_dir)


def test_pair_counts_use_sampling_on_large_input(spark):
    tables_dir = sample_tables_dir("sf0.1")
    estimates = approx_item_pair_count(read_table(spark, tables_dir, "incidence"))
    assert estimates.filter("support = 1").first().n_colours > 1
    assert_pair_counts(estimates.drop("n_colours"), tables_dir)


def test_pair_counts_with_explicit_n_colours(spark, sample):
    estimates = approx_item_pair_count(
        read_table(spark, sample, "incidence"), n_colours=3
    )
    assert_pair_counts(estimates.filter("n_colours = 3").drop("n_colours"), sample)
