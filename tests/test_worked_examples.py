"""Tests with hand-computed results for jobs otherwise checked only against their reference SQL."""

from datetime import date

from crawlmill.operators import history, item_graph, latency, link_audit, sections
from crawlmill.operators.projection_sizing import support_sweep
from crawlmill.sources.text import read_numbered_lines
from tests.support import assert_rows_equal, table, write_lines


def small_site(spark):
    """Build sample site tables where page 3 moved from /b/ to /a/ and page 1 was fetched twice."""
    paths = [
        (1, "/A/x/1"),
        (2, "/a/2?q=/z/"),
        (3, "/b/3"),
        (4, "/b/4"),
        (3, "/a/x/3"),
        (5, "bad"),
    ]
    fetches = [
        (1, "500", 900, 900),
        (1, "200", 10, 21),
        (2, "404", 30, 30),
        (5, "200", 1, 1),
    ]
    return (
        table(spark, "urlids", "url_id path", paths),
        table(spark, "urlinfos", "url_id http_code delay_a delay_b", fetches),
        table(spark, "page_tags", "url_id tag_type", [(1, 2), (1, 2), (2, 1), (5, 2)]),
    )


def small_log(spark):
    """Build an incidence table with item pair weights 1-2: 3, 1-3: 2, 2-3: 2, 3-4: 1, 4-5: 1."""
    items_by_key = {
        "a": [1, 2, 3],
        "b": [1, 2, 3],
        "c": [1, 2],
        "d": [3, 4, 4],
        "e": [4, 5],
        "f": [6, 6],
    }
    return table(
        spark,
        "incidence",
        "group_key item",
        [(key, item) for key in items_by_key for item in items_by_key[key]],
    )


def make_status_df(spark, status_by_url_id):
    rows = [(*fetch, 1, 1) for fetch in status_by_url_id.items()]
    return table(spark, "urlinfos", "url_id http_code delay_a delay_b", rows)


def test_dir_scorecard(spark):
    edges = [(1, 3), (1, 3), (1, 4), (2, -1), (9, 4), (4, 4)]
    links = table(spark, "links", "src_id dst_id", edges)
    assert_rows_equal(
        sections.dir_scorecard(*small_site(spark), links),
        [("/a/", 3, 2, 1, 22, 1 / 3, 2, 2, 0), ("/b/", 1, 0, 0, None, 0.0, 1, 0, 2)],
    )


def test_path_tree_rollup(spark):
    assert_rows_equal(
        sections.path_tree_rollup(*small_site(spark)),
        [
            ("/", 0, 4, 1, 22),
            ("/a/", 1, 3, 1, 22),
            ("/a/x/", 2, 2, 1, 15),
            ("/b/", 1, 1, 0, None),
        ],
    )


def test_status_history(spark):
    columns = "url_id crawl_mark http_code"
    crawl_rows = [(1, 10, "200"), (1, 20, "200"), (2, None, "500"), (3, 5, "404")]
    refetch_rows = [
        (1, 20, "500"),
        (1, 20, "503"),
        (1, 9000, "200"),
        (1, 3000, "503"),
        (1, 9999, "200"),
    ]
    assert_rows_equal(
        history.status_history(
            table(spark, "urlinfos", columns, crawl_rows),
            table(spark, "refetches", columns, refetch_rows),
        ),
        [(1, 10, 20, "200", 1), (1, 20, 9000, "503", 2), (1, 9000, None, "200", 2)]
        + [(3, 5, None, "404", 1)],
    )


def test_dir_latency_trend(spark):
    delays = [(0, 10), (0, 10), (0, 21), (1, 100), (7, 7), (9, 50)]
    rows = [(1, 1440 * day, ms, ms) for day, ms in delays] + [
        (1, None, 5, 5),
        (9, 0, 5, 5),
    ]
    refetches = table(spark, "refetches", "url_id crawl_mark delay_a delay_b", rows)
    expected_by_day = {1: (2, 15, None), 2: (1, 100, 15), 8: (1, 7, 43), 10: (1, 50, 7)}
    assert_rows_equal(
        latency.dir_latency_trend(small_site(spark)[0], refetches),
        [
            ("/a/", date(2000, 1, day), *metrics)
            for day, metrics in expected_by_day.items()
        ],
    )


def test_support_sweep(spark):
    assert_rows_equal(
        support_sweep(small_log(spark)), [(1, 1, 5, 5), (2, 3, 4, 4), (3, 1, 1, 2)]
    )


def test_item_triangles(spark):
    assert_rows_equal(
        item_graph.item_triangles(small_log(spark)),
        [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1 / 3), (4, 1, 0, 0.0)],
    )


def test_canonical_audit_distinguishes_external_targets(spark):
    url_a = "https://a.test/"
    url_b = "https://b.test/"
    external_links = [(1, -1, url_a), (1, -1, url_a), (2, -1, url_b), (2, -1, url_a)]
    internal_links = [(3, 1), (4, 9), (5, 8), (6, 7), (7, 7)]
    rows = [
        ("canonical", *link)
        for link in external_links + [(*link, None) for link in internal_links]
    ]
    assert_rows_equal(
        link_audit.canonical_audit(
            make_status_df(spark, {1: "200", 7: "200", 8: "404"}),
            table(spark, "links", "link_type src_id dst_id external_url", rows),
        ),
        [
            (1, -1, url_a, None, "external"),
            (2, -1, url_a, None, "several"),
            (3, 1, None, "200", "chained"),
            (4, 9, None, None, "unfetched"),
            (5, 8, None, "404", "not_ok"),
        ],
    )


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    part_numbers = ["00002", "99999", "100000", "1000000"]
    for part_number in part_numbers:
        write_lines(tmp_path / f"part-{part_number}-c000.txt", [part_number])
    assert_rows_equal(read_numbered_lines(spark, tmp_path), enumerate(part_numbers, 1))
