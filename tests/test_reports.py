"""Tests for the standard reports on small crawls with hand-computed expected results."""

import pytest

from crawlmill.operators import link_matrix, reports
from crawlmill.operators.pages import with_first_dir, get_h1_page_ids, page_delays
from tests.support import assert_rows_equal, collect_rows, table

FETCH_COLUMNS = "url_id http_code delay_a delay_b"


def make_dirs_df(spark, rows):
    return with_first_dir(table(spark, "urlids", "url_id path", rows))


@pytest.fixture(scope="module")
def dirs(spark):
    paths = ["/Shop/a", "/shop/b/c", "/shop", "/", "/index.html", "no-slash", "/empty/"]
    return make_dirs_df(spark, [*enumerate(paths, 1), (None, "/bad/")])


@pytest.fixture(scope="module")
def urlinfos(spark):
    rows = [
        (1, "200", 500, 501),
        (2, "200", 501, 502),
        (3, "301", 999, 1000),
        (4, "404", 1000, 1000),
        (5, "0200", -1, -2),
        (6, "200", 10, 10),
    ]
    return table(spark, "urlinfos", FETCH_COLUMNS, rows)


@pytest.fixture(scope="module")
def page_tags(spark):
    rows = [(1, 2), (1, 2), (2, 1), (4, 2), (6, 2), (7, 3), (99, 2), (None, 2)]
    return table(spark, "page_tags", "url_id tag_type", rows)


@pytest.fixture(scope="module")
def links(spark):
    rows = [(1, 2), (1, 2), (1, -1), (2, 4), (4, 99), (6, 1), (3, 6)]
    return table(spark, "links", "src_id dst_id", rows)


def test_first_directory_preserves_slashes(spark):
    expected = {
        "/Blog/a/b": "/blog/",
        "/blog": "/blog",
        "/": "/",
        "//x": "//",
        "/a?x=1/2": "/a?x=1/",
        "/ÉTÉ/x": "/été/",
    }
    rows = [(1, path) for path in [*expected, "x/y", "", None]]
    labels = make_dirs_df(spark, rows).drop("line_no")
    assert_rows_equal(
        labels, [(1, label) for label in expected.values()] + [(-1, "unknown")] * 3
    )


def test_delays_truncate_toward_zero_and_never_overflow(spark, urlinfos):
    assert_rows_equal(
        page_delays(urlinfos), enumerate([500, 501, 999, 1000, -1, 10], 1)
    )
    max_delay_df = table(
        spark, "urlinfos", FETCH_COLUMNS, [(1, "200", 2**31 - 1, 2**31 - 1)]
    )
    assert_rows_equal(page_delays(max_delay_df), [(1, 2**31 - 1)])


def test_status_codes_are_grouped_as_strings(urlinfos):
    assert_rows_equal(
        reports.status_counts(urlinfos),
        [("200", 3), ("0200", 1), ("301", 1), ("404", 1)],
    )


def test_latency_buckets_classify_500_ms_as_fast_and_1000_ms_as_slow(urlinfos):
    assert_rows_equal(reports.latency_buckets(urlinfos), [(1, 1), (2, 2), (3, 3)])


def test_null_delay_raises_instead_of_counting_as_fast(spark):
    null_delay_df = table(spark, "urlinfos", FETCH_COLUMNS, [(1, "200", None, 5)])
    with pytest.raises(Exception, match="lacks a delay"):
        reports.latency_buckets(null_delay_df).collect()


def test_directory_mean_truncates_per_page_and_again_per_directory(urlinfos, dirs):
    expected = [("/shop/", 500), ("/shop", 999), ("/", 1000), ("/index.html", -1)]
    assert_rows_equal(reports.dir_latency(urlinfos, dirs), expected)


def test_page_counts_include_invalid_urls(dirs):
    expected = {
        "/shop/": 2,
        "/shop": 1,
        "/": 1,
        "/index.html": 1,
        "/empty/": 1,
        "unknown": 2,
    }
    assert_rows_equal(reports.dir_page_counts(dirs), expected.items())


def test_h1_coverage_counts_distinct_pages_and_omits_directories_without_h1(
    page_tags, dirs
):
    assert_rows_equal(get_h1_page_ids(page_tags), [(1,), (4,), (6,), (99,)])
    assert_rows_equal(
        reports.dir_h1_coverage(page_tags, dirs), [("/shop/", 0.5), ("/", 1.0)]
    )


def test_legacy_h1_sentinel_requires_invalid_url_and_non_h1_tag(page_tags, dirs):
    base_rows = [("/shop/", 0.5), ("/", 1.0)]
    h1_tags = page_tags.filter("tag_type = 2 AND url_id IS NOT NULL")
    assert_rows_equal(
        reports.dir_h1_coverage(page_tags, dirs, True), [*base_rows, ("unknown", -1.0)]
    )
    assert_rows_equal(reports.dir_h1_coverage(h1_tags, dirs, True), base_rows)
    assert_rows_equal(
        reports.dir_h1_coverage(page_tags, dirs.filter("url_id > 0"), True), base_rows
    )


@pytest.mark.parametrize("legacy, outside", [(False, "external"), (True, "unknown")])
def test_outbound_links_label_unmatched_endpoints(links, dirs, legacy, outside):
    expected = [
        ("/shop/", "/shop/", 2),
        ("/shop/", outside, 1),
        ("/shop/", "/", 1),
        ("/", "external", 1),
        ("unknown", "/shop/", 1),
        ("/shop", "external", 1),
    ]
    assert_rows_equal(link_matrix.dir_outbound_links(links, dirs, legacy), expected)


def test_inbound_links_label_unmatched_sources_and_targets_as_external(links, dirs):
    expected = [
        ("/shop/", "/shop/", 2),
        ("external", "/shop/", 1),
        ("/", "/shop/", 1),
        ("external", "/", 1),
        ("/shop/", "external", 1),
        ("external", "/shop", 1),
    ]
    assert_rows_equal(link_matrix.dir_inbound_links(links, dirs), expected)


def test_internal_links_support_long_and_map_formats(links, dirs):
    long_df = link_matrix.dir_internal_links(links, dirs)
    assert_rows_equal(long_df, [("/shop/", "/shop/", 2), ("/shop/", "/", 1)])
    map_df = link_matrix.dir_internal_links(links, dirs, as_map=True)
    assert collect_rows(map_df) == [("/shop/", {"/shop/": 2, "/": 1})]


def test_duplicate_id_fans_out_in_joins_but_resolves_to_last_row_in_lookups(spark):
    duplicate_id_dirs = make_dirs_df(spark, [(1, "/b/"), (1, "/a/")])
    fetch = table(spark, "urlinfos", FETCH_COLUMNS, [(1, "200", 100, 100)])
    self_link = table(spark, "links", "src_id dst_id", [(1, 1)])
    dir_names = ["/a/", "/b/"]
    assert_rows_equal(
        reports.dir_latency(fetch, duplicate_id_dirs), [("/a/", 100), ("/b/", 100)]
    )
    assert_rows_equal(
        link_matrix.dir_outbound_links(self_link, duplicate_id_dirs),
        [("/a/", "/a/", 1)],
    )
    unordered_dirs = duplicate_id_dirs.drop("line_no")
    assert_rows_equal(
        link_matrix.dir_outbound_links(self_link, unordered_dirs), [("/b/", "/b/", 1)]
    )
    assert_rows_equal(
        link_matrix.dir_internal_links(self_link, duplicate_id_dirs),
        [(a, b, 1) for a in dir_names for b in dir_names],
    )
