"""The standard reports sort only narrow rows and join fetches and tags without sorting."""

import pytest

from crawlmill.operators.pages import select_pages
from crawlmill.plans import crawl_reports
from crawlmill.sources import text
from tests.support import (
    assert_rows_equal,
    executed_plans,
    collect_rows,
    settings,
    write_lines,
)


def test_all_reports_avoid_sort_merge_join(spark, tmp_path):
    crawl_files = {
        "urlids.txt": ["1\thttp\texample.org\t/a/", "2\thttp\texample.org\t/a/b"],
        "urlinfos.txt": ["1\t0\t0\t200\t9\t2\t4\t0"],
        "content.txt": ["2\t2\t0\tHeading"],
        "links.txt": ["a\t1\t1\t2\t"],
    }
    for name, lines in crawl_files.items():
        write_lines(tmp_path / "in" / name, lines)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with executed_plans(spark) as plans:
            result = crawl_reports.run_all_reports(
                spark, tmp_path / "in", tmp_path / "out"
            )
    assert_rows_equal(
        result,
        [
            ("http_code", "200", "", 1, None),
            ("response_time", "3", "", 1, None),
            ("fd_time", "/a/", "", 3, None),
            ("fd_h1", "/a/", "", None, 0.5),
            ("fd_outbound", "/a/", "/a/", 1, None),
        ],
    )
    assert plans and not any("SortMergeJoin" in plan for plan in plans)


def test_line_position_is_independent_of_file_path_length(spark, tmp_path):
    def write_and_read_lines(dir_name):
        path = write_lines(tmp_path / dir_name / "urlids.txt", ["first", "second"])
        return collect_rows(text.read_lines(spark, path, ordered=True))

    assert write_and_read_lines("a" * 200) == write_and_read_lines("a")


@pytest.mark.parametrize("pattern", ["", "part-*"])
def test_deduplication_keeps_last_line_with_special_character_paths_and_empty_files(
    spark, tmp_path, pattern
):
    input_dir = tmp_path / "crawl 100% é+#1"
    part_files = {
        "part-9 a": ["1\t\t\t/old/", "2\t\t\t/only/"],
        "part-10": [],
        "part-11": ["1\t\t\t/new/"],
    }
    for name, lines in part_files.items():
        write_lines(input_dir / name, lines)
    urlids = text.read_urlids(spark, input_dir / pattern)
    assert_rows_equal(select_pages(urlids, "path"), [(1, "/new/"), (2, "/only/")])
    assert urlids.filter("line_no.file IS NULL").isEmpty()
