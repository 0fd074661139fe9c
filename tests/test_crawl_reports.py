"""End-to-end tests of the report jobs. The crawl data and malformed lines are synthetic."""

import pytest

from crawlmill.plans.crawl_reports import run_operation, run_reports_with_quarantine
from crawlmill.sources.tables import quarantine_path
from tests.support import (
    assert_rows_equal,
    read_sorted_lines,
    collect_rows,
    write_lines,
)

CRAWL = {
    "urlids.txt": [
        "1\thttp\ta.test\t/News/",
        "2\thttp\ta.test\t/old/x",
        "2\thttp\ta.test\t/shop/1.html",
        "3\thttp\tb.test\t/news/2",
        "not a url",
    ],
    "urlinfos.txt": [
        "1\t0\t7\t200\t10\t2000\t2001\t0",
        "2\t1\t7\t\t10\t200\t200\t0",
        "3\t1\t7\t200\t10\t601\t601\t0",
    ],
    "content.txt": ["1\t2\t5\tA", "1\t2\t6\tB", "3\t1\t7\tC", ""],
    "links.txt": [
        "a\t1\t1\t-1\thttp://c.test/",
        "a\t1\t1\t2\t",
        "a\t1\t3\t2\t",
        "a\t1\t9\t1\t",
    ],
}

EXPECTED = {
    "http_code": ["\t1", "200\t2"],
    "response_time": ["1\t1", "2\t1", "3\t1"],
    "fd_time": ["/news/\t1300", "/old/\t200", "/shop/\t200"],
    "fd_h1": ["/news/\t0.5"],
    "fd_outbound": ["/news/\t/shop/\t2", "/news/\texternal\t1", "unknown\t/news/\t1"],
}


def deliver(in_dir, file_names=CRAWL, extra=None):
    for name in file_names:
        write_lines(in_dir / name, CRAWL[name] + (extra or {}).get(name, []))
    return str(in_dir)


def get_finished_reports(out_dir):
    return {marker.parent.name for marker in out_dir.glob("*/_SUCCESS")}


def test_operation_zero_writes_all_five_reports(spark, tmp_path):
    result = collect_rows(
        run_operation(spark, deliver(tmp_path / "in"), f"{tmp_path}/out/", 0)
    )
    assert {
        name: read_sorted_lines(tmp_path / "out" / name) for name in EXPECTED
    } == EXPECTED
    assert len(result) == 12
    assert {
        ("http_code", "", "", 1, None),
        ("fd_h1", "/news/", "", None, 0.5),
        ("fd_outbound", "/news/", "/shop/", 2, None),
    } <= set(result)


@pytest.mark.parametrize(
    "operation, report, folder, needed",
    [
        (1, "http_code", "res_httpcode", ["urlinfos.txt"]),
        (2, "response_time", "res_responsetime", ["urlinfos.txt"]),
        (3, "fd_time", "res_averagetime", ["urlinfos.txt", "urlids.txt"]),
        (4, "fd_h1", "res_filledh1", ["content.txt", "urlids.txt"]),
        (5, "fd_h1", "res_filledh1", ["content.txt", "urlids.txt"]),
        (6, "fd_outbound", "res_outbound", ["links.txt", "urlids.txt"]),
        (7, "fd_outbound", "res_outbound", ["links.txt", "urlids.txt"]),
        ("http_code", "http_code", "res_httpcode", ["urlinfos.txt"]),
    ],
)
def test_single_report_requires_only_its_input_files(
    spark, tmp_path, operation, report, folder, needed
):
    run_operation(spark, deliver(tmp_path / "in", needed), tmp_path / "out", operation)
    assert [path.name for path in (tmp_path / "out").iterdir()] == [folder]
    assert read_sorted_lines(tmp_path / "out" / folder) == EXPECTED[report]


def test_rejects_unknown_operation(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown operation"):
        run_operation(spark, tmp_path, tmp_path, 8)


@pytest.mark.parametrize(
    "file_name, line, failing",
    [
        ("urlinfos.txt", "x\t0\t7\t200\t10\t5\t5\t0", {"fd_time"}),
        ("urlinfos.txt", "99\t0\t7\t200\t10\tslow\t5\t0", {"response_time", "fd_time"}),
        ("urlinfos.txt", "1\t0\t7\t", {"http_code", "response_time", "fd_time"}),
        ("links.txt", "a\t1\t1\tx", {"fd_outbound"}),
    ],
)
def test_malformed_line_fails_only_affected_reports(
    spark, tmp_path, file_name, line, failing
):
    in_dir = deliver(tmp_path / "in", extra={file_name: [line]})
    with pytest.raises(Exception, match=f"unreadable line in {file_name}"):
        run_operation(spark, in_dir, tmp_path / "out", 0)
    assert get_finished_reports(tmp_path / "out") == EXPECTED.keys() - failing
    assert not any((tmp_path / "out" / name).exists() for name in failing)


def test_quarantines_malformed_lines_only_for_affected_reports(spark, tmp_path):
    bad_id_line = "x\t0\t7\t404\t10\t5\t5\t0"
    short_link_line = "a\t1\t1"
    in_dir = deliver(
        tmp_path / "in",
        extra={"urlinfos.txt": [bad_id_line], "links.txt": [short_link_line]},
    )
    run_reports_with_quarantine(spark, in_dir, tmp_path / "out")
    assert {name: read_sorted_lines(tmp_path / "out" / name) for name in EXPECTED} == {
        **EXPECTED,
        "http_code": ["\t1", "200\t2", "404\t1"],
        "response_time": ["1\t1", "2\t1", "3\t2"],
    }
    assert_rows_equal(
        spark.read.parquet(
            *[
                quarantine_path(tmp_path / "out", table)
                for table in ("urlinfos", "links")
            ]
        ),
        [
            ("urlinfos.txt", "fd_time", "bad_integer", bad_id_line),
            ("links.txt", "fd_outbound", "short", short_link_line),
        ],
    )


def test_rerun_with_quarantine_writes_only_missing_or_partial_reports(spark, tmp_path):
    out_dir = tmp_path / "out"
    with pytest.raises(Exception, match="links.txt"):
        run_reports_with_quarantine(
            spark, deliver(tmp_path / "in", CRAWL.keys() - {"links.txt"}), out_dir
        )
    assert get_finished_reports(out_dir) == EXPECTED.keys() - {"fd_outbound"}
    original_mtimes = {
        part: part.stat().st_mtime_ns for part in out_dir.glob("*/part-*")
    }
    write_lines(out_dir / "fd_outbound" / "part-00000", ["half\twritten\t1"])

    run_reports_with_quarantine(spark, deliver(tmp_path / "in"), out_dir)
    assert {name: read_sorted_lines(out_dir / name) for name in EXPECTED} == EXPECTED
    assert {
        part: part.stat().st_mtime_ns for part in original_mtimes
    } == original_mtimes
