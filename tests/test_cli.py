"""End-to-end tests of the CLI commands in typical user workflows."""

import pytest

from crawlmill.cli import main
from crawlmill.plans.history import STATUS_HISTORY_SQL
from crawlmill.plans.pages import PAGE_FACTS_SQL
from crawlmill.plans.pair_table import stored_pairs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_sorted_lines,
    write_lines,
)
from tests.test_crawl_reports import EXPECTED, deliver

pytestmark = pytest.mark.usefixtures("spark")

INCIDENCE_LINES = ["a\t1\tmore", "a\t+2", "\t1", "\t02", "\t3"]
STORED_SQL = {"page_facts": PAGE_FACTS_SQL, "status_history": STATUS_HISTORY_SQL}


def run(*args):
    main([str(arg) for arg in args])


def test_reports_and_salvage_commands_write_expected_output(tmp_path):
    in_dir = deliver(tmp_path / "in")
    run("reports", in_dir, tmp_path / "one", 3)
    run("salvage", in_dir, tmp_path / "all")
    assert (
        read_sorted_lines(tmp_path / "one" / "res_averagetime") == EXPECTED["fd_time"]
    )
    assert read_sorted_lines(tmp_path / "all" / "fd_time") == EXPECTED["fd_time"]


def test_unknown_operation_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("reports", "in", "out", 8)
    assert "unknown operation: 8" in capsys.readouterr().err


def test_export_fails_when_store_does_not_exist(tmp_path):
    with pytest.raises(SystemExit, match="nowhere does not exist"):
        run("export", "item_pairs", tmp_path / "nowhere", tmp_path / "out")


def test_command_exits_and_reports_malformed_line(tmp_path):
    with pytest.raises(
        SystemExit, match=r"unreadable line in incidence.txt \(short\): lonely"
    ):
        run("pairs", write_lines(tmp_path / "log", ["lonely"]))


def test_pairs_prints_count_and_optionally_writes_output(tmp_path, capsys):
    path = write_lines(tmp_path / "log", INCIDENCE_LINES)
    run("pairs", path, "--support", 1)
    run("pairs", path, tmp_path / "out")
    assert capsys.readouterr().out == "3\n1\n"
    assert read_sorted_lines(tmp_path / "out") == ["1\t2\t2"]


def test_profile_prints_line_and_key_counts(tmp_path, capsys):
    run("profile", write_lines(tmp_path / "log", INCIDENCE_LINES))
    assert capsys.readouterr().out == "5\n2\n"


@pytest.mark.parametrize("name", STORED_SQL)
def test_export_has_no_duplicates_after_rerunning_analyze(spark, odd, tmp_path, name):
    for _ in range(2):
        run("analyze", name, odd, tmp_path / "store")
    run("export", name, tmp_path / "store", tmp_path / "plain")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "plain")), odd, STORED_SQL[name]
    )


def test_pipeline_from_raw_file_through_analyze_merge_and_stream(
    spark, tmp_path, capsys
):
    # The last line is intentionally malformed.
    path = write_lines(tmp_path / "incidence.txt", [*INCIDENCE_LINES, "a\tx"])
    tables_dir = tmp_path / "tables"
    run("validate", tmp_path, tmp_path / "checked")
    assert "bad_integer" in capsys.readouterr().out

    run("load", "incidence", path, tables_dir)
    run("analyze", "key_profile", tables_dir, tmp_path / "profile", "--tsv")
    assert read_sorted_lines(tmp_path / "profile") == ["5\t2"]

    for _ in range(2):
        run("merge", "incidence", tables_dir / "incidence.parquet", tmp_path / "merged")
    assert "already merged" in capsys.readouterr().out
    assert_rows_equal(
        stored_pairs(spark, tmp_path / "merged"), [(1, 2, 2), (1, 3, 1), (2, 3, 1)]
    )

    run("stream", "item_pairs", tables_dir, tmp_path / "streamed")
    run("export", "item_pairs", tmp_path / "streamed", tmp_path / "pairs")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "pairs")), [(1, 2, 2)])
