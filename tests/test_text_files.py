"""Tests for reading, writing and ingesting TSV files. All malformed lines are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlmill.functions.fields import split_fields, parse_strict_integer
from crawlmill.operators.pages import select_pages
from crawlmill.operators.projection_sizing import key_profile
from crawlmill.plans import ingest
from crawlmill.sources import text
from crawlmill.sources.layouts import LINKS
from crawlmill.sources.tables import quarantine_path, read_table, table_path
from tests.support import (
    assert_rows_equal,
    make_df,
    read_sorted_lines,
    collect_rows,
    settings,
    write_lines,
)

TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
}


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text('\t\t019+- ."\u0665\u2028', max_size=12), min_size=100))
def test_field_splitting_and_integer_parsing_match_python_reference(spark, lines):
    def reference_split(line):
        return line.rstrip("\t").split("\t") if line.strip("\t") else []

    def reference_parse_int(line):
        is_int32 = re.fullmatch("[+-]?[0-9]+", line) and -(2**31) <= int(line) < 2**31
        return int(line) if is_int32 else None

    parsed_df = make_df(spark, "line string", zip(lines)).select(
        split_fields("line"), parse_strict_integer(F.col("line"), "int")
    )
    assert collect_rows(parsed_df) == [
        (reference_split(line), reference_parse_int(line)) for line in lines
    ]


def test_tsv_round_trip_preserves_values_without_quoting(spark, tmp_path):
    schema = "label string, amount bigint, ratio double"
    rows = [
        ("", 1, 1e-4),
        (' "a" \\ ', None, 1 / 3),
        ("é,#", -(2**63), None),
        ("", None, None),
    ]
    text.write_tsv(make_df(spark, schema, rows), tmp_path / "out")
    assert ' "a" \\ \t\t0.3333333333333333' in read_sorted_lines(tmp_path / "out")
    assert_rows_equal(text.read_tsv(spark, tmp_path / "out", schema), rows)


def test_write_tsv_does_not_overwrite_existing_directory(spark, tmp_path):
    existing_path = write_lines(tmp_path / "out" / "part-0", ["precious"])
    with pytest.raises(FileExistsError):
        text.write_tsv(spark.range(1), tmp_path / "out")
    assert_rows_equal(text.read_lines(spark, existing_path), [("precious",)])


def test_line_order_is_preserved_across_splits_and_part_files(spark, tmp_path):
    lines = [f"{n % 3}\thttp\th\t/{n}/" for n in range(1, 121)]
    for part, (start, end) in enumerate([(0, 5), (5, 90), (90, 120)]):
        write_lines(tmp_path / f"part-{part}", lines[start:end])
    with settings(spark, TINY_SPLIT_SETTINGS):
        assert_rows_equal(
            text.read_numbered_lines(spark, tmp_path), enumerate(lines, 1)
        )
        latest_pages_df = select_pages(text.read_urlids(spark, tmp_path), "path")
        assert_rows_equal(latest_pages_df, [(1, "/118/"), (2, "/119/"), (0, "/120/")])


def test_permissive_readers_return_nulls_for_malformed_fields(spark, tmp_path):
    path = write_lines(tmp_path / "lines", ["", ' 5\t\t2\t"x\textra', "+07\t2\t\t"])
    assert_rows_equal(
        text.read_urlids(spark, path).drop("line_no"),
        [(None, None, None, None), (None, "", "2", '"x'), (7, "2", None, None)],
    )
    assert_rows_equal(
        text.read_content(spark, path),
        [(None, None, None, None), (None, None, 2, '"x'), (7, 2, None, None)],
    )


@pytest.mark.parametrize(
    "read, line, reason",
    [
        (text.read_urlinfos, "1\t0\t0\t200\t9\t5\t2147483648\t0", "bad_integer"),
        (text.read_links, "a\t1\t2\t\t", "short"),
        (text.read_incidence, "key\t5.0", "bad_integer"),
        (text.read_incidence, "\t", "blank"),
    ],
)
def test_strict_readers_fail_even_if_only_rows_are_counted(
    spark, tmp_path, read, line, reason
):
    with pytest.raises(Exception, match=f"unreadable line .*{reason}"):
        read(spark, write_lines(tmp_path / "lines", [line])).count()


def test_key_profile_accepts_text_values_but_rejects_missing_values(spark, tmp_path):
    path = write_lines(tmp_path / "good", ["a\tx", "a\ty\tz", "\t1.5"])
    assert_rows_equal(
        key_profile(text.read_incidence(spark, path, item_as_text=True)), [(3, 2)]
    )
    missing_value_df = text.read_incidence(
        spark, write_lines(tmp_path / "bad", ["a\t"]), True
    )
    with pytest.raises(Exception, match="unreadable line"):
        key_profile(missing_value_df).collect()


def test_load_file_writes_valid_rows_and_quarantines_malformed_lines(spark, tmp_path):
    path = write_lines(
        tmp_path / "links.txt", ["a\tx\t1\t2\t", "", "a\t1\t 1\t2", "a\t1\t1"]
    )
    loaded_df = ingest.load_file(spark, path, LINKS, tmp_path / "tables")
    assert_rows_equal(loaded_df, [(1, "a", None, 1, 2, None)])
    assert_rows_equal(
        read_table(spark, tmp_path / "tables", "links"), [("a", None, 1, 2, None)]
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path(tmp_path / "tables", "links")),
        [(2, "blank", ""), (3, "bad_integer", "a\t1\t 1\t2"), (4, "short", "a\t1\t1")],
    )
    with pytest.raises(Exception, match="unreadable line"):
        ingest.load_file(spark, path, LINKS, tmp_path / "strict", strict=True)
    assert not (tmp_path / "strict" / "links.parquet").exists()


def test_validation_stores_all_malformed_lines(spark, tmp_path):
    write_lines(tmp_path / "in" / "urlids.txt", ["1\thttp\th\t/", "2\thttp\th\tx"])
    write_lines(tmp_path / "in" / "incidence.txt", ["k"])
    counts_df = ingest.validate_lines(
        ingest.read_delivery(spark, tmp_path / "in"), tmp_path / "out"
    )
    assert sum(row.n_lines for row in counts_df.collect()) == 3
    assert_rows_equal(
        spark.read.parquet(table_path(tmp_path / "out", "damaged_lines")),
        [
            ("urlids.txt", 2, "2\thttp\th\tx", "bad_path"),
            ("incidence.txt", 1, "k", "short"),
        ],
    )
