"""Generate the five standard crawl reports from raw crawl files and write them as TSV."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmill.operators import reports
from crawlmill.operators.link_matrix import dir_outbound_links
from crawlmill.operators.pages import with_first_dir
from crawlmill.sources import files
from crawlmill.sources.files import join_path
from crawlmill.sources.layouts import LINKS, PAGE_TAGS, URLIDS, URLINFOS, FileLayout
from crawlmill.sources.tables import quarantine_path
from crawlmill.sources.text import (
    parse_error_reason,
    parse_lines,
    read_lines,
    read_tsv,
    read_urlids,
    select_valid_rows,
    write_tsv,
)
from crawlmill.workspace import materialize, once, run_concurrently

ALL_REPORTS = (0, "all")


@dataclass(frozen=True)
class Report:
    """Definition of a report built from the given ``fields`` of one ``source`` file.

    If ``by_dir`` is set, ``build`` also receives the URL-to-directory mapping. Output is written
    to the ``name`` folder when all reports run, or to ``solo_folder`` when the report is run
    individually, by name or by one of its ``operations``.
    """

    name: str
    solo_folder: str
    operations: tuple[int, ...]
    source: FileLayout
    fields: tuple[str, ...]
    build: Callable[..., DataFrame]
    schema: str
    by_dir: bool = False


REPORTS = (
    Report(
        name="http_code",
        solo_folder="res_httpcode",
        operations=(1,),
        source=URLINFOS,
        fields=("http_code",),
        build=reports.status_counts,
        schema="http_code string, n_pages bigint",
    ),
    Report(
        name="response_time",
        solo_folder="res_responsetime",
        operations=(2,),
        source=URLINFOS,
        fields=("delay_a", "delay_b"),
        build=reports.latency_buckets,
        schema="bucket int, n_pages bigint",
    ),
    Report(
        name="fd_time",
        solo_folder="res_averagetime",
        operations=(3,),
        source=URLINFOS,
        fields=("url_id", "delay_a", "delay_b"),
        build=reports.dir_latency,
        schema="first_dir string, avg_delay_ms bigint",
        by_dir=True,
    ),
    Report(
        name="fd_h1",
        solo_folder="res_filledh1",
        operations=(4, 5),
        source=PAGE_TAGS,
        fields=("url_id", "tag_type"),
        build=reports.dir_h1_coverage,
        schema="first_dir string, h1_ratio double",
        by_dir=True,
    ),
    Report(
        name="fd_outbound",
        solo_folder="res_outbound",
        operations=(6, 7),
        source=LINKS,
        fields=("src_id", "dst_id"),
        build=dir_outbound_links,
        schema="src_dir string, dst_dir string, n_links bigint",
        by_dir=True,
    ),
)


def find_report(operation: int | str) -> Report:
    """Look up a report by operation number or name."""
    for report in REPORTS:
        if operation == report.name or operation in report.operations:
            return report
    raise ValueError(f"unknown operation: {operation!r}")


def run_operation(
    spark: SparkSession, in_dir: str, out_dir: str, operation: int | str
) -> DataFrame:
    """Run all reports (operation 0 or "all") or a single report, and return the output."""
    if operation in ALL_REPORTS:
        return run_all_reports(spark, in_dir, out_dir)
    return run_report(spark, operation, in_dir, out_dir)


def run_report(
    spark: SparkSession, operation: int | str, in_dir: str, out_dir: str
) -> DataFrame:
    """Run one report, reading only the files and validating only the fields it requires."""
    report = find_report(operation)
    report_path = join_path(out_dir, report.solo_folder)
    _write_reports(spark, in_dir, {report: report_path})
    return read_tsv(spark, report_path, report.schema)


def run_all_reports(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Make all reports. An unreadable line fails those that need it; the others are kept."""
    report_paths = {report: join_path(out_dir, report.name) for report in REPORTS}
    _write_reports(spark, in_dir, report_paths)
    return read_reports(spark, out_dir)


def run_reports_with_quarantine(
    spark: SparkSession, in_dir: str, out_dir: str
) -> DataFrame:
    """Run all reports, quarantining malformed lines instead of failing.

    A line is excluded only from the reports that cannot parse it, and is written unchanged to its
    source file's Parquet table under ``quarantine``. A rerun skips completed outputs.
    """
    report_paths = {report: join_path(out_dir, report.name) for report in REPORTS}
    quarantine_paths = {
        layout: quarantine_path(out_dir, layout.table) for layout in (URLINFOS, LINKS)
    }
    _write_reports(
        spark,
        in_dir,
        _prepare_pending_outputs(spark, report_paths),
        _prepare_pending_outputs(spark, quarantine_paths),
    )
    return read_reports(spark, out_dir)


def _prepare_pending_outputs(
    spark: SparkSession, output_paths: Mapping[Any, str]
) -> dict[Any, str]:
    """Return the incomplete outputs, moving partial results of earlier runs to hidden paths."""
    pending = {
        key: path
        for key, path in output_paths.items()
        if not files.is_finished(spark, path)
    }
    for path in pending.values():
        if files.exists(spark, path):
            files.move(spark, path, files.new_hidden_sibling_path(path))
    return pending


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all five reports into one ``(report, label, target, amount, ratio)`` DataFrame."""

    def read_normalized_report(report: Report) -> DataFrame:
        report_df = read_tsv(spark, join_path(out_dir, report.name), report.schema)
        label_col, *target_cols, value_col = report_df.columns
        is_ratio = F.lit(report.schema.endswith("double"))
        return report_df.select(
            F.lit(report.name).alias("report"),
            F.col(label_col).cast("string").alias("label"),
            (F.col(*target_cols) if target_cols else F.lit("")).alias("target"),
            F.when(~is_ratio, F.col(value_col)).cast("bigint").alias("amount"),
            F.when(is_ratio, F.col(value_col)).cast("double").alias("ratio"),
        )

    return reduce(DataFrame.union, map(read_normalized_report, REPORTS))


def _write_reports(
    spark: SparkSession,
    in_dir: str,
    report_paths: Mapping[Report, str],
    quarantine_paths: Mapping[FileLayout, str] | None = None,
) -> None:
    """Write the outputs independently and concurrently, parsing each input file at most once.

    If ``quarantine_paths`` is None, a report fails on any line it cannot parse, unless its source
    layout is tolerant.
    """

    @once
    def get_url_dirs() -> DataFrame:
        dirs_df = with_first_dir(
            read_urlids(spark, join_path(in_dir, URLIDS.file_name))
        )
        return (
            materialize(dirs_df)
            if sum(report.by_dir for report in report_paths) > 1
            else dirs_df
        )

    def write_report(report: Report, parsed_df: DataFrame) -> None:
        strict = quarantine_paths is None and not report.source.tolerant
        valid_df = select_valid_rows(
            parsed_df, report.source, report.fields, report.fields, strict
        )
        report_df = (
            report.build(valid_df, get_url_dirs())
            if report.by_dir
            else report.build(valid_df)
        )
        write_tsv(report_df, report_paths[report])

    def write_quarantine(layout: FileLayout, parsed_df: DataFrame) -> None:
        files.publish(_get_rejected_lines(parsed_df, layout), quarantine_paths[layout])

    def process_source(
        layout: FileLayout, writers: list[Callable[[DataFrame], None]]
    ) -> None:
        parsed_df = parse_lines(
            read_lines(spark, join_path(in_dir, layout.file_name)), layout
        )
        if len(writers) > 1:
            parsed_df = materialize(_select_report_fields(parsed_df, layout))
        run_concurrently(spark, *[partial(write, parsed_df) for write in writers])

    writers_by_layout = defaultdict(list)
    for report in report_paths:
        writers_by_layout[report.source].append(partial(write_report, report))
    for layout in quarantine_paths or {}:
        writers_by_layout[layout].append(partial(write_quarantine, layout))
    run_concurrently(
        spark, *[partial(process_source, *entry) for entry in writers_by_layout.items()]
    )


def _select_report_fields(parsed_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Select the fields used by any report, keeping the raw text only for malformed lines."""
    fields = sorted(
        {f for report in REPORTS if report.source is layout for f in report.fields}
    )
    malformed_line = F.when(
        parse_error_reason(layout, fields).isNotNull(), F.col("line")
    )
    return parsed_df.select("n_fields", *fields, malformed_line.alias("line"))


def _get_rejected_lines(parsed_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one ``(file_name, report, reason, line)`` row per line and report that rejects it."""
    parse_errors = [
        F.struct(
            F.lit(report.name).alias("report"),
            parse_error_reason(layout, report.fields).alias("reason"),
        )
        for report in REPORTS
        if report.source is layout
    ]
    return parsed_df.select(
        F.lit(layout.file_name).alias("file_name"),
        F.inline(F.array(*parse_errors)),
        "line",
    ).filter(F.col("reason").isNotNull())
