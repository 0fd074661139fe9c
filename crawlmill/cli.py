"""Command-line interface with one subcommand per job type."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from crawlmill.operators.projection_sizing import key_profile
from crawlmill.plans import (
    crawl_reports,
    history,
    ingest,
    pages,
    pair_files,
    pair_table,
    publishing,
)
from crawlmill.plans.catalog import ANALYSES, STORED_ANALYSES
from crawlmill.session import build_session
from crawlmill.sources.files import exists, publish
from crawlmill.sources.layouts import LAYOUTS
from crawlmill.sources.tables import SCHEMAS, read_tables, table_path
from crawlmill.sources.text import read_incidence, write_tsv
from crawlmill.streaming import error_bursts, fetches, item_pairs, links
from crawlmill.streaming.runner import read_feed
from crawlmill.workspace import temporary_tables

LAYOUTS_BY_TABLE = {layout.table: layout for layout in LAYOUTS}

# Streaming job name -> (start function, streaming source tables, static tables).
STREAMS = {
    "fetch_dedup": (fetches.start_fetch_dedup, ["refetches"], []),
    "hourly_fetch_counts": (fetches.start_hourly_fetch_counts, ["refetches"], []),
    "dir_latency": (fetches.start_dir_latency, ["refetches"], ["urlids"]),
    "host_error_bursts": (
        error_bursts.start_host_error_bursts,
        ["refetches"],
        ["urlids"],
    ),
    "dir_outbound_links": (links.start_dir_outbound_links, ["links"], ["urlids"]),
    "broken_links": (links.start_broken_links, ["links", "urlinfos"], []),
    "item_pairs": (item_pairs.start_item_pairs, ["incidence"], []),
}

# Result name -> reader for the store written by `analyze`, `merge` or `stream`.
RESULTS = {
    "page_facts": pages.stored_page_facts,
    "status_history": history.stored_status_history,
    "gone_page_redirects": publishing.stored_redirect_map,
    "recrawl_schedule": publishing.stored_schedule,
    "page_term_index": publishing.stored_term_index,
    "fetch_state": history.fetch_state,
    "pair_table": pair_table.stored_pairs,
    "fetch_dedup": fetches.distinct_fetches,
    "hourly_fetch_counts": fetches.hourly_fetch_counts,
    "dir_latency": fetches.dir_latency,
    "host_error_bursts": error_bursts.host_error_bursts,
    "dir_outbound_links": links.dir_outbound_links,
    "broken_links": links.broken_links,
    "item_pairs": item_pairs.item_pairs,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    try:
        with temporary_tables(spark):
            args.run(spark, args)
    except (OSError, AnalysisException, SparkRuntimeException) as error:
        raise SystemExit(f"crawlmill: {error}") from error


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """write one or all crawl reports from a directory of crawl files"""
    crawl_reports.run_operation(spark, args.in_dir, args.out_dir, args.operation)


def _run_salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """write all crawl reports, quarantining malformed lines; rerun to resume"""
    crawl_reports.run_reports_with_quarantine(spark, args.in_dir, args.out_dir)


def _run_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    """count the item pairs in a key/item file that meet a minimum support; optionally save them"""
    if args.out_dir:
        print(
            pair_files.save_item_pairs(
                spark, args.path, args.out_dir, args.support
            ).count()
        )
    else:
        pair_files.print_item_pair_count(spark, args.path, args.support)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """print the line count and distinct key count of a key/value file"""
    print(
        *key_profile(read_incidence(spark, args.path, item_as_text=True)).first(),
        sep="\n",
    )


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """count the valid and malformed lines in a directory of files, and save the malformed ones"""
    counts = ingest.validate_lines(
        ingest.read_delivery(spark, args.in_dir), args.out_dir
    )
    counts.orderBy("file_name", "verdict").show(counts.count(), truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """load a text file into a folder of tables, setting unreadable lines aside"""
    ingest.load_file(
        spark, args.path, LAYOUTS_BY_TABLE[args.table], args.tables_dir, args.strict
    )


def _run_analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """run one analysis over a directory of tables and write its result"""
    analysis = ANALYSES[args.analysis]
    if args.tsv:
        write_tsv(analysis(spark, args.tables_dir), args.out_dir)
    elif analysis in STORED_ANALYSES:
        analysis(spark, args.tables_dir, args.out_dir)
    else:
        publish(analysis(spark, args.tables_dir), args.out_dir)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge a Parquet delivery into the fetch state or the pair table"""
    df = spark.read.schema(SCHEMAS[args.table]).parquet(args.path)
    delivery_id = args.delivery or args.path.rstrip("/")
    if args.table == "incidence":
        is_new = pair_table.merge_incidence(df, args.store, delivery_id, args.fan_in)
    else:
        is_new = history.merge_fetches(
            df, args.table, args.store, delivery_id, args.fan_in
        )
    print("merged" if is_new else "already merged", delivery_id)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """incrementally update a result as files arrive in a directory of tables"""
    start_query, stream_tables, static_tables = STREAMS[args.job]
    stream_dfs = [
        read_feed(spark, name, table_path(args.tables_dir, name), args.files_per_batch)
        for name in stream_tables
    ]
    static_dfs = read_tables(spark, args.tables_dir, *static_tables)
    start_query(*stream_dfs, *static_dfs, args.store, args.every).awaitTermination()


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """export the current contents of a store as Parquet or TSV"""
    write = write_tsv if args.tsv else publish
    write(
        RESULTS[args.result](spark, _require_existing_dir(spark, args.store)),
        args.out_dir,
    )


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """search a stored term index and print the top-scoring pages"""
    top_pages = publishing.search_pages(
        spark, _require_existing_dir(spark, args.store), args.terms, args.limit
    )
    for url_id, score in top_pages.collect():
        print(f"{url_id}\t{score:.3f}")


def _require_existing_dir(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def _parse_operation(text: str) -> int | str:
    operation = int(text) if text.isdecimal() else text
    if operation not in crawl_reports.ALL_REPORTS:
        try:
            crawl_reports.find_report(operation)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from None
    return operation


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crawlmill")
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, **options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(run=handler)
        return subparser

    reports = add_command("reports", _run_reports)
    reports.add_argument("in_dir")
    reports.add_argument("out_dir")
    reports.add_argument(
        "operation", type=_parse_operation, help="0 for all, 1 to 7, or a report name"
    )

    salvage = add_command("salvage", _run_salvage)
    salvage.add_argument("in_dir")
    salvage.add_argument("out_dir")

    pairs = add_command("pairs", _run_pairs)
    pairs.add_argument("path")
    pairs.add_argument("out_dir", nargs="?")
    pairs.add_argument(
        "--support", type=int, default=2, help="lowest weight kept (default 2)"
    )

    profile = add_command("profile", _run_profile)
    profile.add_argument("path")

    validate = add_command("validate", _run_validate)
    validate.add_argument("in_dir")
    validate.add_argument("out_dir")

    load = add_command("load", _run_load)
    load.add_argument("table", choices=LAYOUTS_BY_TABLE)
    load.add_argument("path")
    load.add_argument("tables_dir")
    load.add_argument(
        "--strict", action="store_true", help="fail instead of setting lines aside"
    )

    analyze = add_command(
        "analyze",
        _run_analyze,
        epilog="\n".join(
            f"{name}: {a.__doc__.splitlines()[0]}" for name, a in ANALYSES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    analyze.add_argument(
        "analysis", choices=ANALYSES, metavar="analysis", help="listed below"
    )
    analyze.add_argument("tables_dir")
    analyze.add_argument("out_dir")
    analyze.add_argument(
        "--tsv", action="store_true", help="write text lines instead of Parquet"
    )

    merge = add_command("merge", _run_merge)
    merge.add_argument("table", choices=["urlinfos", "refetches", "incidence"])
    merge.add_argument("path")
    merge.add_argument("store")
    merge.add_argument(
        "--delivery", help="the delivery's unique name; by default its path"
    )
    merge.add_argument(
        "--fan-in",
        type=int,
        default=pair_table.FAN_IN,
        help="deliveries to fold at a time",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("tables_dir")
    stream.add_argument("store")
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)

    export = add_command("export", _run_export)
    export.add_argument("result", choices=RESULTS)
    export.add_argument("store")
    export.add_argument("out_dir")
    export.add_argument(
        "--tsv", action="store_true", help="write text lines instead of Parquet"
    )

    search = add_command("search", _run_search)
    search.add_argument("store")
    search.add_argument("terms", nargs="+")
    search.add_argument("--limit", type=int, default=10)
    return parser
