"""Validate the raw files in a delivery and load them into typed tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmill.operators.integrity import OK, line_verdicts, verdict_counts
from crawlmill.sources import files
from crawlmill.sources.files import join_path
from crawlmill.sources.layouts import (
    INCIDENCE,
    LAYOUTS,
    LINKS,
    PAGE_TAGS,
    URLIDS,
    URLINFOS,
    FileLayout,
)
from crawlmill.sources.tables import quarantine_path, read_table, table_path
from crawlmill.sources.text import (
    parse_error_reason,
    parse_lines,
    read_numbered_lines,
    select_valid_rows,
)
from crawlmill.workspace import checkpoint, new_folder, run_concurrently


def load_lines(
    lines_df: DataFrame, layout: FileLayout, out_dir: str, strict: bool = False
) -> DataFrame:
    """Load one file's ``(line_no, line)`` rows into a typed table in ``out_dir`` and return it.

    A tolerant layout keeps every line as a row. Otherwise, malformed lines are written unchanged,
    with a rejection reason, to a table of the same name under ``quarantine``. If ``strict`` is
    set, they fail the job instead.
    """
    spark = lines_df.sparkSession
    parsed_df = parse_lines(lines_df, layout)
    columns = ["line_no", *layout.fields]
    path = table_path(out_dir, layout.table)
    if layout.tolerant:
        outputs = {path: parsed_df.select(*columns)}
    else:
        outputs = {
            path: select_valid_rows(
                parsed_df, layout, layout.essential, columns, strict
            )
        }
    if not (layout.tolerant or strict):
        reason = parse_error_reason(layout, layout.essential)
        rejected = F.when(
            reason.isNotNull(),
            F.array(F.struct("line_no", reason.alias("reason"), "line")),
        )
        outputs[quarantine_path(out_dir, layout.table)] = parsed_df.select(
            F.inline(rejected)
        )
    run_concurrently(
        spark,
        *[partial(files.publish, df, out_path) for out_path, df in outputs.items()],
    )
    return spark.read.schema(f"line_no bigint, {layout.schema}").parquet(path)


def load_file(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    out_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load a text file into a typed table using `load_lines`."""
    return load_lines(read_numbered_lines(spark, path), layout, out_dir, strict)


def read_delivery(spark: SparkSession, in_dir: str) -> DataFrame:
    """Read the known files in ``in_dir`` into one ``(line_no, file_name, line)`` DataFrame."""
    paths = {
        layout.file_name: join_path(in_dir, layout.file_name) for layout in LAYOUTS
    }
    file_dfs = [
        read_numbered_lines(spark, path).select(
            "line_no", F.lit(name).alias("file_name"), "line"
        )
        for name, path in paths.items()
        if files.exists(spark, path)
    ]
    if not file_dfs:
        raise FileNotFoundError(f"{in_dir} holds none of {', '.join(paths)}")
    return reduce(DataFrame.union, file_dfs)


def validate_lines(raw_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write invalid lines to ``damaged_lines`` and return line counts by validation result."""
    validated_df = checkpoint(line_verdicts(raw_lines))
    invalid_df = validated_df.filter(F.col("verdict") != OK)
    path = table_path(out_dir, "damaged_lines")
    files.publish(invalid_df.select("file_name", "line_no", "line", "verdict"), path)
    return verdict_counts(validated_df)


def _fields_sql(file_name: str) -> str:
    return f"""(
    SELECT line_no, CASE WHEN rtrim(line, chr(9)) = '' THEN []
                         ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f, file_name
    FROM raw_lines WHERE file_name LIKE '{file_name}')"""


def _integer_sql(position: int, sql_type: str) -> str:
    field = f"f[{position + 1}]"
    is_integer = f"regexp_full_match({field}, '[+-]?[0-9]+')"
    return f"(CASE WHEN {is_integer} THEN try_cast({field} AS {sql_type}) END)"


def crawl_file_validation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each raw file's lines by validation result and write out the invalid ones."""
    raw_lines = read_table(spark, tables_dir, "raw_lines")
    return validate_lines(raw_lines, out_dir or new_folder(spark, "validation"))


CRAWL_FILE_VALIDATION_SQL = f"""
WITH lines AS {_fields_sql("%")},
needs AS (
    SELECT *,
           CASE file_name WHEN 'urlinfos.txt' THEN 7 WHEN 'urlids.txt' THEN 4
                WHEN 'content.txt' THEN 2 WHEN 'links.txt' THEN 4 WHEN 'incidence.txt' THEN 2
           END AS n_needed,
           CASE file_name
                WHEN 'urlinfos.txt' THEN [{_integer_sql(0, "BIGINT")},
                                          {_integer_sql(5, "INT")}, {_integer_sql(6, "INT")}]
                WHEN 'urlids.txt' THEN [{_integer_sql(0, "BIGINT")}]
                WHEN 'content.txt' THEN [{_integer_sql(0, "BIGINT")}, {_integer_sql(1, "INT")}]
                WHEN 'links.txt' THEN [{_integer_sql(2, "BIGINT")}, {_integer_sql(3, "BIGINT")}]
                WHEN 'incidence.txt' THEN [{_integer_sql(1, "BIGINT")}]
           END AS integers
    FROM lines)
SELECT file_name,
       CASE WHEN n_needed IS NULL THEN 'unknown_file' WHEN len(f) = 0 THEN 'blank'
            WHEN len(f) < n_needed THEN 'short'
            WHEN list_count(integers) < len(integers) THEN 'bad_integer'
            WHEN file_name = 'urlids.txt' AND NOT starts_with(f[4], '/') THEN 'bad_path'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM needs GROUP BY 1, 2
"""


def _load_raw(
    spark: SparkSession,
    tables_dir: str,
    layout: FileLayout,
    out_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    lines_df = read_table(spark, tables_dir, "raw_lines").filter(
        F.col("file_name") == layout.file_name
    )
    return load_lines(lines_df, layout, out_dir or new_folder(spark, "loaded"), strict)


def load_urlinfos(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load raw fetch records into a typed table and set unreadable lines aside."""
    return _load_raw(spark, tables_dir, URLINFOS, out_dir, strict)


PARSED_URLINFOS_SQL = f"""
SELECT line_no, {_integer_sql(0, "BIGINT")} AS url_id, {_integer_sql(1, "INT")} AS depth,
       {_integer_sql(2, "BIGINT")} AS crawl_mark, f[4] AS http_code,
       {_integer_sql(4, "BIGINT")} AS byte_size, {_integer_sql(5, "INT")} AS delay_a,
       {_integer_sql(6, "INT")} AS delay_b, {_integer_sql(7, "INT")} AS flag
FROM {_fields_sql("urlinfos.txt")}
"""

LOAD_URLINFOS_SQL = f"""
SELECT * FROM ({PARSED_URLINFOS_SQL})
WHERE url_id IS NOT NULL AND delay_a IS NOT NULL AND delay_b IS NOT NULL
"""


def load_urlids(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw URL dictionary into a typed table, keeping malformed rows with null fields."""
    return _load_raw(spark, tables_dir, URLIDS, out_dir)


LOAD_URLIDS_SQL = f"""
SELECT line_no, {_integer_sql(0, "BIGINT")} AS url_id, f[2] AS protocol, f[3] AS host, f[4] AS path
FROM {_fields_sql("urlids.txt")}
"""


def load_page_tags(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw page tags into a typed table, keeping malformed rows with null fields."""
    return _load_raw(spark, tables_dir, PAGE_TAGS, out_dir)


LOAD_PAGE_TAGS_SQL = f"""
SELECT line_no, {_integer_sql(0, "BIGINT")} AS url_id, {_integer_sql(1, "INT")} AS tag_type,
       {_integer_sql(2, "INT")} AS text_hash, f[4] AS text
FROM {_fields_sql("content.txt")}
"""


def load_links(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load raw link lines into a typed edge table and set unreadable lines aside."""
    return _load_raw(spark, tables_dir, LINKS, out_dir, strict)


LOAD_LINKS_SQL = f"""
SELECT line_no, f[1] AS link_type, {_integer_sql(1, "INT")} AS follow,
       {_integer_sql(2, "BIGINT")} AS src_id, {_integer_sql(3, "BIGINT")} AS dst_id,
       f[5] AS external_url
FROM {_fields_sql("links.txt")} WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
"""


def load_incidence(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load raw key/item lines into a typed table and set unreadable lines aside."""
    return _load_raw(spark, tables_dir, INCIDENCE, out_dir, strict)


LOAD_INCIDENCE_SQL = f"""
SELECT line_no, f[1] AS group_key, {_integer_sql(1, "BIGINT")} AS item
FROM {_fields_sql("incidence.txt")} WHERE item IS NOT NULL
"""
