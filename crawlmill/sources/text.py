"""Read and write tab-separated text. A path may be a file or a directory of part files."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlmill.functions.fields import (
    SEPARATOR,
    join_fields,
    split_fields,
    parse_strict_integer,
)
from crawlmill.sources.files import publish
from crawlmill.sources.layouts import (
    INCIDENCE,
    LINKS,
    PAGE_TAGS,
    URLIDS,
    URLINFOS,
    FileLayout,
)
from crawlmill.workspace import materialize


def read_lines(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Read a text input into a ``line`` column.

    ``ordered`` adds ``line_no``, a struct sort key that preserves line order. Unlike
    `read_numbered_lines`, this needs no extra pass over the data.
    """
    lines = spark.read.text(str(path))
    if not ordered:
        return lines.select(F.col("value").alias("line"))
    with_position = lines.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    ).join(F.broadcast(_file_numbers(spark, path)), "file_path", "left")
    return with_position.select(
        F.struct("file", "split", "row").alias("line_no"), "line"
    )


def _file_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_path, file)``, numbering the input files in order without reading them.

    Using the full path in each line's sort key would dominate the row size in every sort. Paths
    also compress so well that Spark would not account for that size when planning tasks.
    """
    listing = spark.read.format("binaryFile").load(str(path))
    paths = listing.select("_metadata.file_path", _sortable_path().alias("sortable"))
    return paths.select(
        "file_path", F.row_number().over(Window.orderBy("sortable")).alias("file")
    )


def _sortable_path() -> Column:
    """Prefix the path's part number with its length, so that part 100000 sorts after 99999."""
    n_digits = F.length(F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1))
    name = F.col("_metadata.file_name")
    sortable = F.when(
        n_digits > 0, F.concat(F.lit("part-"), F.char(ord("0") + n_digits), name)
    )
    return F.replace("_metadata.file_path", name, sortable.otherwise(name))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, line)`` rows with consecutive, 1-based line numbers.

    Lines are numbered within each file split, so computing the split offsets requires a global
    sort of only one row per split.
    """
    lines = materialize(
        read_lines(spark, path, ordered=True).select("line_no.*", "line")
    )
    splits = lines.groupBy("file", "split").agg(
        F.count("*").alias("n_lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("n_lines").over(Window.orderBy("file", "split"))
    offsets = splits.select(
        "file", "split", (last_line_no - F.col("last_row")).alias("shift")
    )
    return lines.join(offsets, ["file", "split"]).select(
        (F.col("row") + F.col("shift")).alias("line_no"), "line"
    )


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Add ``n_fields`` and the layout's typed fields. Missing or malformed fields are null."""
    fields = F.col("fields")
    typed_columns = {name: typed_field(fields, layout, name) for name in layout.fields}
    return (
        lines.withColumn("fields", split_fields("line"))
        .withColumns({"n_fields": F.size(fields), **typed_columns})
        .drop("fields")
    )


def typed_field(fields: Column, layout: FileLayout, name: str) -> Column:
    """Extract the named field from a split line and parse it as its declared type."""
    text = F.get(fields, layout.position(name))
    sql_type = layout.fields[name]
    return text if sql_type == "string" else parse_strict_integer(text, sql_type)


def parse_error_reason(layout: FileLayout, needed: Sequence[str]) -> Column:
    """Return the parse error for the ``needed`` fields of a `parse_lines` row, or null if valid."""
    return _first_parse_error(
        layout, F.col("n_fields"), {name: F.col(name) for name in needed}
    )


def required_field_error(fields: Column, layout: FileLayout) -> Column:
    """Return the parse error for the required fields of a split line, or null if valid."""
    values = {name: typed_field(fields, layout, name) for name in layout.essential}
    return _first_parse_error(layout, F.size(fields), values)


def _first_parse_error(
    layout: FileLayout, n_fields: Column, values: dict[str, Column]
) -> Column:
    return (
        F.when(n_fields == 0, "blank")
        .when(n_fields <= max(map(layout.position, values)), "short")
        .when(reduce(or_, [value.isNull() for value in values.values()]), "bad_integer")
    )


def select_valid_rows(
    parsed: DataFrame,
    layout: FileLayout,
    needed: Sequence[str],
    columns: Sequence[str],
    strict: bool,
) -> DataFrame:
    """Select ``columns`` from the parsed lines whose ``needed`` fields are valid.

    Invalid lines fail the job if ``strict`` and are dropped otherwise. Validation uses a generator
    rather than a filter, so Spark parses each line once and validates it even if a later join
    would have discarded it.
    """
    reason = parse_error_reason(layout, needed)
    row = F.when(reason.isNull(), F.array(F.struct(*columns)))
    if strict:
        message = F.format_string(
            f"unreadable line in {layout.file_name} (%s): %s", reason, "line"
        )
        row = row.otherwise(F.raise_error(message))
    return parsed.select(F.inline(row))


def read_file(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    needed: Sequence[str] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Read a text input as typed rows.

    Unless the layout is tolerant, a missing or malformed ``needed`` field fails the job.
    ``needed`` defaults to ``layout.essential``.
    """
    parsed = parse_lines(read_lines(spark, path, ordered), layout)
    columns = ["line_no", *layout.fields] if ordered else list(layout.fields)
    if layout.tolerant:
        return parsed.select(*columns)
    return select_valid_rows(
        parsed, layout, needed or layout.essential, columns, strict=True
    )


def read_urlinfos(
    spark: SparkSession, path: str, needed: Sequence[str] | None = None
) -> DataFrame:
    """Read fetch records with their line order. A malformed ``needed`` field fails the job."""
    return read_file(spark, path, URLINFOS, needed, ordered=True)


def read_urlids(spark: SparkSession, path: str) -> DataFrame:
    """Read the URL dictionary with its line order. Malformed fields are null."""
    return read_file(spark, path, URLIDS, ordered=True)


def read_content(spark: SparkSession, path: str) -> DataFrame:
    """Read page tags. Malformed fields are null."""
    return read_file(spark, path, PAGE_TAGS)


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read link occurrences. A malformed id fails the job."""
    return read_file(spark, path, LINKS)


def read_incidence(
    spark: SparkSession, path: str, item_as_text: bool = False
) -> DataFrame:
    """Read key/item rows, ignoring extra fields.

    A missing item fails the job, as does a non-integer item unless ``item_as_text`` is set.
    """
    text_layout = replace(INCIDENCE, fields={**INCIDENCE.fields, "item": "string"})
    return read_file(spark, path, text_layout if item_as_text else INCIDENCE)


def write_tsv(rows: DataFrame, path: str) -> None:
    """Write headerless, unquoted TSV to a new directory, preserving column order."""
    publish(rows.select(join_fields(*rows.columns)), path, "text")


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `write_tsv` output. Empty fields become empty strings, or null in numeric columns."""
    fields = F.split("line", SEPARATOR)
    return read_lines(spark, path).select(
        *[
            F.get(fields, position).try_cast(field.dataType).alias(field.name)
            for position, field in enumerate(StructType.fromDDL(schema))
        ]
    )
