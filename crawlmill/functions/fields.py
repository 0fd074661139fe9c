"""Splitting, parsing and joining the fields of tab-separated lines.

Spark's CSV reader and writer do not suit this format: they skip blank lines, conflate empty strings
with nulls, and treat quotes as special characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\t"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_fields(column: str) -> Column:
    """Split a line into fields, dropping trailing empty ones. Blank lines yield an empty array."""
    line = F.col(column)
    trimmed = F.expr(f"trim(TRAILING '{SEPARATOR}' FROM {column})")
    # Checking the prefix first avoids a second trim on almost every line.
    is_blank = (line == "") | (line.startswith(SEPARATOR) & (trimmed == ""))
    return F.when(is_blank, F.array()).otherwise(F.split(trimmed, SEPARATOR))


def parse_strict_integer(text: Column, sql_type: str) -> Column:
    """Parse optionally signed digits as ``sql_type``; return null if malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def join_fields(*columns: str) -> Column:
    """Concatenate ``columns`` into an unquoted TSV line, writing nulls as empty fields."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.concat_ws(SEPARATOR, *fields)
