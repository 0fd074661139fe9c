"""Tag type codes, and normalization and tokenization of tag text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlmill.functions.urls import lower_case

# Tag type codes emitted by the crawler.
TITLE, H1, H2, DESCRIPTION = 1, 2, 3, 4


def normalize_text(text: Column | str = "text") -> Column:
    """Lowercase and trim text, and collapse repeated spaces. Only U+0020 counts as a space."""
    return F.trim(F.regexp_replace(lower_case(text), " {2,}", " "))


def words(text: Column | str = "text") -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits."""
    return F.regexp_extract_all(lower_case(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
