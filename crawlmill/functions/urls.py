"""URL parsing and normalization. Inputs are never whitespace-trimmed or percent-decoded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels for unresolved values in reports. Real directories start with "/" and never collide.
NO_ID = -1
UNKNOWN = "unknown"
EXTERNAL = "external"

# Link types emitted by the crawler.
ANCHOR = "a"
REDIRECT = "redirect"
CANONICAL = "canonical"

WEB_PROTOCOLS = ("http", "https")

# A leading slash, then everything up to and including the next slash.
FIRST_DIR_PATTERN = "^(/[^/]*/?)"
AUTHORITY_PATTERN = "(?i)^https?://([^/?#]*)"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules, regardless of the system locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def is_valid_url() -> Column:
    """Check whether a URL dictionary row has an id and a path that starts with a slash."""
    return (
        F.col("url_id").isNotNull()
        & F.col("path").isNotNull()
        & F.col("path").startswith("/")
    )


def first_dir(path: Column | str = "path") -> Column:
    """Extract the lowercase top-level directory with its slashes: ``/Shop/a`` gives ``/shop/``."""
    return lower_case(F.regexp_extract(path, FIRST_DIR_PATTERN, 1))


def normalize_host(host: Column | str = "host") -> Column:
    """Lowercase a host for grouping in reports, replacing null with an empty string."""
    return F.coalesce(lower_case(host), F.lit(""))


def strip_query_and_fragment(path: Column | str = "path") -> Column:
    """Remove the query string and fragment from a path."""
    return F.substring_index(F.substring_index(path, "#", 1), "?", 1)


def parent_dir(path: Column | str = "path") -> Column:
    """Extract the lowercase parent directory: ``/A/b/c?x=/`` gives ``/a/b/``."""
    return F.regexp_extract(lower_case(strip_query_and_fragment(path)), "(?s)^(.*/)", 1)


def file_extension(path: Column | str = "path") -> Column:
    """Extract the lowercase file extension, such as ``.html``, or an empty string if absent."""
    return lower_case(
        F.regexp_extract(
            strip_query_and_fragment(path), r"(\.[A-Za-z][A-Za-z0-9]{0,4})\z", 1
        )
    )


def text_after(text: Column | str, delimiter: str) -> Column:
    """Return the text after the first ``delimiter`` character, or an empty string if absent."""
    position = F.instr(text, delimiter)
    return F.when(position > 0, F.substr(text, position + 1)).otherwise("")


def query_string(path: Column | str = "path") -> Column:
    """Extract the query string from a path, ignoring question marks in the fragment."""
    return text_after(F.substring_index(path, "#", 1), "?")


def normalize_url(host: Column | str = "host", path: Column | str = "path") -> Column:
    """Build a page key: lowercase host and path without query, fragment or trailing slashes."""
    trimmed = F.regexp_extract(strip_query_and_fragment(path), "(?s)^(.*[^/])", 1)
    return lower_case(F.concat(F.coalesce(host, F.lit("")), trimmed))


def percent_encode(url: Column | str) -> Column:
    """Percent-encode characters not allowed in a URL as UTF-8, preserving existing escapes."""
    # Form encoding turns spaces into "+" and also escapes the characters below, so undo both.
    # Restore "%" last to avoid double decoding.
    encoded = F.replace(F.url_encode(url), F.lit("+"), F.lit("%20"))
    for char in "~:/?@!$&'()+,;=%":
        encoded = F.replace(encoded, F.lit(f"%{ord(char):02X}"), F.lit(char))
    return encoded


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without user info or port. Non-HTTP(S) input gives ``""``."""
    authority = F.regexp_extract(url, AUTHORITY_PATTERN, 1)
    return lower_case(F.substring_index(F.substring_index(authority, "@", -1), ":", 1))
