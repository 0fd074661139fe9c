"""Column expressions for the latency, HTTP status and timestamp of a fetch record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlmill.functions.numbers import round_down, truncated_ratio

# Latency buckets and their inclusive thresholds: 1000 ms is slow and 500 ms is fast.
SLOW, MEDIUM, FAST = 1, 2, 3
SLOW_MIN_MS = 1000
FAST_MAX_MS = 500

OK_STATUS = "200"

# A crawl mark is the number of minutes since midnight UTC on this date.
MARK_EPOCH = "2000-01-01"
MINUTES_PER_DAY = 24 * 60


def delay_ms() -> Column:
    """Average a fetch's two delays, truncating toward zero. A null delay fails the job."""
    mean = F.expr("(bigint(delay_a) + delay_b) div 2")
    return F.coalesce(mean, F.raise_error("a fetch record lacks a delay"))


def latency_bucket(delay: Column) -> Column:
    """Classify a delay in milliseconds as `SLOW`, `MEDIUM` or `FAST`."""
    return (
        F.when(delay >= SLOW_MIN_MS, SLOW)
        .when(delay > FAST_MAX_MS, MEDIUM)
        .otherwise(FAST)
    )


def is_failed() -> Column:
    """Check whether ``http_code`` is exactly three digits from 400 to 599."""
    return F.col("http_code").rlike(r"\A[45][0-9]{2}\z")


def is_server_error() -> Column:
    """Check whether ``http_code`` is exactly three digits from 500 to 599."""
    return F.col("http_code").rlike(r"\A5[0-9]{2}\z")


def status_class() -> Column:
    """Return ``1xx`` to ``5xx`` for a well-formed ``http_code``, otherwise ``other``."""
    code = F.col("http_code")
    label = F.concat(code.substr(1, 1), F.lit("xx"))
    return F.when(code.rlike(r"\A[1-5][0-9]{2}\z"), label).otherwise("other")


def mark_to_timestamp(mark: Column) -> Column:
    """Convert a crawl mark to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return F.lit(MARK_EPOCH).cast("timestamp_ntz") + mark * F.expr("INTERVAL 1 MINUTE")


def mark_to_date(mark: Column) -> Column:
    """Convert a crawl mark to a UTC date."""
    days = truncated_ratio(round_down(mark, MINUTES_PER_DAY), F.lit(MINUTES_PER_DAY))
    return F.date_add(F.lit(MARK_EPOCH).cast("date"), days.cast("int"))
