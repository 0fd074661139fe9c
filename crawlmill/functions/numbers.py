"""Exact integer arithmetic that avoids the conversion to double in ``avg`` and ``floor``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# For intermediate products of two counts, which can overflow 64 bits on a hot key.
WIDE_INTEGER = "decimal(38,0)"


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, truncating toward zero. Return null if the denominator is zero."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def truncated_mean(value: Column | str) -> Column:
    """Aggregate the non-null values to their mean, truncated toward zero."""
    return truncated_ratio(F.sum(value), F.count(value))


def round_down(value: Column, step: int) -> Column:
    """Return the largest multiple of ``step`` less than or equal to ``value``."""
    return value - F.pmod(value, F.lit(step))


def hash_bucket(value: Column | str, n_buckets: Column | int) -> Column:
    """Hash ``value`` to a zero-based bucket that is deterministic across task retries."""
    return F.pmod(F.xxhash64(value), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Generate one row for each bucket that `hash_bucket` can return."""
    return F.explode(F.sequence(F.lit(0), (F.lit(n_buckets) - 1).cast("int")))
