"""Joins, top-k queries and running totals that stay parallel under heavy key skew."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive execution can split a hot key of ``left`` across tasks.

    Spark splits a skewed partition only if both sides come straight from the join's own shuffles
    and nothing downstream relies on their partitioning. A side that was just aggregated on the
    join key, as most lookups are, silently disables the split. Joining on ``greatest(key, key)``
    matches the same rows under a partitioning that no aggregate shares. A side that Spark finds
    small enough is still broadcast.

    The result has the columns of ``left``, followed by the non-key columns of ``right``.
    """
    _warn_if_skew_undetectable(left.sparkSession)
    aliases = {key: f"other_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Mark a table with about one row per key as the build side of a shuffle hash join.

    The probe side is streamed unsorted, so a task's memory scales with its share of the keys, not
    with the much larger number of rows that reference them. Nothing is broadcast.
    """
    return lookup.hint("shuffle_hash")


def _warn_if_skew_undetectable(spark: SparkSession) -> None:
    has_many_partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) > 2000
    if (
        has_many_partitions
        and float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) <= 0
    ):
        warnings.warn(
            "beyond 2,000 shuffle partitions, Spark may overlook hot keys unless "
            "spark.shuffle.accurateBlockSkewedFactor is set; see crawlmill.session"
        )


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    columns: Sequence[Column | str],
) -> DataFrame:
    """Return ``key`` and ``columns`` of the latest row per key by ``order``; nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")


def top_per_group(
    df: DataFrame, group: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``rank_no``.

    Spark applies the limit within each task before the shuffle, so no task sees a whole group.
    """
    rank_no = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= limit)


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
    **sums: str,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each ``name=column``.

    Rows are ordered by the bucket expression ``band`` and then by ``order``. Each bucket is summed
    in its own window and offset by the totals of the preceding buckets, so a task holds either one
    bucket or one row per bucket, never a whole group.
    """
    bucketed = df.withColumn("band", band)
    preceding_buckets = (
        Window.partitionBy(*group)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*group, "band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = bucketed.groupBy(*group, "band").agg(
        *[F.sum(column).alias(name) for name, column in sums.items()]
    )
    offsets = F.struct(
        *[
            F.coalesce(F.sum(name).over(preceding_buckets), F.lit(0)).alias(name)
            for name in sums
        ]
    )
    return (
        bucketed.join(
            totals.select(*group, "band", offsets.alias("shift")), [*group, "band"]
        )
        .withColumns(
            {
                name: F.col("shift")[name] + F.sum(col).over(bucket_window)
                for name, col in sums.items()
            }
        )
        .drop("band", "shift")
    )


def with_group_size(df: DataFrame, group: str, output_col: str) -> DataFrame:
    """Add each group's row count, avoiding a window that would send the group to a single task."""
    return skew_aware_join(
        df, df.groupBy(group).agg(F.count("*").alias(output_col)), group
    )
