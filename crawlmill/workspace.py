"""Persist intermediate results so that they survive executor loss.

Everything is stored in the shared directory set by ``spark.checkpoint.dir``.
"""

import atexit
import hashlib
import math
import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crawlmill.sources.files import join_path, delete_folder

MAX_ROWS_PER_TASK = 50_000_000

# Aggregating or sorting this many narrow rows uses a few hundred megabytes of task memory.
MAX_HELD_ROWS = 1_000_000

# Write options for multi-megabyte rows; by default Parquet buffers 100 rows before checking sizes.
HUGE_ROWS = {"parquet.page.size.row.check.min": "1"}

_owned_tables: ContextVar[list[str]] = ContextVar("own_tables")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a folder in its warehouse
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            join_path(spark.conf.get("spark.sql.warehouse.dir"), "_scratch")
        )
        # Clean up only the randomly named subdirectory that Spark just created.
        scratch_dir = sc.getCheckpointDir()
        if scratch_dir.startswith("file:"):
            atexit.register(
                shutil.rmtree, scratch_dir.removeprefix("file:"), ignore_errors=True
            )
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def results_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Return the default output path for an analysis of ``tables_dir``, stable across runs.

    The path is under ``spark.crawlmill.results.dir``, which defaults to the session's warehouse.
    """
    root = spark.conf.get(
        "spark.crawlmill.results.dir", spark.conf.get("spark.sql.warehouse.dir")
    )
    digest = hashlib.sha256(join_path(tables_dir).encode()).hexdigest()[:12]
    return join_path(root, f"{name}-{digest}")


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, giving later plans size stats and pruning."""
    spark = rows.sparkSession
    path = new_folder(spark, "table")
    rows.write.options(**options or {}).parquet(path)
    _owned_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, key: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Like `materialize`, but bucketed so that joins and aggregations on ``key`` avoid a shuffle.

    Bucketing requires a catalog table. The returned DataFrame retains the bucket spec, so the
    catalog entry is dropped immediately; the table is external, so its files remain.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "table")
    table_name = f"crawlmill_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = rows.write.options(**options or {}).bucketBy(
        min(get_shuffle_partitions(spark), max_buckets), key
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    _owned_tables.get([]).append(path)
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote in this context. Save results first."""
    paths: list[str] = []
    token = _owned_tables.set(paths)
    try:
        yield
    finally:
        _owned_tables.reset(token)
        for path in paths:
            delete_folder(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint.

    This has less overhead than `materialize` but inherits the plan's size estimate. Avoid it for
    lookup tables that may be small enough to broadcast, and for iterative self-joins, which would
    square the estimate on every iteration.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply `materialize` or `checkpoint` and evaluate global aggregates in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return save_fn(rows.observe(observation, *metric_columns)), observation.get


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    A failure does not cancel the other tasks; the first exception is raised once all have finished.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def once(make: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize ``make`` under a lock, so `run_concurrently` tasks share a lazily computed result."""
    lock, cached = Lock(), cache(make)

    def get() -> Any:
        with lock:
            return cached()

    return get


def estimate_num_partitions(
    spark: SparkSession, n_rows: float, rows_per_task: int = 50_000
) -> int:
    """Estimate the number of partitions needed for ``n_rows`` rows.

    Exceeds ``spark.sql.shuffle.partitions`` only to keep tasks within `MAX_ROWS_PER_TASK`.
    """
    parallelism = min(get_shuffle_partitions(spark), n_rows / rows_per_task)
    return math.ceil(max(parallelism, n_rows / MAX_ROWS_PER_TASK, 1))


def repartition_by_row_count(rows: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` so that each partition fits in task memory.

    Adaptive query execution sizes partitions by compressed bytes, a small fraction of the memory
    that narrow rows use in a hash table or a sort.
    """
    spark = rows.sparkSession
    parallelism = min(
        estimate_num_partitions(spark, n_rows), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(max(parallelism, math.ceil(n_rows / MAX_HELD_ROWS)), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
