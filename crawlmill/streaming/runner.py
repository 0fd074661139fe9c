"""Shared helpers for reading feeds and committing results in streaming jobs.

No job uses a watermark, because records can arrive days late and none may be dropped. Each job
stores its output and checkpoint in one ``folder`` and resumes from that checkpoint on restart.
Without an ``interval``, a job processes all available data and then stops.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crawlmill.sources.files import join_path
from crawlmill.sources.store import Store, Table
from crawlmill.sources.tables import SCHEMAS
from crawlmill.workspace import temporary_tables

# Compaction fan-in: this many batch deltas are merged into one directory, and likewise per level.
FAN_IN = 8

# Without a watermark, state grows unbounded and would exhaust the heap, so default to disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start_merge_stream(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame, Store], Mapping[Table, DataFrame]],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Merge each micro-batch's changes into a `Store`, exactly once.

    The store is the job's only state. It records the last applied batch id, so replaying a batch
    after a restart is a no-op.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, folder, FAN_IN)
        if not store.has_applied("stream", batch_id):
            with temporary_tables(batch.sparkSession):
                store.merge(compute_changes(batch, store), "stream", batch_id)

    return _start_query(stream.writeStream.foreachBatch(merge_batch), folder, interval)


def start_append_stream(
    stream: DataFrame, folder: str, interval: str | None
) -> StreamingQuery:
    """Append the output of a stateful stream to a Parquet table, exactly once."""
    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    writer = stream.writeStream.format("parquet").option(
        "path", join_path(folder, "rows")
    )
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return _start_query(writer, folder, interval)
    finally:
        for key in unset_keys:
            conf.unset(key)


def read_committed_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows committed so far by `start_append_stream`."""
    return spark.read.schema(schema).parquet(join_path(folder, "rows"))


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = join_path(folder, "checkpoint")
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
