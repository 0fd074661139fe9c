"""Versioned result tables with atomic commits and idempotent merges.

Rows are written to a new Parquet directory under ``data/``. They become visible when a small
manifest listing the current directories is renamed into ``versions/``. A job that fails before
then leaves the previous version intact. Nothing is overwritten or deleted, so concurrent readers
are safe too. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlmill.sources import files
from crawlmill.sources.clustered import (
    SLOT,
    WRITE_OPTIONS,
    cluster_by_key,
    filter_by_keys,
)
from crawlmill.sources.files import join_path
from crawlmill.workspace import run_concurrently


@dataclass(frozen=True)
class Table:
    """A table definition. ``combine`` merges existing rows with changes and must be associative.

    A table with a ``key`` is clustered on that column, for `Store.read_keys`.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    key: str | None = None


@dataclass(frozen=True)
class _Manifest:
    """The current data directories with their merge counts, and each delivery's last batch."""

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


class Store:
    """A directory of tables that are committed together.

    By default every merge rewrites the tables (copy-on-write). With a ``fan_in``, a merge writes
    only its own changes (merge-on-read), and every ``fan_in`` directories of the same tier are
    compacted into one. Write amplification is then logarithmic, which suits frequent deliveries.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int | None = None):
        if fan_in is not None and fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = str(path)
        self.fan_in = fan_in

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later commits do not change the returned DataFrame."""
        folders = self._manifest().folders
        df = self._scan(table, folders)
        return table.combine(df) if len(folders) > 1 else df

    def read_parts(self, table: Table) -> DataFrame:
        """Read the table without applying ``combine``, for callers that merge only a subset."""
        return self._scan(table, self._manifest().folders)

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Return `read_parts` of several tables from one snapshot, even during a write."""
        folders = self._manifest().folders
        return [self._scan(table, folders) for table in tables]

    def read_keys(self, table: Table, batch: DataFrame) -> DataFrame:
        """Return `read_parts` filtered to the keys in ``batch``; cost scales with batch size."""
        folders = self._manifest().folders
        bucketed = self._scan(replace(table, schema=f"{table.schema}, {SLOT}"), folders)
        return (
            filter_by_keys(bucketed, batch, table.key)
            if folders
            else bucketed.drop("slot")
        )

    def has_applied(self, delivery: str, batch_no: int = 0) -> bool:
        return self._manifest().applied.get(delivery, -1) >= batch_no

    def merge(
        self, changes: Mapping[Table, DataFrame], delivery: str, batch_no: int = 0
    ) -> bool:
        """Merge changes into every table of the store; return False if already applied.

        The changes must be pre-aggregated, as by ``combine``. A delivery with multiple batches
        must number them in ascending order.
        """
        if self.has_applied(delivery, batch_no):
            return False
        manifest = self._manifest()
        to_compact = self._due_for_folding(manifest.folders)
        if to_compact:
            changes = {
                table: table.combine(self._scan(table, to_compact).unionByName(df))
                for table, df in changes.items()
            }
        folders = {
            name: size
            for name, size in manifest.folders.items()
            if name not in to_compact
        }
        folders[self._write(changes)] = sum(to_compact.values()) + 1
        applied = {**manifest.applied, delivery: batch_no}
        self._commit(_Manifest(manifest.version + 1, folders, applied))
        return True

    def replace(self, contents: Mapping[Table, DataFrame]) -> None:
        """Atomically replace the entire store with ``contents``."""
        self._commit(
            _Manifest(self._manifest().version + 1, {self._write(contents): 1})
        )

    def _due_for_folding(self, folders: dict[str, int]) -> dict[str, int]:
        if self.fan_in is None:
            return folders
        merge_no, tier_size = sum(folders.values()) + 1, 1
        while merge_no % (tier_size * self.fan_in) == 0:
            tier_size *= self.fan_in
        return {name: size for name, size in folders.items() if size < tier_size}

    def _manifest(self) -> _Manifest:
        path = files.find_last_glob_match(
            self.spark, join_path(self.path, "versions", "*.json")
        )
        return (
            _Manifest(**json.loads(files.read_metadata_file(self.spark, path)))
            if path
            else _Manifest()
        )

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        paths = [join_path(self.path, "data", folder, table.name) for folder in folders]
        df = self.spark.read.schema(table.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(self, contents: Mapping[Table, DataFrame]) -> str:
        folder = uuid.uuid4().hex

        def write_table(table: Table, df: DataFrame) -> None:
            writer = cluster_by_key(df, table.key).write if table.key else df.write
            path = join_path(self.path, "data", folder, table.name)
            writer.options(**WRITE_OPTIONS if table.key else {}).parquet(path)

        run_concurrently(
            self.spark, *[partial(write_table, *entry) for entry in contents.items()]
        )
        return folder

    def _commit(self, manifest: _Manifest) -> None:
        staging_path = join_path(self.path, "versions", f"{uuid.uuid4().hex}.draft")
        files.write_metadata_file(
            self.spark, staging_path, json.dumps(asdict(manifest))
        )
        final_path = join_path(self.path, "versions", f"{manifest.version:012d}.json")
        files.move(self.spark, staging_path, final_path)
