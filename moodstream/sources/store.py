"""A directory of Parquet tables with atomic commits.

Spark writes each change to new folders. A small versioned manifest then lists the folders that
make up the tables, so a failed job has no visible effect and one commit can span multiple tables.
The store never overwrites or deletes data; `Store.unused_paths` lists what is safe to delete.

    <store>/points/write=<id>/measurement=social_post/point_date=2025-04-30/*.parquet
    <store>/_versions/0000000007/folders.json
"""

from __future__ import annotations

import dataclasses
import json
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from moodstream.functions.ranking import latest_per_key
from moodstream.functions.times import Duration, seconds
from moodstream.session import MAX_PARALLELISM_CONF, default_settings
from moodstream.sources.files import RootedFileSystem, DiskUsage, escape_glob
from moodstream.sources.streamed import StreamedTable

# Spark's default timestamp encoding has no statistics, which prevents time filters from skipping row groups.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Outlier dates create many tiny partitions, so distribute the cost of opening their files across tasks.
_PARTITIONED_WRITE_SETTINGS = _WRITE_SETTINGS | MAX_PARALLELISM_CONF
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_VERSIONS = "_versions"
_VERSION_FILE = "folders.json"


@dataclasses.dataclass(frozen=True)
class Table:
    """A table's name, schema and layout. If `key` is set, reads keep only the row with the highest `version` per key.

    A `streamed` table is stored alongside the others as a `StreamedTable` and is not tracked in the manifest.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    version: str = "version"
    streamed: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class Folder(NamedTuple):
    """The data files produced by one write in one table partition."""

    path: str
    files: int
    size: int

    @property
    def table(self) -> str:
        return self.path.split("/")[0]

    @property
    def write(self) -> str:
        """The id of the write that created this folder."""
        return self.path.split("/")[1].removeprefix("write=")

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition column values, as strings."""
        values = (unquote(part.partition("=")[2]) for part in self.path.split("/")[2:])
        return tuple(
            "" if value == _EMPTY_PARTITION_VALUE else value for value in values
        )


def total_usage(folders: Sequence[Folder]) -> DiskUsage:
    """Return the total file count and size of the folders."""
    return DiskUsage(
        sum(folder.files for folder in folders), sum(folder.size for folder in folders)
    )


class Batch(NamedTuple):
    """A micro-batch's query id and batch id. Both are stable when the batch is replayed after a restart."""

    stream: str
    number: int

    @classmethod
    def of(cls, df: DataFrame, batch_id: int) -> Batch:
        """Build a `Batch` from the arguments of a `foreachBatch` callback."""
        # The query id is stored in the checkpoint, so it survives restarts and changes with a new checkpoint.
        return cls(
            df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        )


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has replaced the folders being rewritten. Safe to retry."""


class _Version(NamedTuple):
    number: int
    folders: list[Folder]
    last_batches: dict[str, int]


class Store:
    """A versioned collection of tables under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = RootedFileSystem(spark, path)
        self._known: _Version | None = None
        self._frozen = False

    def snapshot(self) -> Store:
        """Return a view pinned to the current version, for consistent reads across tables."""
        view = Store(self.spark, self._files.root)
        view._known, view._frozen = self._current(), True
        return view

    def folders(self, table: Table) -> list[Folder]:
        """List a table's folders in the current version, or in the pinned version for a snapshot."""
        version = self._known if self._frozen else self._current()
        return [folder for folder in version.folders if folder.table == table.name]

    def read(self, table: Table, folders: Sequence[Folder] | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally limited to `folders`. Later commits do not affect the result."""
        if table.streamed and self.streamed(table).has_batches():
            return self.streamed(table).read()
        folders = self.folders(table) if folders is None else folders
        schema = StructType.fromDDL(table.schema)
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", self._files.locate(table.name)
        )
        df = reader.parquet(
            *(escape_glob(self._files.locate(folder.path)) for folder in folders)
        )
        df = df.select(*schema.names)
        if any("" in folder.partition for folder in folders):
            df = df.fillna(
                "",
                [c for c in table.partition_by if schema[c].dataType == StringType()],
            )
        return latest_per_key(df, table.key, table.version) if table.key else df

    def streamed(self, table: Table) -> StreamedTable:
        """Return the `StreamedTable` that backs a `streamed` table."""
        return StreamedTable(self.spark, self._files.locate(table.name), table.schema)

    def look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the latest row for each given key. If `keys` has a broadcast hint, only matching rows are shuffled."""
        all_versions = self.read(dataclasses.replace(table, key=()))
        return latest_per_key(
            all_versions.join(keys, list(table.key), "semi"), table.key, table.version
        )

    def write(
        self, table: Table, df: DataFrame, rebalance: bool = True, label: str = "w"
    ) -> list[Folder]:
        """Write a DataFrame to new folders, which are not visible until committed. `label` prefixes the write id.

        Rebalancing coalesces small partitions into one file each and splits large ones across
        tasks. Disable it if `df` is already partitioned to match the desired file layout.
        """
        df = df.select(*table.columns)
        if rebalance:
            df = df.hint("rebalance", *table.partition_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        target = f"{table.name}/write={label}{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        settings = (
            _PARTITIONED_WRITE_SETTINGS if table.partition_by else _WRITE_SETTINGS
        )
        with default_settings(df.sparkSession, settings):
            writer.parquet(
                self._files.locate(target), partitionBy=list(table.partition_by) or None
            )
        sizes_by_folder = defaultdict(list)
        for file in self._files.glob(
            target + "/*=*" * len(table.partition_by) + "/part-*"
        ):
            sizes_by_folder[file.path.rpartition("/")[0]].append(file.size)
        return [
            Folder(path, len(file_sizes), sum(file_sizes))
            for path, file_sizes in sizes_by_folder.items()
        ]

    def commit(
        self,
        add: Iterable[Folder],
        drop: Iterable[Folder] = (),
        batch: Batch | None = None,
    ) -> None:
        """Atomically add and drop folders, retrying on top of any concurrent commits.

        This is a no-op if `batch` has already been committed.
        """
        add, drop = list(add), set(drop)
        while add or drop:
            current = self._current()
            if batch and self.has(batch):
                return
            if not drop.issubset(current.folders):
                raise ConcurrentModificationError(
                    f"another job changed {self._files.root} during the rewrite"
                )
            manifest = {
                "folders": [folder for folder in current.folders if folder not in drop]
                + add,
                "last_batches": current.last_batches
                | ({batch.stream: batch.number} if batch else {}),
            }
            self._files.make_folder(_VERSIONS)
            with self._files.draft() as staging_path:
                self._files.write_text(
                    f"{staging_path}/{_VERSION_FILE}", json.dumps(manifest)
                )
                if self._files.move(staging_path, _version_path(current.number + 1)):
                    return

    def append(self, table: Table, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to a table."""
        self.commit(self.write(table, df), batch=batch)

    def replace(self, table: Table, df: DataFrame, batch: Batch | None = None) -> None:
        """Replace a table's entire contents with `df`."""
        previous_folders = self.folders(table)
        self.commit(self.write(table, df), previous_folders, batch)

    def has(self, batch: Batch) -> bool:
        """Return whether a micro-batch has been committed."""
        return batch.number <= self._current().last_batches.get(batch.stream, -1)

    def next_version(self) -> int:
        """Return a version number higher than that of any existing commit."""
        return self._current().number + 1

    def unused_paths(self, retention: Duration = "1 day") -> list[str]:
        """List paths that no version has referenced for `retention`, which must exceed the longest job on the store."""
        cutoff_ms = (time.time() - seconds(retention)) * 1000
        versions = sorted(self._files.glob(f"{_VERSIONS}/[0-9]*"))
        expired = [
            entry
            for entry, successor in zip(versions, versions[1:])
            if successor.modified <= cutoff_ms
        ]
        retained = (
            self._load(_version_number(entry.path))
            for entry in versions[len(expired) :]
        )
        in_use = {folder.path for version in retained for folder in version.folders}
        parents = {
            path.rsplit("/", levels)[0]
            for path in in_use
            for levels in range(1, path.count("/"))
        }
        candidates = self._files.glob("*/write=*")
        for parent in parents:
            candidates += self._files.glob(f"{escape_glob(parent)}/*=*")
        unused = [
            e
            for e in candidates
            if e.modified <= cutoff_ms
            and e.path not in in_use
            and e.path not in parents
        ]
        return sorted(self._files.locate(entry.path) for entry in unused + expired)

    def _current(self) -> _Version:
        # The cached version may have expired and been deleted while the job was idle.
        if self._known is None or not self._files.exists(
            _version_path(self._known.number)
        ):
            versions = self._files.glob(f"{_VERSIONS}/[0-9]*")
            self._known = (
                self._load(_version_number(max(versions).path))
                if versions
                else _Version(0, [], {})
            )
        number = self._known.number
        while self._files.exists(_version_path(number + 1)):
            number += 1
        if number != self._known.number:
            self._known = self._load(number)
        return self._known

    def _load(self, number: int) -> _Version:
        manifest = json.loads(
            self._files.read_text(f"{_version_path(number)}/{_VERSION_FILE}")
        )
        return _Version(
            number,
            [Folder(*folder) for folder in manifest["folders"]],
            manifest["last_batches"],
        )


def _version_path(number: int) -> str:
    return f"{_VERSIONS}/{number:010d}"


def _version_number(path: str) -> int:
    return int(path.removeprefix(f"{_VERSIONS}/"))
