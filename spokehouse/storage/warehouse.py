"""A Parquet warehouse with atomic multi-table commits.

Plain Parquet has no transactions, so files are never overwritten. Every write goes to a new directory,
and a small versioned manifest lists the directories that make up each table::

    <root>/<table>/write_id=<id>/[<column>=<value>/]part-*.parquet
    <root>/_manifests/<version>.json

Writing the next manifest commits an update. A job that fails or is stopped before that leaves
only orphaned directories, which are invisible to readers.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spokehouse.storage.paths import SharedPath
from spokehouse.storage.scratch import scratch_location

# A column name, or an expression whose value is stored only in directory names. Values must not be null.
Partitioning = str | Column | None

DEFAULT_ROOT_SETTING = "spark.spokehouse.warehouses"

_SMALL_WRITE_BYTES = 128 << 20
_WRITE_PREFIX = "write_id="
_COMPUTED_PARTITION = "part"
# The directory name Spark uses for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Local file systems have no atomic rename-if-absent, so commits within an application are serialized.
_PUBLISH_LOCK = threading.Lock()


class MissingTable(LookupError):
    """Raised when a table is not found."""


class ConcurrentUpdate(RuntimeError):
    """Raised when another job changed a table this update depends on. Nothing was committed, so retrying is safe."""


class Warehouse:
    """The tables committed under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open or create a warehouse. Without ``root``, create a temporary one that is deleted on application exit."""
        self.spark = spark
        self.root = str(root or scratch_location(spark)).rstrip("/")
        self._newest_number = 0

    @classmethod
    def default(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Return the default warehouse for queries on ``data_dir``.

        It is stored under the directory configured by ``DEFAULT_ROOT_SETTING``, or is temporary if that is unset.
        """
        name = f"warehouse-{uuid.uuid5(uuid.NAMESPACE_URL, str(data_dir))}"
        persistent_root = spark.conf.get(DEFAULT_ROOT_SETTING, None)
        return cls(
            spark,
            (
                f"{persistent_root}/{name}"
                if persistent_root
                else scratch_location(spark, name)
            ),
        )

    @classmethod
    def lasting_or_new(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Return the default warehouse for ``data_dir`` if it is persistent, otherwise a new temporary one."""
        return (
            cls.default(spark, data_dir)
            if spark.conf.get(DEFAULT_ROOT_SETTING, None)
            else cls(spark)
        )

    def current(self) -> Version:
        """Return the latest committed snapshot, which is isolated from later updates."""
        return Version(self.spark, self.root, self._find_newest())

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    def begin(self) -> Update:
        """Begin a multi-table transaction. Its changes have no effect until ``publish`` is called."""
        return Update(self.spark, self.root, self._find_newest())

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Begin a transaction and commit it if the block exits without error."""
        update = self.begin()
        yield update
        update.publish()

    def store(
        self, table: str, df: DataFrame, partition_by: Partitioning = None
    ) -> DataFrame:
        """Replace one table, commit, and return a DataFrame that reads the written data."""
        with self.update() as update:
            return update.replace(table, df, partition_by)

    def unused_folders(self) -> list[str]:
        """List directories of replaced or uncommitted data. They are not deleted, as readers may still need them."""
        root = SharedPath(self.spark, self.root)
        tables = self.current().tables
        unused = []
        for table in root.names():
            used = set(tables[table].folders) if table in tables else set()
            used_writes = {folder.partition("/")[0] for folder in used}
            for write in (
                name
                for name in (root / table).names()
                if name.startswith(_WRITE_PREFIX)
            ):
                is_partly_used = write in used_writes and write not in used
                folders = (
                    [f"{write}/{name}" for name in (root / table / write).names()]
                    if is_partly_used
                    else [write]
                )
                unused += [
                    str(root / table / folder)
                    for folder in folders
                    if folder not in used
                ]
        return unused

    def _find_newest(self) -> int:
        """Return the latest version number. Streams write many manifests, so list once and then probe for new ones."""
        version = self._newest_number
        if not version:
            names = SharedPath(self.spark, f"{self.root}/_manifests").names()
            version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while _manifest_path(self.spark, self.root, version + 1).exists():
            version += 1
        self._newest_number = version
        return version


@dataclass(frozen=True)
class TableFiles:
    """The manifest entry for one table. ``folders`` are relative to the table's directory."""

    schema: dict
    partition_column: str | None
    folders: list[str]
    # The fingerprint (``stamp``) of each source table at build time, if recorded.
    sources: dict[str, str] = field(default_factory=dict)

    @property
    def stamp(self) -> str:
        """A fingerprint of the table's directory list. Directories are immutable, so any data change alters it."""
        return uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(sorted(self.folders))).hex

    def folders_of(self, partitions: Iterable) -> list[str]:
        names = {
            f"{self.partition_column}={str(value) or _EMPTY_PARTITION}"
            for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if unquote(folder.rpartition("/")[2]) in names
        ]


class Version:
    """A consistent snapshot of all tables."""

    def __init__(self, spark: SparkSession, root: str, number: int):
        self.spark = spark
        self.root = root
        self.number = number
        manifest = (
            json.loads(_manifest_path(spark, root, number).read_text())
            if number
            else {}
        )
        self.tables = {
            name: TableFiles(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.stream_batches: dict[str, int] = manifest.get("stream_batches", {})
        self.descriptions: dict[str, dict[str, str]] = manifest.get("descriptions", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a whole table, or only the partitions with the given values."""
        entry = self._files(table)
        return self._scan(
            table, entry.folders if partitions is None else entry.folders_of(partitions)
        )

    def read_beyond(
        self, other: Version, table: str, last_write: bool = False
    ) -> DataFrame:
        """Read the table's directories that are not in ``other``, optionally only those from the latest write."""
        return self._scan(table, self._folders_beyond(other, table, last_write))

    def read_but_last_write(self, other: Version, table: str) -> DataFrame:
        """Read a table, excluding the rows that ``read_beyond`` returns with ``last_write=True``."""
        excluded = set(self._folders_beyond(other, table, last_write=True))
        return self._scan(
            table,
            [folder for folder in self._files(table).folders if folder not in excluded],
        )

    def is_current(self, table: str) -> bool:
        """Return whether the table has recorded sources and none has changed since it was built."""
        sources = self.tables[table].sources if table in self else {}
        return bool(sources) and all(
            name in self and self.tables[name].stamp == sources[name]
            for name in sources
        )

    def byte_count(self, table: str, partitions: Iterable) -> int:
        folders = self._files(table).folders_of(partitions)
        return sum(
            SharedPath(self.spark, f"{self.root}/{table}/{folder}").byte_count()
            for folder in folders
        )

    def partitions(self, table: str) -> list[str]:
        """Return the table's partition values as sorted strings."""
        return sorted(
            {
                unquote(folder.rpartition("=")[2])
                for folder in self._files(table).folders
            }
        )

    def _files(self, table: str) -> TableFiles:
        if table not in self:
            raise MissingTable(f"No table {table} has been published in {self.root}")
        return self.tables[table]

    def _folders_beyond(
        self, other: Version, table: str, last_write: bool
    ) -> list[str]:
        other_folders = set(other._files(table).folders)
        folders = [
            folder
            for folder in self._files(table).folders
            if folder not in other_folders
        ]
        if last_write and folders:
            write_dir = folders[-1].partition("/")[0]
            folders = [folder for folder in folders if folder.startswith(write_dir)]
        return folders

    def _scan(self, table: str, folders: list[str], *extra_cols: str) -> DataFrame:
        schema = StructType.fromJson(self.tables[table].schema)
        partition_col = self.tables[table].partition_column
        reader = self.spark.read.schema(schema)
        base_path = f"{self.root}/{table}"
        locations = [f"{base_path}/{folder}" for folder in folders]
        if not partition_col or not folders:
            return reader.parquet(*locations)
        df = (
            reader.option("basePath", base_path)
            .parquet(*locations)
            .select(*schema.names, *extra_cols)
        )
        if (
            partition_col in schema.names
            and schema[partition_col].dataType == StringType()
        ):
            return df.withColumn(partition_col, F.coalesce(partition_col, F.lit("")))
        return df


class Update(Version):
    """An open transaction. It reads its own writes, which are invisible to other readers until ``publish``."""

    def __init__(self, spark: SparkSession, root: str, number: int):
        super().__init__(spark, root, number)
        self._published = dict(self.tables)
        self._dropped: set[str] = set()
        self._built_on: set[str] = set()

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        self._build_on(table)
        return super().read(table, partitions)

    def drop(self, table: str) -> None:
        """Remove a table and its auxiliary tables, named ``<table>.<suffix>``, from the manifest."""
        self._dropped.add(table)
        for name in list(self.tables):
            if table in _with_parent_table(name):
                del self.tables[name]

    def replace(
        self, table: str, df: DataFrame, partition_by: Partitioning = None
    ) -> DataFrame:
        """Replace the whole table with ``df`` and return a DataFrame that reads the written data."""
        self.drop(table)
        return self.append(table, df, partition_by)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Partitioning = None,
        replacing: Iterable = (),
    ) -> DataFrame:
        """Append ``df``, overwriting the partitions in ``replacing``, and read back only the newly written rows."""
        self._build_on(table)
        schema = df.schema.jsonValue()
        partition_col = partition_by
        if isinstance(partition_by, Column):
            schema = df.drop(_COMPUTED_PARTITION).schema.jsonValue()
            df = df.withColumn(_COMPUTED_PARTITION, partition_by)
            partition_col = _COMPUTED_PARTITION
        existing = self.tables.get(table) or TableFiles(schema, partition_col, [])
        if existing.partition_column != partition_col:
            raise ValueError(
                f"{table} is partitioned by {existing.partition_column}, not by {partition_col}"
            )
        if (
            StructType.fromJson(existing.schema).simpleString()
            != StructType.fromJson(schema).simpleString()
        ):
            raise ValueError(f"The new rows do not have the columns of {table}")

        write = f"{_WRITE_PREFIX}{uuid.uuid4()}"
        location = f"{self.root}/{table}/{write}"
        df.write.parquet(location, partitionBy=partition_col)
        added = (
            [f"{write}/{name}" for name in SharedPath(self.spark, location).names()]
            if partition_col
            else [write]
        )
        replaced = set(existing.folders_of(replacing))
        retained = [folder for folder in existing.folders if folder not in replaced]
        self.tables[table] = TableFiles(schema, partition_col, retained + added)
        return self._scan(table, added)

    def record_sources(self, tables: Iterable[str], sources: Iterable[str]) -> None:
        """Record that ``tables`` were built from the current ``sources``. Changing either side invalidates this."""
        fingerprints = {source: self._files(source).stamp for source in sources}
        for table in tables:
            self.tables[table] = replace(self._files(table), sources=fingerprints)

    def compact(self, table: str, after: int) -> None:
        """Compact the last ``after`` appends to each partition into one, if all of them are small.

        Large appends are never rewritten, so calling this after every append stays cheap.
        """
        entry = self._files(table)
        by_partition = defaultdict(list)
        for folder in entry.folders:
            by_partition[folder.partition("/")[2]].append(folder)

        def is_small(folder: str) -> bool:
            return (
                SharedPath(self.spark, f"{self.root}/{table}/{folder}").byte_count()
                < _SMALL_WRITE_BYTES
            )

        candidate_groups = (
            folders[-after:]
            for folders in by_partition.values()
            if len(folders) >= after
        )
        to_compact = {
            folder
            for group in candidate_groups
            if all(map(is_small, group))
            for folder in group
        }
        if to_compact:
            column = entry.partition_column
            computed_cols = [column] if column == _COMPUTED_PARTITION else []
            df = self._scan(table, sorted(to_compact), *computed_cols).hint(
                "rebalance", *([column] if column else [])
            )
            retained = [folder for folder in entry.folders if folder not in to_compact]
            self.tables[table] = TableFiles(entry.schema, column, retained)
            self.append(table, df, F.col(column) if computed_cols else column)

    def publish(self) -> None:
        """Commit all changes atomically, rebasing onto any concurrent commits.

        Raises ``ConcurrentUpdate`` if a concurrent commit changed a table that this update read or appended to.
        """
        with _PUBLISH_LOCK:
            while True:
                self.number += 1
                tables = {name: asdict(entry) for name, entry in self.tables.items()}
                metadata = {
                    "stream_batches": self.stream_batches,
                    "descriptions": self.descriptions,
                }
                manifest = json.dumps({"tables": tables, **metadata})
                try:
                    return _manifest_path(
                        self.spark, self.root, self.number
                    ).write_text(manifest)
                except FileExistsError:
                    self._take_over(Version(self.spark, self.root, self.number))

    def _build_on(self, table: str) -> None:
        if self._dropped.isdisjoint(_with_parent_table(table)):
            self._built_on.add(table)

    def _take_over(self, newer: Version) -> None:
        for table in newer.tables.keys() | self._published.keys():
            if newer.tables.get(table) == self._published.get(table):
                continue
            if table in self._built_on:
                raise ConcurrentUpdate(
                    f"{table} in {self.root} was changed by another job"
                )
            if self._dropped.isdisjoint(_with_parent_table(table)):
                self.tables[table] = newer.tables.get(table)
        self.tables = {table: entry for table, entry in self.tables.items() if entry}
        self._published = newer.tables
        self.descriptions = newer.descriptions | self.descriptions
        for stream_id, batch_id in newer.stream_batches.items():
            self.stream_batches[stream_id] = max(
                batch_id, self.stream_batches.get(stream_id, batch_id)
            )


def _with_parent_table(table: str) -> set[str]:
    return {table, table.partition(".")[0]}


def _manifest_path(spark: SparkSession, root: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{root}/_manifests/{version:012d}.json")
