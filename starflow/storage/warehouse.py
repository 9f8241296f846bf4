"""Parquet tables with atomic writes.

Writes follow the write-audit-publish pattern. Spark writes the rows to a new folder, the result
is validated, and only then is a small manifest listing the table's folders published::

    <warehouse>/songplays/manifests/000000000002.json
    <warehouse>/songplays/write=<id>/sound=true/play_date=2021-01-04/...     valid rows
    <warehouse>/songplays/write=<id>/sound=false/play_date=2021-01-04/...    quarantined rows

Readers use the latest manifest, so they never see a partial write. A manifest also stores the
commit markers that let a restarted load or stream detect its completed writes. Each table supports
one writer at a time.

Unreferenced folders are deleted only if this process wrote them. Folders from earlier runs are known
only by their stored paths, which are never trusted for deletion; ``retired_folders`` lists them instead.
"""

from __future__ import annotations

import dataclasses
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators.constraints import (
    ERROR_COLUMN,
    ERROR_SCHEMA,
    ConstraintError,
    coerce_to_schema,
)
from starflow.operators.ordering import zip_with_index
from starflow.storage.filesystem import FileSystem, ManagedFolder, escape_glob
from starflow.storage.manifests import Manifest, ManifestStore
from starflow.storage.scratch import create_scratch_folder
from starflow.tables import Table

_VALID = "sound"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CODEC_CONF = "spark.sql.parquet.compression.codec"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Data folders written by this process: table location -> data folder -> root folder of its write.
_MANAGED_FOLDERS: dict[str, dict[str, ManagedFolder]] = defaultdict(dict)
# Maps each session to the location of the warehouse whose tables it has registered as temp views.
_REGISTERED: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()

CommitMarker = tuple[str, int]
"""A writer ID and a writer-defined number, such as an attempt or batch ID, committed with a write."""


class MissingTableError(LookupError):
    """Raised when a table was never created or has been dropped."""


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written to storage but not yet committed to its table."""

    table: Table
    version: int
    written: ManagedFolder
    folders: list[str]
    quarantine: list[str]
    next_id: int


def _partition_of(folder: str) -> str:
    _, _, *partition = folder.split("/")
    return unquote(partition[0].partition("=")[2]) if partition else ""


def _folders_in_partitions(
    folders: list[str], partitions: Collection[str] | None
) -> list[str]:
    return [
        folder
        for folder in folders
        if partitions is None or _partition_of(folder) in partitions
    ]


def _folders_outside_partitions(
    folders: list[str], partitions: Collection[str]
) -> list[str]:
    return [folder for folder in folders if _partition_of(folder) not in partitions]


def partition_name(table: Table) -> Column:
    """Return each row's partition name, or an empty string if the table is unpartitioned."""
    return F.coalesce(
        F.expr(table.partition_by or "''").cast("string"), F.lit(_NULL_PARTITION)
    )


def get_affected_partitions(table: Table, df: DataFrame) -> list[str]:
    """Return the distinct partitions of ``table`` that the rows of ``df`` map to."""
    return [name for (name,) in df.select(partition_name(table)).distinct().collect()]


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition ``df`` to match the table's file layout, splitting large partitions across tasks."""
    if table.partition_by:
        return df.withColumn(table.partition_column, partition_name(table)).hint(
            "rebalance", table.partition_column
        )
    return df.repartitionByRange(table.sort_key) if table.sort_key else df


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent file writers unless already configured. Without them, each task sorts and spills all its rows."""
    if spark.conf.get(_MAX_WRITERS_CONF, None) is None:
        spark.conf.set(_MAX_WRITERS_CONF, 8)


class Warehouse:
    """A collection of tables under one root folder, on any file system Spark can access."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = FileSystem(spark, location)
        self.location = self._files.qualify(location)
        self._manifests = ManifestStore(self._files, self.location)

    @classmethod
    def temporary(cls, spark: SparkSession, *tables: Table) -> Warehouse:
        """Create a warehouse in scratch space with the given tables, initially empty."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))
        warehouse.create(*tables)
        return warehouse

    def exists(self, name: str) -> bool:
        return self._manifests.latest(name).declaration is not None

    def tables(self) -> list[Table]:
        """Return the stored definitions of all tables."""
        return [
            self.describe(name)
            for name in self._files.children(self.location)
            if self.exists(name)
        ]

    def describe(self, name: str) -> Table:
        """Return the stored definition of a table."""
        definition = self._existing(name).declaration
        return Table(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in definition.items()
            }
        )

    def create(self, *tables: Table) -> None:
        """Create empty tables. Existing tables keep their definition and data."""
        for table in tables:
            if not self.exists(table.name):
                self._commit(
                    table, Manifest(self.version(table) + 1, dataclasses.asdict(table))
                )

    def drop(self, *tables: Table | str) -> None:
        """Drop tables along with their data, quarantine and commit markers. Missing tables are ignored."""
        for name in (
            table if isinstance(table, str) else table.name for table in tables
        ):
            if self.exists(name):
                stored_table = self.describe(name)
                self._commit(stored_table, Manifest(self.version(stored_table) + 1))
                self.purge(stored_table)

    def purge(self, table: Table) -> None:
        """Immediately delete the table's unreferenced folders that were written by this process."""
        self._remove_own_folders(table, keep=self._manifests.latest(table.name).in_use)

    def retired_folders(self, *names: str) -> list[str]:
        """List unreferenced, deletable data folders of the named tables (default: all, including dropped tables)."""

        def find_unreferenced(
            root: str, folder: str, referenced: set[str]
        ) -> list[str]:
            if folder in referenced:
                return []
            if not any(path.startswith(f"{folder}/") for path in referenced):
                return [f"{root}/{folder}"]
            subfolders = (
                f"{folder}/{child}"
                for child in self._files.children(f"{root}/{folder}")
                if "=" in child
            )
            return [
                path
                for child in subfolders
                for path in find_unreferenced(root, child, referenced)
            ]

        return [
            path
            for name in names or self._files.children(self.location)
            for write_folder in self._files.children(f"{self.location}/{name}")
            if write_folder.startswith("write=")
            for path in find_unreferenced(
                f"{self.location}/{name}",
                write_folder,
                self._manifests.latest(name).in_use,
            )
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot of a table, optionally limited to the given partitions."""
        folders = _folders_in_partitions(self._existing(table.name).folders, partitions)
        return self._scan(table.name, folders, self.describe(table.name).ddl)

    def read_partitioned(self, table: Table) -> DataFrame:
        """Read a table with its partition column, so filters on that column use partition pruning."""
        table, folders = self.describe(table.name), self._existing(table.name).folders
        ddl = f"{table.ddl}, {table.partition_column} {table.partition_type}"
        df = self._scan(table.name, folders, ddl, discover_partitions=True)
        return df.select(*table.columns, table.partition_column)

    def appended_since(self, table: Table, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if any of that version's rows were rewritten or dropped."""
        previous_folders = set(self._manifests.at(table.name, version).folders)
        folders = self._existing(table.name).folders
        if not previous_folders.issubset(folders):
            return None
        return self._scan(
            table.name,
            [folder for folder in folders if folder not in previous_folders],
            table.ddl,
        )

    def quarantined(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the quarantined rows, with the rejection reason in the ``fault`` column."""
        folders = _folders_in_partitions(
            self._existing(table.name).quarantine, partitions
        )
        return self._scan_faults(self.describe(table.name), folders)

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has neither valid nor quarantined rows."""
        return not self._existing(table.name).in_use

    def partitions(self, table: Table) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(
            {_partition_of(folder) for folder in self._existing(table.name).folders}
        )

    def version(self, table: Table) -> int:
        """Return the table version, which increases with every commit."""
        return self._manifests.latest(table.name).version

    def mark(self, table: Table, writer_id: str) -> int | None:
        """Return the number in the writer's latest commit marker for the table, if any."""
        return self._existing(table.name).marks.get(writer_id)

    def has_mark(self, table: Table, mark: CommitMarker) -> bool:
        """Return whether ``mark`` is its writer's latest commit marker for the table."""
        writer_id, number = mark
        return self.mark(table, writer_id) == number

    def next_id(self, table: Table) -> int:
        """Return the next identity value, which is greater than any assigned so far."""
        return self._existing(table.name).next_id

    def register_views(self) -> None:
        """Register all tables as temp views that are refreshed after every commit by this process.

        Partitioned tables get a second view with the partition column, e.g. ``songplays_by_play_date``.
        """
        _REGISTERED[self.spark] = self.location
        for table in self.tables():
            self._refresh_views(table)

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        strict: bool = False,
        mark: CommitMarker | None = None,
        arranged: bool = False,
    ) -> None:
        """Append rows, matching columns by name. IDs are generated if ``df`` lacks the identity column.

        Rows that violate a constraint are quarantined. With ``strict``, any violation raises
        ``ConstraintError`` and nothing is committed. Set ``arranged`` if ``df`` is already partitioned
        to match the table's file layout, to validate and write it without repartitioning.
        """
        self.publish(self.draft(table, df, arranged=arranged), strict=strict, mark=mark)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        mark: CommitMarker | None = None,
    ) -> None:
        """Overwrite the whole table or the given partitions with ``df``, which may be derived from the table."""
        superseded = self.partitions(table) if partitions is None else partitions
        self.publish(self.draft(table, df), superseded=superseded, mark=mark)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        pending = self.draft(table, df)
        self.publish(
            pending, superseded={_partition_of(folder) for folder in pending.folders}
        )

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str],
        quarantine_partitions: Collection[str],
    ) -> None:
        """Overwrite table and quarantine partitions with previously stored rows, preserving their IDs and ``fault``.

        The rows are written as is, without validation or a shuffle.
        """
        manifest = self._declared(table)
        self.publish(
            self._write(table, manifest, df, manifest.next_id),
            superseded=partitions,
            released=quarantine_partitions,
        )

    def draft(
        self, table: Table, df: DataFrame, *, arranged: bool = False
    ) -> PendingWrite:
        """Write valid and invalid rows in a single pass, without committing them."""
        manifest = self._declared(table)
        coerced_df = coerce_to_schema(df, table)
        if not arranged:
            coerced_df = _repartition_for_write(coerced_df, table)
        if table.identity and table.identity not in coerced_df.columns:
            return self._write(
                table,
                manifest,
                *zip_with_index(coerced_df, table.identity, manifest.next_id),
            )
        pending = self._write(table, manifest, coerced_df, manifest.next_id)
        if not (table.identity and pending.folders):
            return pending
        max_id = (
            self._scan(table.name, pending.folders, table.ddl)
            .agg(F.max(table.identity))
            .first()[0]
        )
        return dataclasses.replace(pending, next_id=max(manifest.next_id, max_id + 1))

    def publish(
        self,
        pending: PendingWrite,
        *,
        strict: bool = False,
        superseded: Collection[str] = (),
        released: Collection[str] = (),
        mark: CommitMarker | None = None,
    ) -> None:
        """Atomically commit a pending write to its table.

        The write replaces the table partitions in ``superseded`` and the quarantine partitions in ``released``.
        """
        if strict and pending.quarantine:
            error = self._refusal(pending)
            self.discard(pending)
            raise error
        current = self._existing(pending.table.name)
        if current.version != pending.version:
            self.discard(pending)
            raise RuntimeError(
                f"table {pending.table.name} was changed by another writer"
            )
        updated = Manifest(
            current.version + 1,
            current.declaration,
            _folders_outside_partitions(current.folders, set(superseded))
            + pending.folders,
            _folders_outside_partitions(current.quarantine, set(released))
            + pending.quarantine,
            current.marks | dict([mark] if mark else []),
            pending.next_id,
        )
        self._commit(pending.table, updated)
        self.discard(pending)
        self._own_folders(pending.table).update(
            dict.fromkeys(pending.folders + pending.quarantine, pending.written)
        )
        # Keep the previous version readable so callers can compare it with the new one.
        self._remove_own_folders(pending.table, keep=current.in_use | updated.in_use)

    def withdraw(self, table: Table) -> PendingWrite:
        """Undo the table's latest change, an append by this process, and return it as a draft to publish or discard."""
        current = self._declared(table)
        managed_folders = self._own_folders(table)
        previous = (
            self._manifests.at(table.name, current.version - 1)
            if current.version > 1
            else Manifest()
        )
        added = current.in_use - previous.in_use
        if not (
            previous.declaration
            and previous.in_use <= current.in_use
            and added <= managed_folders.keys()
        ):
            raise ValueError(
                f"the latest change to table {table.name} is not an append by this process"
            )
        self._commit(
            table,
            dataclasses.replace(
                previous, version=current.version + 1, next_id=current.next_id
            ),
        )
        write_folders = [managed_folders.pop(folder) for folder in added]
        write_folder = (
            write_folders[0]
            if write_folders
            else ManagedFolder(self._files, f"{self.location}/{table.name}", "write=id")
        )
        valid_folders, quarantine_folders = (
            sorted(added.intersection(folders))
            for folders in (current.folders, current.quarantine)
        )
        return PendingWrite(
            table,
            current.version + 1,
            write_folder,
            valid_folders,
            quarantine_folders,
            current.next_id,
        )

    def discard(self, pending: PendingWrite) -> None:
        """Delete a pending write's folder, unless the table references any of its data."""
        if self._manifests.latest(pending.table.name).in_use.isdisjoint(
            pending.folders + pending.quarantine
        ):
            pending.written.remove()

    def _write(
        self, table: Table, manifest: Manifest, df: DataFrame, next_id: int
    ) -> PendingWrite:
        partition_columns = {_VALID: F.isnull(ERROR_COLUMN)}
        if table.partition_by:
            partition_columns[table.partition_column] = partition_name(table)
        df = df.withColumns(partition_columns)
        if table.sort_key:
            df = df.sortWithinPartitions(*partition_columns, table.sort_key)
        _enable_concurrent_writers(df.sparkSession)
        codec = df.sparkSession.conf.get(_CODEC_CONF, None) or "zstd"
        write_folder = ManagedFolder(
            self._files, f"{self.location}/{table.name}", "write=id"
        )
        try:
            df.write.partitionBy(*partition_columns).parquet(
                write_folder.path, mode="append", compression=codec
            )
        except Exception:
            write_folder.remove()
            raise
        valid_folders, quarantine_folders = (
            self._leaves(table, f"{write_folder.name}/{_VALID}={value}")
            for value in ("true", "false")
        )
        return PendingWrite(
            table,
            manifest.version,
            write_folder,
            valid_folders,
            quarantine_folders,
            next_id,
        )

    def _leaves(self, table: Table, folder: str) -> list[str]:
        """List the folders at or below ``folder`` that contain data files."""
        path = f"{self.location}/{table.name}/{folder}"
        if table.partition_by:
            return [f"{folder}/{partition}" for partition in self._files.children(path)]
        return [folder] if self._files.exists(path) else []

    def _refusal(self, pending: PendingWrite) -> ConstraintError:
        pending_df = self._scan_faults(
            pending.table, pending.folders + pending.quarantine
        )
        sample_error = F.when(
            F.col(ERROR_COLUMN).isNotNull(), F.col(ERROR_COLUMN).dropFields("raw_text")
        )
        return ConstraintError(
            pending.table.name,
            *pending_df.agg(
                F.count("*"), F.count(ERROR_COLUMN), F.min(sample_error)
            ).first(),
        )

    def _scan_faults(self, table: Table, folders: list[str]) -> DataFrame:
        return self._scan(
            table.name, folders, f"{table.ddl}, {ERROR_COLUMN} {ERROR_SCHEMA}"
        )

    def _scan(
        self, name: str, folders: list[str], ddl: str, discover_partitions: bool = False
    ) -> DataFrame:
        root = f"{self.location}/{name}"
        read_options = (
            {"basePath": root}
            if discover_partitions and folders
            else {"recursiveFileLookup": True}
        )
        # For an empty table, scan the manifest folder: it always exists and contains no Parquet files.
        paths = [
            escape_glob(f"{root}/{folder}")
            for folder in folders or [ManifestStore.FOLDER]
        ]
        return (
            self.spark.read.schema(ddl)
            .options(**read_options, pathGlobFilter="*.parquet")
            .parquet(*paths)
        )

    def _existing(self, name: str) -> Manifest:
        manifest = self._manifests.latest(name)
        if manifest.declaration is None:
            raise MissingTableError(f"no table {name} in {self.location}")
        return manifest

    def _declared(self, table: Table) -> Manifest:
        if self.describe(table.name) != table:
            raise ValueError(
                f"table {table.name} is stored with another declaration; drop it first"
            )
        return self._existing(table.name)

    def _commit(self, table: Table, manifest: Manifest) -> None:
        self._manifests.publish(table.name, manifest)
        for session, location in list(_REGISTERED.items()):
            if (
                location == self.location
                and session.sparkContext is self.spark.sparkContext
            ):
                Warehouse(session, location)._refresh_views(table)

    def _refresh_views(self, table: Table) -> None:
        readers = {table.name: self.read}
        if table.partition_by:
            readers[f"{table.name}_by_{table.partition_column}"] = self.read_partitioned
        for view, read in readers.items():
            if self.exists(table.name):
                read(table).createOrReplaceTempView(view)
            else:
                self.spark.catalog.dropTempView(view)

    def _own_folders(self, table: Table) -> dict[str, ManagedFolder]:
        return _MANAGED_FOLDERS[f"{self.location}/{table.name}"]

    def _remove_own_folders(self, table: Table, keep: set[str]) -> None:
        managed_folders = self._own_folders(table)
        referenced_writes = {
            managed_folders[folder] for folder in keep & managed_folders.keys()
        }
        for folder in managed_folders.keys() - keep:
            write_folder = managed_folders.pop(folder)
            write_folder.remove(
                folder.removeprefix(write_folder.name)
                if write_folder in referenced_writes
                else ""
            )


def store_and_read(table: Table, df: DataFrame, *, arranged: bool = False) -> DataFrame:
    """Append ``df`` to an empty table in a temporary warehouse and read the table back."""
    warehouse = Warehouse.temporary(df.sparkSession, table)
    warehouse.append(table, df, arranged=arranged)
    return warehouse.read(table)
