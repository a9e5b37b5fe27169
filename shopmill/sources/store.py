"""Versioned Parquet tables with atomic multi-table commits.

Spark writes every change to new folders under ``<root>/<table>/``. Each version is a small JSON
manifest under ``<root>/_versions/`` that lists the folders of each table. The manifest is written
last, so readers never see a partial commit, older versions stay readable and appends copy no data.

A store supports one writer at a time; a commit fails if its version number already exists.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shopmill.change import Change
from shopmill.schema import INCOMING_TABLES, TABLES, Table, with_descendants
from shopmill.session import create_literal_df, run_concurrently
from shopmill.sources import files
from shopmill.sources.scratch import new_output_folder

_VERSIONS_DIR = "_versions"

# When an append takes a table past this many folders, the smaller half are compacted into one.
_MAX_FOLDERS = 64


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version after this writer read the store."""


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and data folders."""

    ddl: str
    paths: Sequence[str] = ()


class Snapshot(Mapping[str, DataFrame]):
    """A point-in-time mapping of table name to DataFrame, read with the recorded schema.

    ``marks`` holds the progress markers that restartable jobs committed with this snapshot.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Mapping, marks: Mapping):
        self.spark = spark
        self.root = root
        self.tables: dict[str, TableFiles] = dict(tables)
        self.marks: dict[str, object] = dict(marks)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"there is no table {name} in {self.root}")
        table = self.tables[name]
        return self._read(table.ddl, table.paths)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def lasting_tables(self) -> list[str]:
        """Return the names of the persistent tables, which excludes the incoming tables."""
        incoming_names = {table.name for table in INCOMING_TABLES}
        return [name for name in self.tables if name not in incoming_names]

    def create_views(self) -> None:
        """Register each table as a temporary view for use in ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def folders(self, *names: str) -> list[str]:
        """Return the data folders of the given tables. Any write to them changes this list."""
        return [path for name in names for path in self.tables[name].paths]

    def size_in_bytes(self, *names: str) -> int:
        return sum(
            files.size_in_bytes(self.spark, path) for path in self.folders(*names)
        )

    def _read(self, ddl: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(*paths)


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which are not yet visible to others."""

    def create(self, *tables: Table) -> None:
        """Create empty tables, skipping any that already exist."""
        for table in tables:
            self.tables.setdefault(table.name, TableFiles(table.ddl))

    def truncate(self, *tables: Table) -> None:
        """Truncate tables, cascading to all tables that reference them. Keys restart at 1."""
        for name in with_descendants(table.name for table in tables):
            self.tables[name] = TableFiles(TABLES[name].ddl)

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists. Its data files are not deleted."""
        self.tables.pop(name, None)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, optionally partitioned by columns, and return the written table."""
        self.tables[name] = TableFiles(
            _schema_ddl(df), [self._write(name, df, partition_by)]
        )
        return self[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        table = self.tables.get(name) or TableFiles(_schema_ddl(df))
        path = self._write(name, _cast_to_schema(df, table.ddl))
        paths = [*table.paths, path]
        if len(paths) > _MAX_FOLDERS:
            paths.sort(key=partial(files.size_in_bytes, self.spark))
            half = len(paths) // 2
            paths[:half] = [self._write(name, self._read(table.ddl, paths[:half]))]
        self.tables[name] = replace(table, paths=paths)
        return self._read(table.ddl, [path])

    def apply(self, change: Change) -> None:
        """Write all tables in a change set concurrently."""
        writes = [
            *(partial(self.replace, name, df) for name, df in change.replace.items()),
            *(partial(self.append, name, df) for name, df in change.append.items()),
        ]
        run_concurrently(self.spark, writes)

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return path


class Store:
    """A folder of versioned tables.

    Tables not listed in a manifest are read in place from ``<root>/<table>.parquet``, falling back
    to the ``source`` snapshot. Those files are never modified.
    """

    def __init__(self, spark: SparkSession, root: str, source: Snapshot | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        root_entries = files.list_names(spark, self.root)
        self._unversioned = dict(source.tables) if source else {}
        for name, table in TABLES.items():
            if f"{name}.parquet" in root_entries:
                self._unversioned[name] = TableFiles(
                    table.ddl, [f"{self.root}/{name}.parquet"]
                )
        self.version = self._last_version() if _VERSIONS_DIR in root_entries else 0
        self.current = self.at_version(self.version)
        self._moving_on = Lock()

    def at_version(self, version: int) -> Snapshot:
        """Return the snapshot at a version. Version 0 is the state before the first commit."""
        if version == 0:
            return Snapshot(self.spark, self.root, self._unversioned, {})
        manifest = json.loads(files.read_text(self.spark, self._version_path(version)))
        tables = {
            name: _parse_table_files(entry)
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, self.root, self._unversioned | tables, manifest["marks"]
        )

    @contextmanager
    def transaction(self, job: str) -> Iterator[Transaction]:
        """Yield a transaction and commit it as the next version, unless the block raises.

        Raises ``ConcurrentWriteError`` if another writer, in this process or another, has committed
        since the transaction began.
        """
        with self._moving_on:
            base_version = self.version
            txn = Transaction(
                self.spark, self.root, self.current.tables, self.current.marks
            )
        yield txn
        # Incoming tables are per-run inputs, so they are left out of the manifest.
        tables = {name: asdict(txn.tables[name]) for name in txn.lasting_tables()}
        manifest_json = json.dumps(
            {"job": job, "tables": tables, "marks": txn.marks}, indent=1
        )
        with self._moving_on:
            try:
                files.publish_text(
                    self.spark, self._version_path(base_version + 1), manifest_json
                )
            except FileExistsError as exc:
                raise ConcurrentWriteError(
                    f"{self.root} changed while {job} was running"
                ) from exc
            self.version = base_version + 1
            self.current = Snapshot(self.spark, self.root, txn.tables, txn.marks)

    def commit(self, job: str, change: Change) -> Snapshot:
        """Commit a change set as the next version and return the new snapshot."""
        with self.transaction(job) as txn:
            txn.apply(change)
        return self.current

    def _version_path(self, version: int) -> str:
        return f"{self.root}/{_VERSIONS_DIR}/{version:010d}.json"

    def _last_version(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/{_VERSIONS_DIR}")
        versions = [
            name.removesuffix(".json") for name in names if name.endswith(".json")
        ]
        return max(map(int, versions), default=0)


def read_shop(spark: SparkSession, folder: str) -> Snapshot:
    """Read a folder's tables from the latest store version or plain ``<table>.parquet`` files."""
    return Store(spark, folder).current


def open_output_store(spark: SparkSession, out_dir: str | None = None) -> Store:
    """Open the store in ``out_dir``, defaulting to an empty one in the session's shared folder."""
    return Store(spark, out_dir or new_output_folder(spark))


def open_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Store:
    """Open a store like ``open_output_store``, but read missing tables from ``data_dir``."""
    return Store(spark, out_dir or new_output_folder(spark), read_shop(spark, data_dir))


def _parse_table_files(entry: Mapping) -> TableFiles:
    if entry.get("patch"):
        raise ValueError(
            "this version has patches from release 0.1; copy the store with that one"
        )
    return TableFiles(entry["ddl"], entry["paths"])


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def _cast_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    if _schema_ddl(df) == ddl:
        return df
    return df.select(
        [col(field.name).cast(field.dataType) for field in StructType.fromDDL(ddl)]
    )
