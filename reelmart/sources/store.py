"""Parquet tables with atomic commits.

Plain Parquet has no transactions: `mode("overwrite")` deletes the old data before the new data is written.
Instead, each write goes to a new folder, and a small numbered JSON commit file, written last, maps
each table to its folders:

    <root>/films/v3f9c.../part-00000.parquet
    <root>/_commits/00000007.json

A store supports one writer application at a time and any number of readers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import run_in_parallel
from reelmart.sources.files import FileSystem
from reelmart.sources.scratch import new_scratch_path, writer_without_success_marker

FULL_TABLE_PART = "whole"
# Small Parquet pages let filters on a sorted table skip most of the data.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2048}
COMPRESSION = "zstd"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the DDL schema, data folders by label, and an optional `CLUSTERED BY` clause."""

    columns: str
    parts: dict[str, str]
    clustering: str = ""

    def read(
        self, spark: SparkSession, labels: Iterable[str] | None = None
    ) -> DataFrame:
        folders = [
            self.parts[label] for label in (self.parts if labels is None else labels)
        ]
        return spark.read.schema(self.columns).parquet(*folders)


class TableStore:
    """Named tables under one root folder, with metadata such as job progress in `notes`.

    If `root` is omitted, the store uses a new folder under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.files = FileSystem(spark)
        self.root = self.files.absolute(str(root or new_scratch_path(spark, "store")))
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        self._number = 0
        self._committed_folders: set[str] = set()
        self._lock = RLock()
        self.reload()

    def reload(self) -> None:
        """Load the latest commit, using exponential search to avoid a directory listing."""
        with self._lock:
            loaded_commit, step = self._number, 1
            while step:
                if self.files.exists(self._commit_path(self._number + step)):
                    self._number += step
                    step *= 2
                else:
                    step //= 2
            if self._number != loaded_commit:
                state = json.loads(
                    self.files.read_text(self._commit_path(self._number))
                )
                self.tables = {
                    name: StoredTable(**table)
                    for name, table in state["tables"].items()
                }
                self.notes = state["notes"]

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or rolls back if the block raises."""
        txn = Transaction(self)
        try:
            yield txn
        except BaseException:
            for folder in txn.folders:
                self.files.discard(folder)
            raise
        if txn.written or txn.notes:
            self._commit(txn)

    def start_with(self, initializers: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Create each missing table from the DataFrame returned by its initializer."""
        missing_tables = [name for name in initializers if name not in self.tables]
        with self.update() as txn:
            run_in_parallel(
                self.spark,
                lambda name: txn.replace(name, initializers[name]()),
                missing_tables,
            )

    def note(self, key: str, value: Any) -> None:
        """Persist a JSON-serializable metadata value across application runs."""
        with self.update() as txn:
            txn.notes[key] = value

    def tidy(
        self, names: Iterable[str] | None = None, spare: Iterable[str] = ()
    ) -> None:
        """Delete this run's superseded folders for the named tables (all by default), except those in `spare`."""
        with self._lock:
            table_prefixes = tuple(
                f"{self.root}/{name}/"
                for name in (self.tables if names is None else names)
            )
            candidates = [
                folder
                for folder in self._committed_folders.difference(spare)
                if folder.startswith(table_prefixes)
            ]
            for folder in self._unused(candidates):
                self.files.discard(folder)
                self._committed_folders.discard(folder)

    def unused_folders(self) -> list[str]:
        """List superseded folders from all runs, for storage lifecycle tooling to delete between runs."""
        return self._unused(
            f"{self.root}/{name}/{version}"
            for name in self.tables
            for version in self.files.names(f"{self.root}/{name}")
        )

    def _unused(self, versions: Iterable[str]) -> list[str]:
        """Return unreferenced version folders, plus dropped date partitions in partially referenced versions."""
        referenced = {
            path for table in self.tables.values() for path in table.parts.values()
        }
        partially_referenced = {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for version in versions:
            if version in partially_referenced:
                candidates += [
                    f"{version}/{entry}"
                    for entry in self.files.names(version)
                    if "=" in entry
                ]
            else:
                candidates.append(version)
        return sorted(set(candidates) - referenced)

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/_commits/{commit_number:08d}.json"

    def _commit(self, txn: Transaction) -> None:
        with self._lock:
            tables = txn.tables
            notes = {**self.notes, **txn.notes}
            state = {
                "tables": {name: asdict(table) for name, table in tables.items()},
                "notes": notes,
            }
            self.files.create_text(
                self._commit_path(self._number + 1), json.dumps(state, indent=1)
            )
            self._number += 1
            self.tables, self.notes = tables, notes
            self._committed_folders.update(txn.folders)


class Transaction:
    """Uncommitted writes, visible only within this transaction. Threads may write different tables concurrently."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.spark = store.spark
        self.written: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        self.folders: list[str] = []

    @property
    def tables(self) -> dict[str, StoredTable]:
        return {**self.store.tables, **self.written}

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    def new_folder(self, name: str) -> str:
        if not re.fullmatch(r"[a-z0-9][a-z0-9_]*", name):
            raise ValueError(
                f"A table name takes lower-case letters, digits and underscores: {name!r}"
            )
        folder = self.store.files.fresh_folder(f"{self.store.root}/{name}/v")
        self.folders.append(folder)
        return folder

    def write(
        self, name: str, df: DataFrame, label: str = FULL_TABLE_PART
    ) -> StoredTable:
        """Stage `df` in a new folder under the table, without adding it to the table metadata."""
        folder = self.new_folder(name)
        writer_without_success_marker(df).options(**SMALL_PAGE_OPTIONS).parquet(
            folder, compression=COMPRESSION
        )
        return StoredTable(columns_ddl(df), {label: folder})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`. Returns the rows, read back from storage."""
        self.written[name] = self.write(name, df)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating it if needed. Returns the appended rows, read back from storage."""
        existing_parts = self.tables[name].parts if name in self.tables else {}
        appended = self.write(name, df, f"append-{len(existing_parts)}")
        self.written[name] = StoredTable(
            appended.columns, {**existing_parts, **appended.parts}
        )
        return appended.read(self.spark)

    def link(self, name: str, schema_ddl: str, path: str) -> None:
        """Register existing files as an external table. The files are never copied, modified or deleted."""
        if not self.store.files.exists(path):
            raise FileNotFoundError(path)
        self.written[name] = StoredTable(
            schema_ddl, {FULL_TABLE_PART: self.store.files.absolute(path)}
        )


def columns_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
