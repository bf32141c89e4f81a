"""Publish stored tables and views by name to a database in the Spark catalog."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.text import sql_literal
from reelmart.operators.constraints import require_unique
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import new_scratch_path, writer_without_success_marker
from reelmart.sources.store import (
    COMPRESSION,
    SMALL_PAGE_OPTIONS,
    FULL_TABLE_PART,
    StoredTable,
    TableStore,
    Transaction,
    columns_ddl,
)
from reelmart.sources.tables import Table

# Measured on the raw tables' files. One task groups and sorts each bucket, which is about 10x larger in memory.
BYTES_PER_BUCKET = 32 << 20
MAX_BUCKETS = 1 << 16
# Suffix for a job's internal state tables, which live in the warehouse's store but are not published.
PRIVATE_SUFFIX = "__state"


@dataclass(frozen=True)
class Layout:
    """Bucketing and sort order that optimize a table for lookups.

    Rows are hash-bucketed by their unique `key`, so a key lookup opens one file and a join on the key
    needs no shuffle. Each file is sorted by `lookups`, so filters on those columns skip row groups
    and pages. Unlike partitioning by value, this stays balanced when the data is skewed. A table
    without `lookups` is assumed to be small and is not bucketed.
    """

    key: str
    lookups: Sequence[str] = ()


class Warehouse:
    """Publishes each table as a view, which is repointed at the new files when the table is replaced.

    Readers therefore see either the old rows or the new ones, and dependent views stay valid. The old
    files are retained until the table is published again, so in-flight reads can finish. All state
    lives in the root directory: reopening it restores the catalog entries, with or without a metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.store = TableStore(spark, root)
        self.database = database or f"reelmart_{_digest(self.store.root)}"
        self._versions: dict[str, str] = {}
        self._recent_folders: dict[str, list[str]] = {}
        self._snapshots = 0
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_literal(self.store.root)}"
        )
        self._expose(
            [name for name in self.store.tables if not name.endswith(PRIVATE_SUFFIX)]
        )
        self._create_views(self.views)

    @property
    def views(self) -> dict[str, str]:
        return self.store.notes.get("views", {})

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    @contextmanager
    def snapshot(self) -> Iterator[dict[str, DataFrame]]:
        """Yield a snapshot of the stored tables that stays readable within the block, even if they are replaced."""
        self._snapshots += 1
        try:
            yield {name: self.store.read(name) for name in self.store.tables}
        finally:
            self._snapshots -= 1
            self._tidy()

    def link(self, tables: Iterable[Table], data_dir: str) -> None:
        """Publish tables that have already landed in `data_dir`, without copying them."""
        with self.store.update() as txn:
            for table in tables:
                txn.link(table.name, table.schema.toDDL(), table.path(data_dir))
        for name in txn.written.keys() & self._versions.keys():
            self.spark.catalog.refreshTable(self._versions[name])
        self._expose(txn.written)

    @contextmanager
    def publishing(self, names: Collection[str]) -> Iterator[Transaction]:
        """Yield a transaction and, once it commits, publish the tables in `names` that it replaced."""
        with self.store.update() as txn:
            yield txn
        self._expose([name for name in names if name in txn.written])

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace all the given tables, writing each DataFrame as is."""
        with self.publishing(tables) as txn:
            run_in_parallel(
                self.spark, lambda name: txn.replace(name, tables[name]), tables
            )

    def publish_views(self, views: Mapping[str, str]) -> None:
        """Publish queries as views in the given order. `{name}` in a query resolves to a warehouse table or view."""
        self._create_views(views)
        self.store.note("views", {**self.views, **views})

    def publish_table(
        self, name: str, df: DataFrame, layout: Layout, buckets: int = 1
    ) -> None:
        """Write a table with the given layout and validate key uniqueness on the written rows before publishing."""
        with self.store.update() as txn:
            if layout.lookups:
                self._write_bucketed(txn, name, df, layout, buckets)
            else:
                require_unique(txn.replace(name, df), [layout.key], name)
        self._expose([name])

    def buckets_for(self, names: Iterable[str]) -> int:
        """Return a power-of-two bucket count based on the named input tables' size and the cluster's parallelism."""
        paths = [
            path for name in names for path in self.store.tables[name].parts.values()
        ]
        buckets_by_size = sum(map(self.store.files.size, paths)) // BYTES_PER_BUCKET
        target_buckets = max(
            buckets_by_size, self.spark.sparkContext.defaultParallelism
        )
        return min(1 << (target_buckets - 1).bit_length(), MAX_BUCKETS)

    def in_buckets(
        self, df: DataFrame, key: str, buckets: int, path: str | None = None
    ) -> DataFrame:
        """Materialize `df` as a scratch table bucketed by `key`, and read it back with its bucketing metadata."""
        path = path or new_scratch_path(self.spark, "buckets")
        name = f"{self.database}.scratch__{_digest(path)}"
        writer = writer_without_success_marker(df.repartition(buckets, key)).bucketBy(
            buckets, key
        )
        writer.saveAsTable(name, format="parquet", path=path, compression=COMPRESSION)
        return self._read_and_unlist(name)

    def read_buckets(
        self, path: str, schema_ddl: str, key: str, buckets: int
    ) -> DataFrame:
        """Read a directory written by `in_buckets`, in this Spark application or an earlier one."""
        name = f"{self.database}.scratch__{_digest(path)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION {sql_literal(path)}"
        )
        return self._read_and_unlist(name)

    def _read_and_unlist(self, name: str) -> DataFrame:
        df = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return df

    def _write_bucketed(
        self, txn: Transaction, name: str, df: DataFrame, layout: Layout, buckets: int
    ) -> None:
        path = txn.new_folder(name)
        clustering = f"CLUSTERED BY ({layout.key}) SORTED BY ({', '.join(layout.lookups)}) INTO {buckets} BUCKETS"
        stored_table = StoredTable(columns_ddl(df), {FULL_TABLE_PART: path}, clustering)
        versioned_name = self._version_name(name, stored_table)
        (
            writer_without_success_marker(df.repartition(buckets, layout.key))
            .bucketBy(buckets, layout.key)
            .sortBy(*layout.lookups)
            .options(**SMALL_PAGE_OPTIONS)
            .saveAsTable(
                versioned_name, format="parquet", path=path, compression=COMPRESSION
            )
        )
        try:
            require_unique(self.spark.table(versioned_name), [layout.key], name)
        except Exception:
            self.spark.sql(f"DROP TABLE {versioned_name}")
            raise
        txn.written[name] = stored_table

    def _expose(self, names: Collection[str]) -> None:
        """Point each table's view at its committed files. The tables are external, so a drop keeps the files."""
        for name in names:
            stored_table = self.store.tables[name]
            versioned_name = self._version_name(name, stored_table)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {versioned_name} ({stored_table.columns}) USING parquet "
                f"{stored_table.clustering} LOCATION {sql_literal(stored_table.parts[FULL_TABLE_PART])}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM {versioned_name}"
            )
            if self._versions.get(name, versioned_name) != versioned_name:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._versions[name]}")
            self._versions[name] = versioned_name
            self._recent_folders[name] = [
                *self._recent_folders.get(name, [])[-1:],
                stored_table.parts[FULL_TABLE_PART],
            ]
        self._tidy(names)

    def _tidy(self, names: Collection[str] | None = None) -> None:
        if not self._snapshots:
            self.store.tidy(names, spare=chain(*self._recent_folders.values()))

    def _create_views(self, views: Mapping[str, str]) -> None:
        qualified_names = {
            name: f"{self.database}.{name}"
            for name in (*self.store.tables, *self.views, *views)
        }
        for name, query in views.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_names[name]} AS {query.format_map(qualified_names)}"
            )

    def _version_name(self, name: str, stored_table: StoredTable) -> str:
        return f"{self.database}.{name}__{_digest(stored_table.parts[FULL_TABLE_PART])}"


def _digest(path: str) -> str:
    return sha256(path.encode()).hexdigest()[:12]
