"""Date-partitioned tables with per-partition overwrite and retention."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.sources.store import StoredTable, TableStore, Transaction, columns_ddl

PARTITION_COLUMN = "date"


@dataclass(frozen=True)
class DatePartitionedTable:
    name: str
    date_column: str

    def dates(self, store: TableStore | Transaction) -> list[date]:
        """Return the dates of non-empty partitions in ascending order."""
        return sorted(date.fromisoformat(label) for label in self._parts(store))

    def read_date(self, store: TableStore, partition_date: date) -> DataFrame:
        """Read a single date partition without listing or scanning the others."""
        return store.tables[self.name].read(store.spark, [partition_date.isoformat()])

    def replace_dates(
        self, txn: Transaction, df: DataFrame, dates: Collection[date] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and drop those in `dates` that have no rows in `df`."""
        folder = txn.new_folder(self.name)
        df.withColumn(PARTITION_COLUMN, col(self.date_column)).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(folder)
        labels_to_clear = {partition_date.isoformat() for partition_date in dates}
        partitions = {
            label: path
            for label, path in self._parts(txn).items()
            if label not in labels_to_clear
        }
        for entry in txn.store.files.names(folder):
            column, _, label = entry.partition("=")
            if column == PARTITION_COLUMN:
                partitions[label] = f"{folder}/{entry}"
        txn.written[self.name] = StoredTable(columns_ddl(df), partitions)

    def expire(self, txn: Transaction, retention_count: int) -> None:
        """Drop all but the latest `retention_count` partitions."""
        if retention_count < 1:
            raise ValueError("At least one date must be kept")
        retained_partitions = dict(sorted(self._parts(txn).items())[-retention_count:])
        txn.written[self.name] = replace(
            txn.tables[self.name], parts=retained_partitions
        )

    def _parts(self, store: TableStore | Transaction) -> dict[str, str]:
        return store.tables[self.name].parts if self.name in store.tables else {}
