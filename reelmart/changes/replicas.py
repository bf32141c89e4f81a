"""Replicas of source tables, kept in sync through change feeds instead of full reloads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelmart.operators.grouping import get_latest_per_key
from reelmart.operators.pruning import build_key_range_filter
from reelmart.sources.keyed import KeyedTable
from reelmart.sources.store import TableStore, Transaction
from reelmart.sources.tables import (
    CREDIT_CHANGES,
    FILM_ACTORS,
    FILM_CHANGES,
    FILMS,
    Table,
)


def is_delete() -> Column:
    """Return whether a change is a delete. All other operations upsert the full row."""
    return col("op") == "delete"


@dataclass(frozen=True)
class Replica:
    """A CDC replica that keeps the change with the highest `change_id` per key, regardless of arrival order.

    Each row records its last applied change, and deleted rows are retained as tombstones, so a late
    or replayed change cannot overwrite a newer one or restore a deleted row.
    """

    table: Table
    feed: Table
    name: str

    @property
    def _stored(self) -> KeyedTable:
        return KeyedTable(self.name, self.table.key)

    def first_rows(self, snapshot: DataFrame) -> DataFrame:
        """Build the replica's initial rows from the snapshot at which the feed starts."""
        return self._stored.in_key_order(
            snapshot.selectExpr(
                "*", "bigint(NULL) AS last_change_id", "false AS deleted"
            )
        )

    def read(
        self, store: TableStore | Transaction, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Read the current rows matching `key_filter`. `last_change_id` is null if a row has never changed."""
        return (
            self._stored.read(store, key_filter).filter("NOT deleted").drop("deleted")
        )

    def apply(self, update: Transaction, changes: DataFrame) -> DataFrame:
        """Merge changes, which may be out of order. Return the applied rows with a `deleted` flag."""
        key_columns = self.table.key
        incoming = changes.select(
            *self.table.columns,
            col("change_id").alias("last_change_id"),
            is_delete().alias("deleted"),
        )
        latest_changes = get_latest_per_key(
            incoming, key_columns, "last_change_id"
        ).alias("offered")
        key_condition = " AND ".join(
            f"offered.{name} = stored.{name}" for name in key_columns
        )
        is_outdated = expr(
            f"{key_condition} AND stored.last_change_id >= offered.last_change_id"
        )
        # Filter the stored rows first so a small batch can be broadcast, which avoids shuffling the table.
        stored_in_range = self._stored.read(
            update, build_key_range_filter(changes, key_columns[0])
        )
        stored_matches = stored_in_range.join(
            latest_changes, list(key_columns), "left_semi"
        ).alias("stored")
        return self._stored.patch(
            update, latest_changes.join(stored_matches, is_outdated, "left_anti")
        )

    def catch_up(self, update: Transaction, feed_dir: str) -> DataFrame:
        """Apply unprocessed feed files and checkpoint them in the same transaction.

        Progress is tracked by file rather than timestamp, so files are merged regardless of arrival time or content.
        """
        checkpoint_key = f"{self.feed.name}_merged_files"
        current_versions = update.store.files.versions(self.feed.path(feed_dir))
        merged_versions = update.store.notes.get(checkpoint_key, {})
        pending_files = [
            file
            for file, version in current_versions.items()
            if merged_versions.get(file) != version
        ]
        if pending_files:
            update.notes[checkpoint_key] = current_versions
        return self.apply(
            update, update.spark.read.schema(self.feed.schema).parquet(*pending_files)
        )


FILM_REPLICA = Replica(FILMS, FILM_CHANGES, FILMS.name)
CREDIT_REPLICA = Replica(FILM_ACTORS, CREDIT_CHANGES, FILM_ACTORS.name)


def merge_film_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Merge new change feed files into the film replica. `feed_dir` defaults to `data_dir`."""
    return _merge_replica(
        FILM_REPLICA, TableStore(spark, store_dir), data_dir, feed_dir or data_dir
    )


def merge_credit_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Merge new change feed files into the credit replica. `feed_dir` defaults to `data_dir`."""
    return _merge_replica(
        CREDIT_REPLICA, TableStore(spark, store_dir), data_dir, feed_dir or data_dir
    )


def _merge_replica(
    replica: Replica, store: TableStore, data_dir: str, feed_dir: str
) -> DataFrame:
    store.start_with(
        {
            replica.name: lambda: replica.first_rows(
                replica.table.read(store.spark, data_dir)
            )
        }
    )
    with store.update() as update:
        replica.catch_up(update, feed_dir)
    store.tidy()
    return replica.read(store)
