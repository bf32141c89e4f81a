"""Archive nightly film snapshots, partitioned by date, with count-based retention."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from reelmart.functions.columns import fill_null
from reelmart.sources.dated import DatePartitionedTable
from reelmart.sources.store import TableStore
from reelmart.sources.tables import FILM_SNAPSHOTS

log = logging.getLogger(__name__)

ARCHIVE = DatePartitionedTable(FILM_SNAPSHOTS.name, "snapshot_date")


def archive_nights(store: TableStore, snapshots: DataFrame) -> None:
    """Deduplicate `snapshots` and overwrite the matching date partitions, leaving other partitions unchanged."""
    with store.update() as txn:
        ARCHIVE.replace_dates(txn, snapshots.distinct())


def expire_nights(store: TableStore, keep: int) -> list[str]:
    """Drop all but the latest `keep` date partitions from the archive.

    A run deletes only the directories it wrote. Expired directories from earlier runs are logged and
    returned, for the storage lifecycle tooling to delete.
    """
    with store.update() as txn:
        ARCHIVE.expire(txn, keep)
    store.tidy()
    expired_dirs = store.unused_folders()
    for path in expired_dirs:
        log.warning("Expired and safe to remove: %s", path)
    return expired_dirs


def snapshot_archive(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, keep: int = 3
) -> DataFrame:
    """Archive all snapshots, apply retention, and report row counts and retention status per date.

    The latest partition is rewritten at the end, since its snapshot may have been retried in the meantime.
    """
    store = TableStore(spark, store_dir)
    archive_nights(store, FILM_SNAPSHOTS.read(spark, data_dir))
    snapshots = FILM_SNAPSHOTS.read(spark, data_dir)
    for latest_date in ARCHIVE.dates(store)[-1:]:
        archive_nights(store, snapshots.filter(col("snapshot_date") == latest_date))
    expire_nights(store, keep)

    received_counts = snapshots.groupBy("snapshot_date").agg(
        count("*").alias("rows_received"),
        count_distinct("film_id").alias("rows_written"),
    )
    stored_counts = store.read(ARCHIVE.name).groupBy("snapshot_date").count()
    return received_counts.join(stored_counts, "snapshot_date", "left").select(
        *received_counts.columns,
        isnotnull("count").alias("kept"),
        fill_null("count", 0).alias("rows_stored"),
    )
