"""Streaming ingestion: land changes in date partitions, and cast or quarantine film intake records."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from secrets import randbits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from reelmart.functions.times import utc_day
from reelmart.operators.constraints import faulty_columns, cast_to_field_type
from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.pruning import build_key_range_filter
from reelmart.sources.store import SMALL_PAGE_OPTIONS, TableStore, columns_ddl
from reelmart.sources.tables import FILM_CHANGES, FILM_FIELDS, FILM_INTAKE
from reelmart.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    for_each_micro_batch,
    read_feed,
    run_streams,
)


class ChangeLog:
    """A deduplicated log of a stream's changes, partitioned by the UTC date of `changed_at`.

    Duplicates can arrive weeks later, so no watermark could bound a deduplication state store.
    However, duplicates share a date and id, and files are sorted by id, so each micro-batch is checked
    against only the Parquet pages that cover its id ranges, in the partitions it touches.
    """

    def __init__(self, store: TableStore, stream: DataFrame) -> None:
        self.folder = f"{store.root}/change_log"
        self._store = store
        self._columns = f"{columns_ddl(stream)}, change_date date"

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for the given days, or the whole log if `days` is None."""
        paths = (
            [self.folder]
            if days is None
            else [f"{self.folder}/change_date={day}" for day in sorted(set(days))]
        )
        existing_paths = [path for path in paths if self._store.files.exists(path)]
        options = {"basePath": self.folder} if existing_paths else {}
        return (
            self._store.spark.read.schema(self._columns)
            .options(**options)
            .parquet(*existing_paths)
        )

    def land(self, batch_df: DataFrame) -> None:
        """Deduplicate the micro-batch and append the changes that are not already in the log."""
        dated_df = batch_df.withColumn("change_date", utc_day("changed_at"))
        days = dated_df.agg(collect_set("change_date")).first()[0]
        existing_df = self.read(days).filter(
            build_key_range_filter(batch_df, "change_id")
        )
        new_df = (
            dated_df.distinct()
            .join(existing_df, "change_id", "left_anti")
            .select(*dated_df.columns)
        )
        sorted_df = new_df.hint("rebalance", "change_date").sortWithinPartitions(
            "change_date", "change_id"
        )
        # Use a unique attempt id so this write cannot commit files left behind by a killed write.
        writer = sorted_df.write.options(**SMALL_PAGE_OPTIONS).option(
            "mapreduce.job.application.attempt.id", randbits(30)
        )
        writer.partitionBy("change_date").parquet(self.folder, mode="append")


def stream_change_landing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the film change feed into a date-partitioned log, and return the full log."""
    store = TableStore(spark, store_dir)
    changes = read_feed(spark, FILM_CHANGES, data_dir, pace)
    change_log = ChangeLog(store, changes)
    for_each_micro_batch(
        changes, store, pace, lambda _txn, batch_df: change_log.land(batch_df)
    )
    return change_log.read()


def stream_intake_quarantine(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate each film intake record independently, and return each record's destination.

    Valid rows are cast to the films column types and written to `accepted`. Invalid rows are written to
    `quarantine` unchanged, with their `faulty_columns`. Spark's file sink writes each row exactly once.
    """
    root = TableStore(spark, store_dir).root
    validated_df = read_feed(spark, FILM_INTAKE, data_dir, pace).withColumn(
        "faulty_columns", faulty_columns(FILM_FIELDS)
    )
    valid_df = validated_df.filter("faulty_columns IS NULL").drop("faulty_columns")
    outputs = {
        "accepted": valid_df.withColumns(
            {field.name: cast_to_field_type(field) for field in FILM_FIELDS}
        ),
        "quarantine": validated_df.filter("faulty_columns IS NOT NULL"),
    }
    sinks = {
        name: df.writeStream.format("parquet").option("path", f"{root}/{name}")
        for name, df in outputs.items()
    }
    run_streams(root, pace, **sinks)
    written_df = union_by_name(
        prepend_literal_columns(
            spark.read.schema(df.schema).parquet(f"{root}/{name}"), destination=name
        )
        for name, df in outputs.items()
    )
    return written_df.select("intake_id", "destination", "faulty_columns")
