"""Read feeds as file streams and run streaming queries that resume from checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelmart.sources.files import FileSystem
from reelmart.sources.scratch import scratch_scope
from reelmart.sources.store import TableStore, Transaction
from reelmart.sources.tables import Table


@dataclass(frozen=True)
class Pace:
    """The maximum number of files per micro-batch and the trigger interval.

    Without an `interval` (e.g. "1 minute"), a job processes all available data and then returns.
    """

    files_per_delivery: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_feed(
    spark: SparkSession, feed: Table, data_dir: str, trigger: Pace
) -> DataFrame:
    """Read the feed as a streaming DataFrame with its declared schema."""
    path = feed.path(data_dir)
    if FileSystem(spark).is_file(path):
        # The file source requires a directory or a glob, so match a single file with a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", trigger.files_per_delivery)
        .parquet(path)
    )


def run_streams(root: str, trigger: Pace, **writers: DataStreamWriter) -> None:
    """Run named streaming queries concurrently, checkpointing under `root`. If one fails, stop them all."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            active_queries.append(
                writer.trigger(**trigger_options).start(
                    checkpointLocation=f"{root}/_progress/{name}"
                )
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def for_each_micro_batch(
    stream: DataFrame,
    store: TableStore,
    trigger: Pace,
    batch_fn: Callable[[Transaction, DataFrame], object],
) -> None:
    """Commit one transaction per micro-batch. Spark may replay the last batch, so `batch_fn` must be idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.tidy()
        with scratch_scope(store.spark), store.update() as txn:
            batch_fn(txn, batch_df)

    run_streams(
        store.root, trigger, deliveries=stream.writeStream.foreachBatch(process_batch)
    )
