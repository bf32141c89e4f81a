"""Nightly warehouse refresh that applies the change feeds instead of running a full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from reelmart.changes.replicas import Replica
from reelmart.jobs.refresh import RESULTS_TABLE
from reelmart.operators.grouping import (
    prepend_literal_columns,
    materialize_as_literal,
    union_by_name,
)
from reelmart.plans.star_schema import MARTS, build
from reelmart.quality.assertions import check_warehouse
from reelmart.session import run_in_parallel
from reelmart.sources.store import Transaction
from reelmart.sources.tables import CREDIT_CHANGES, FILM_ACTORS, FILM_CHANGES, FILMS
from reelmart.sources.warehouse import PRIVATE_SUFFIX, Warehouse

REPLICAS = {
    table.name: Replica(table, feed, table.name + PRIVATE_SUFFIX)
    for table, feed in [(FILMS, FILM_CHANGES), (FILM_ACTORS, CREDIT_CHANGES)]
}
STALE_MARTS = "stale_marts"
# Excluded from change detection because one new film or actor can shift these values for every other row.
RANK_COLUMNS = (
    "rank_in_release_year",
    "rating_quartile",
    "cohort_year_rank",
    "actor_productivity_rank",
)


def refresh_from_feeds(
    spark: SparkSession, feed_dir: str, warehouse_dir: str, database: str | None = None
) -> DataFrame:
    """Merge new feed files into a previously refreshed warehouse, rebuild affected marts and run quality checks.

    The merge commits the raw tables, the feed checkpoints and the list of stale marts atomically. If a build then
    fails, the previous marts stay readable and the next run rebuilds them. Returns one row per mart with counts
    of total rows, added and removed keys, changed rows and assertion failures.
    """
    warehouse = Warehouse(spark, warehouse_dir, database)
    store = warehouse.store
    with warehouse.snapshot():
        previous_marts = {name: warehouse.read(name) for name in MARTS}
        with warehouse.publishing(REPLICAS) as update:
            run_in_parallel(
                spark,
                lambda replica: _merge_feed(replica, update, feed_dir),
                REPLICAS.values(),
            )
            stale_marts = {
                name
                for name, mart in MARTS.items()
                if any(source.name in update.written for source in mart.sources)
            }
            update.notes[STALE_MARTS] = sorted(
                stale_marts.union(store.notes.get(STALE_MARTS, []))
            )
        build(warehouse, store.notes[STALE_MARTS])
        store.note(STALE_MARTS, [])
        warehouse.replace({RESULTS_TABLE: check_warehouse(warehouse).coalesce(1)})
        return materialize_as_literal(
            union_by_name(
                _describe_mart(warehouse, name, previous_marts[name]) for name in MARTS
            )
        )


def _merge_feed(replica: Replica, update: Transaction, feed_dir: str) -> None:
    """Merge one feed into its raw table, reinitializing the replica if a full load has replaced the table."""
    raw_table = replica.table.name
    metadata_key = f"{replica.name}_mirrors"
    if update.store.notes.get(metadata_key) != update.tables[raw_table].parts:
        update.replace(replica.name, replica.first_rows(update.read(raw_table)))
    if not replica.catch_up(update, feed_dir).isEmpty():
        update.replace(raw_table, replica.read(update).select(*replica.table.columns))
    update.notes[metadata_key] = update.tables[raw_table].parts


def _describe_mart(
    warehouse: Warehouse, name: str, previous_mart: DataFrame
) -> DataFrame:
    key = MARTS[name].layout.key
    values = struct(
        *[column for column in previous_mart.columns if column not in RANK_COLUMNS]
    )
    old = previous_mart.select(key, values.alias("old"))
    new = warehouse.read(name).select(key, values.alias("new"))
    counts = old.join(new, key, "full").selectExpr(
        "count(new) AS row_count",
        "count_if(old IS NULL) AS keys_added",
        "count_if(new IS NULL) AS keys_removed",
        "count_if(old <> new) AS rows_changed",
    )
    failures = (
        warehouse.read(RESULTS_TABLE)
        .filter(col("table_name") == name)
        .selectExpr("nvl(sum(failures), 0)")
    )
    return prepend_literal_columns(counts, mart_name=name).withColumn(
        "test_failures", failures.scalar()
    )
