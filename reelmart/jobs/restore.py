"""Restore archived text dumps of the source into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import run_in_parallel
from reelmart.sources.dated import DatePartitionedTable
from reelmart.sources.dumps import get_malformed_lines, parse_lines, get_valid_rows
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.sources.store import TableStore
from reelmart.sources.tables import DUMP_LINES, FILMS, SOURCE_TABLES

QUARANTINE = "quarantined_lines"


def restore_dumps(store: TableStore, lines: DataFrame) -> None:
    """Restore the five source tables from every dump in `lines`, partitioned by dump date.

    Malformed lines go to `quarantined_lines` with the reason. Restoring a dump again overwrites all its
    existing rows and leaves other dumps unchanged.
    """
    dates = [row.dump_date for row in lines.select("dump_date").distinct().collect()]
    with scratch_scope(store.spark), store.update() as txn:
        parsed = materialize(parse_lines(lines, SOURCE_TABLES))
        outputs = {
            DatePartitionedTable(table.name, "dump_date"): get_valid_rows(parsed, table)
            for table in SOURCE_TABLES
        }
        outputs[DatePartitionedTable(QUARANTINE, "dump_date")] = get_malformed_lines(
            parsed
        )
        run_in_parallel(
            store.spark,
            lambda table: table.replace_dates(txn, outputs[table], dates),
            outputs,
        )
    store.tidy()


def dump_restore(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restore all archived dumps and return the restored films table."""
    store = TableStore(spark, store_dir)
    restore_dumps(store, DUMP_LINES.read(spark, data_dir))
    return store.read(FILMS.name)
