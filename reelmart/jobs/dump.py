"""Export source tables as a dated SQL text dump that drops, recreates and reloads them when replayed.

A dump is the concatenation of its files in path order. The SQL statements go in separate small files,
and tasks write the data files that sort between them without a shuffle:

    date=2025-03-10/0-schema/0.sql
    date=2025-03-10/1-films/0.sql, part-00000-....txt, ..., z.sql
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.ranking import with_row_number
from reelmart.session import run_in_parallel
from reelmart.sources.dumps import (
    COPY_END_MARKER,
    format_copy_header,
    format_data_line,
    format_schema_ddl,
)
from reelmart.sources.scratch import materialize, writer_without_success_marker
from reelmart.sources.store import StoredTable, TableStore
from reelmart.sources.tables import SOURCE_TABLES, get_source_table

DUMPS = "dumps"
ALL_TABLES = tuple(table.name for table in SOURCE_TABLES)


def export_dump(store: TableStore, tables: Mapping[str, DataFrame], day: date) -> str:
    """Write the given source tables as the dump for `day` and return its directory.

    An existing dump for `day` is replaced only on completion. Unknown table names are rejected before any write.
    """
    table_defs = [get_source_table(name) for name in tables]
    with store.update() as txn:
        dump_dir = f"{txn.new_folder(DUMPS)}/date={day}"
        store.files.create_text(
            f"{dump_dir}/0-schema/0.sql", format_schema_ddl(table_defs)
        )

        def write_copy_block(name: str) -> None:
            table = get_source_table(name)
            block_dir = f"{dump_dir}/1-{name}"
            writer_without_success_marker(
                tables[name].to(table.schema).select(format_data_line(table))
            ).text(block_dir)
            store.files.create_text(
                f"{block_dir}/0.sql", f"{format_copy_header(table)}\n"
            )
            store.files.create_text(f"{block_dir}/z.sql", f"{COPY_END_MARKER}\n")

        run_in_parallel(store.spark, write_copy_block, tables)
        existing_parts = store.tables[DUMPS].parts if DUMPS in store.tables else {}
        txn.written[DUMPS] = StoredTable(
            "value string", {**existing_parts, day.isoformat(): dump_dir}
        )
    store.tidy([DUMPS])
    return dump_dir


def read_dump(store: TableStore, day: date) -> DataFrame:
    """Read the dump for `day` as numbered lines, in the schema that `restore_dumps` expects."""
    raw_lines = _lines(store.spark, store.tables[DUMPS].parts[day.isoformat()])
    metadata_cols = ["_metadata.file_path", "_metadata.file_block_start"]
    indexed_lines = materialize(
        raw_lines.select(
            "value", *metadata_cols, monotonically_increasing_id().alias("place")
        )
    )
    lines = with_row_number(
        indexed_lines, "line_id", ["file_path", "file_block_start", "place"]
    )
    return lines.select(
        "line_id", lit(day).alias("dump_date"), col("value").alias("line_text")
    )


def dump_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tables: Sequence[str] = ALL_TABLES,
    day: date = date(2025, 3, 10),
) -> DataFrame:
    """Dump the given source tables, then read back and return the data lines."""
    source_dfs = {name: get_source_table(name).read(spark, data_dir) for name in tables}
    dump_dir = export_dump(TableStore(spark, store_dir), source_dfs, day)
    blocks = (
        prepend_literal_columns(
            _lines(spark, f"{dump_dir}/1-{name}", "part-*"), table_name=name
        )
        for name in source_dfs
    )
    return union_by_name(blocks).withColumnRenamed("value", "line_text")


def _lines(spark: SparkSession, path: str, glob_pattern: str = "*") -> DataFrame:
    return spark.read.text(
        path, lineSep="\n", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
