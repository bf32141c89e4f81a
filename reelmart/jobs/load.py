"""Replace the warehouse's raw tables with a snapshot of the source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from reelmart.operators.constraints import with_dangling_keys
from reelmart.operators.grouping import (
    prepend_literal_columns,
    materialize_as_literal,
    union_by_name,
)
from reelmart.operators.profile import count_differences
from reelmart.sources.tables import FOREIGN_KEYS, SOURCE_TABLES, Table
from reelmart.sources.warehouse import Warehouse


def load(warehouse: Warehouse, source: Mapping[str, DataFrame]) -> None:
    """Atomically overwrite the five raw tables with unmodified source copies, so that deletes propagate."""
    warehouse.replace(
        {table.name: source[table.name].to(table.schema) for table in SOURCE_TABLES}
    )


def describe_load(
    warehouse: Warehouse, previous_snapshot: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each raw table's orphan rows and the rows added and removed since `previous_snapshot`.

    Source tables are copied one at a time, so some links may reference a missing film or actor. These are
    loaded normally and counted in `orphan_rows`. The report is materialized so that it outlives the snapshot.
    """

    def describe_table(table: Table) -> DataFrame:
        diff_counts = count_differences(
            previous_snapshot.get(table.name), warehouse.read(table.name)
        )
        return prepend_literal_columns(diff_counts, table_name=table.name).withColumn(
            "orphan_rows", _count_orphan_rows(warehouse, table)
        )

    return materialize_as_literal(union_by_name(map(describe_table, SOURCE_TABLES)))


def _count_orphan_rows(warehouse: Warehouse, table: Table) -> Column:
    if table not in FOREIGN_KEYS:
        return lit(0).cast("long")
    parents = {
        name: warehouse.read(parent.name)
        for name, parent in FOREIGN_KEYS[table].items()
    }
    return (
        with_dangling_keys(warehouse.read(table.name), parents)
        .agg(count("dangling_keys"))
        .scalar()
    )
