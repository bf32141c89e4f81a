"""Seed an empty five-table catalog, enforcing all declared constraints and assigning new surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, when

from reelmart.operators.constraints import require_unique
from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.joins import join_lookup
from reelmart.operators.windows import SlicedWindow, running_sum
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.sources.store import TableStore, Transaction
from reelmart.sources.tables import (
    FOREIGN_KEYS,
    SOURCE_TABLES,
    Table,
    read_source_tables,
)

LEDGER_COLUMNS = [
    "old_id",
    "old_actor_id",
    "reason",
    "new_id",
    "new_film_id",
    "new_actor_id",
]


def seed(store: TableStore, source_dfs: Mapping[str, DataFrame]) -> None:
    """Atomically write the valid rows of all five tables. Seeding a store again is a no-op.

    Rows are rejected individually, for the first of `null_value`, `too_long`, `out_of_range` and `no_parent` that
    applies, and go unchanged to `refused_<table>`. Accepted rows get sequential ids from 1 in original id
    order, and foreign keys are remapped to match. `seeded_<table>` records the outcome for every row.
    """
    if all(f"seeded_{table.name}" in store.tables for table in SOURCE_TABLES):
        return
    if existing_tables := [
        table.name for table in SOURCE_TABLES if table.name in store.tables
    ]:
        raise ValueError(f"{store.root} already has {', '.join(existing_tables)}")
    with scratch_scope(store.spark), store.update() as txn:
        for tables in (
            [table for table in SOURCE_TABLES if table not in FOREIGN_KEYS],
            FOREIGN_KEYS,
        ):
            run_in_parallel(
                store.spark,
                lambda table: _seed_table(txn, table, source_dfs[table.name]),
                tables,
            )


def seed_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Seed a catalog from the tables in `data_dir` and report each row's new keys or rejection reason."""
    store = TableStore(spark, store_dir)
    seed(store, read_source_tables(spark, data_dir))
    ledgers = union_by_name(
        prepend_literal_columns(
            store.read(f"seeded_{table.name}"), table_name=table.name
        )
        for table in SOURCE_TABLES
    )
    return ledgers.select("table_name", *LEDGER_COLUMNS)


def _seed_table(txn: Transaction, table: Table, source_df: DataFrame) -> None:
    (first_key, *other_keys), parents = table.key, FOREIGN_KEYS.get(table, {})
    new_key_names = {name: f"new_{name}" for name in parents}
    df = source_df.distinct() if other_keys else source_df
    for name, parent in parents.items():
        accepted_parents = txn.read(f"seeded_{parent.name}").filter("reason IS NULL")
        df = join_lookup(
            df,
            accepted_parents.select("old_id", "new_id").toDF(name, new_key_names[name]),
            [name],
            "left",
        )
    df = materialize(df.withColumn("reason", _rejection_reason(table)))
    if not other_keys:
        require_unique(df.filter("reason IS NULL"), table.key, table.name)
        running_valid_count = running_sum(isnull("reason").cast("long"))
        df = materialize(
            SlicedWindow(df, [], [first_key]).apply(df, new_id=running_valid_count)
        )
        new_key_names[first_key] = "new_id"
    old_key_exprs = [
        f"{first_key} AS old_id",
        *(f"{name} AS old_{name}" for name in other_keys),
    ]
    new_key_exprs = [
        f"if(reason IS NULL, {name}, NULL) AS {name}" for name in new_key_names.values()
    ]
    rekeyed_exprs = [
        f"{new_key_names.get(name, name)} AS {name}" for name in table.columns
    ]
    outputs = {
        table.name: df.filter("reason IS NULL").selectExpr(*rekeyed_exprs),
        f"refused_{table.name}": df.filter("reason IS NOT NULL").select(
            *table.columns, "reason"
        ),
        f"seeded_{table.name}": df.selectExpr(*old_key_exprs, "reason", *new_key_exprs),
    }
    run_in_parallel(txn.spark, lambda name: txn.replace(name, outputs[name]), outputs)


def _rejection_reason(table: Table) -> Column:
    fields = table.fields
    violations = {
        "null_value": [isnull(field.name) for field in fields if field.required],
        "too_long": [
            length(field.name) > field.max_length
            for field in fields
            if field.max_length
        ],
        "out_of_range": [
            ~col(field.name).between(*field.bounds) for field in fields if field.bounds
        ],
        "no_parent": [
            isnotnull(name) & isnull(f"new_{name}")
            for name in FOREIGN_KEYS.get(table, {})
        ],
    }
    return coalesce(
        *[
            when(condition, reason)
            for reason, conditions in violations.items()
            for condition in conditions
        ]
    )
