"""Validate incoming films and credits against table constraints and insert each batch atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from reelmart.operators.constraints import (
    faulty_columns,
    cast_to_field_type,
    validate_batches,
)
from reelmart.operators.joins import join_lookup
from reelmart.operators.ranking import with_row_number
from reelmart.operators.windows import SlicedWindow, running_sum
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.sources.store import TableStore
from reelmart.sources.tables import (
    CREDIT_INTAKE,
    FILM_ACTORS,
    FILM_FIELDS,
    FILM_INTAKE,
    FILMS,
    FOREIGN_KEYS,
)

REJECTED_FILMS = "refused_films"
REJECTED_CREDITS = "refused_credits"
FILM_BATCHES = "film_batches"
CREDIT_BATCHES = "credit_batches"


def insert_films(store: TableStore, incoming: DataFrame) -> None:
    """Cast incoming string rows to the film schema and append the valid batches to the films table.

    New films get consecutive ids in `intake_id` order, starting after the highest existing id. The invalid
    rows of rejected batches go to `refused_films` unchanged, with their `faulty_columns`. Each batch is
    processed once, so resubmitting it is a no-op.
    """
    incoming = _get_unprocessed_batches(store, FILM_BATCHES, incoming)
    if incoming is None:
        return
    with store.update() as txn:
        validated = incoming.withColumn("faulty_columns", faulty_columns(FILM_FIELDS))
        audit_outputs = {
            REJECTED_FILMS: validated.filter("faulty_columns IS NOT NULL"),
            FILM_BATCHES: incoming.select("batch_id").distinct(),
        }
        invalid_rows, _ = run_in_parallel(
            store.spark,
            lambda name: txn.append(name, audit_outputs[name]),
            audit_outputs,
        )
        accepted = join_lookup(
            incoming,
            invalid_rows.select("batch_id").distinct(),
            ["batch_id"],
            "left_anti",
        )
        max_id = (
            store.read(FILMS.name).agg(F.max("film_id")).first()[0]
            if FILMS.name in store.tables
            else None
        )
        film_id = col("place") + (max_id or 0)
        typed_cols = [
            cast_to_field_type(field).alias(field.name) for field in FILM_FIELDS
        ]
        txn.append(
            FILMS.name,
            with_row_number(accepted, "place", ["intake_id"]).select(
                film_id.alias("film_id"), "intake_id", *typed_cols
            ),
        )


def insert_credits(
    store: TableStore, incoming: DataFrame, parents: dict[str, DataFrame]
) -> None:
    """Append valid credit batches to `film_actors` as if they were processed sequentially.

    The invalid rows of rejected batches go to `refused_credits` with their `broken_constraints`, and
    `credit_batches` gets one row per batch, with the table's row count after that batch. Each batch is
    processed once, so resubmitting it is a no-op.
    """
    incoming = _get_unprocessed_batches(store, CREDIT_BATCHES, incoming)
    if incoming is None:
        return
    existing = store.read(FILM_ACTORS.name)
    with scratch_scope(store.spark), store.update() as txn:
        validated = materialize(
            validate_batches(incoming, "batch_id", existing, FILM_ACTORS.key, parents)
        )
        batches = materialize(
            validated.groupBy("batch_id")
            .agg(
                count("*").alias("offered_rows"),
                count("broken_constraints").alias("bad_rows"),
            )
            .withColumn("accepted", expr("bad_rows = 0"))
        )
        running_totals = SlicedWindow(batches, [], ["batch_id"]).apply(
            batches, target_rows=running_sum(expr("if(accepted, offered_rows, 0)"))
        )
        accepted = join_lookup(
            validated, batches.filter("accepted"), ["batch_id"], "left_semi"
        )
        outputs = {
            FILM_ACTORS.name: accepted.select(*existing.columns),
            REJECTED_CREDITS: validated.filter("broken_constraints IS NOT NULL"),
            CREDIT_BATCHES: running_totals.withColumn(
                "target_rows", col("target_rows") + existing.agg(count("*")).scalar()
            ),
        }
        run_in_parallel(
            store.spark, lambda name: txn.append(name, outputs[name]), outputs
        )


def load_typed_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert the incoming films into the store and return its films table."""
    store = TableStore(spark, store_dir)
    insert_films(store, FILM_INTAKE.read(spark, data_dir))
    return store.read(FILMS.name)


def write_constrained(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert the incoming credits and report on each batch. A new store is seeded with the source credits."""
    store = TableStore(spark, store_dir)
    store.start_with({FILM_ACTORS.name: lambda: FILM_ACTORS.read(spark, data_dir)})
    parents = {
        name: table.read(spark, data_dir)
        for name, table in FOREIGN_KEYS[FILM_ACTORS].items()
    }
    insert_credits(store, CREDIT_INTAKE.read(spark, data_dir), parents)
    return store.read(CREDIT_BATCHES)


def assign_receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive receipt numbers to the incoming films in `intake_id` order, starting at 1."""
    incoming = FILM_INTAKE.read(spark, data_dir).select(
        "intake_id", "batch_id", "title"
    )
    return with_row_number(incoming, "receipt_no", ["intake_id"])


def _get_unprocessed_batches(
    store: TableStore, batch_table: str, incoming: DataFrame
) -> DataFrame | None:
    """Return the rows of batches not yet recorded in `batch_table`, or None if all are recorded."""
    if batch_table not in store.tables:
        return incoming
    unprocessed = join_lookup(
        incoming, store.read(batch_table).select("batch_id"), ["batch_id"], "left_anti"
    )
    return None if unprocessed.isEmpty() else unprocessed
