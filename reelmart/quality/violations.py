"""Constraint violation reports for troubleshooting and correcting existing and incoming rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from reelmart.operators.checks import (
    null_cells,
    find_orphans,
    find_duplicate_values,
    find_unexpected_values,
)
from reelmart.operators.constraints import (
    key_violations,
    range_violation,
    cast_error_reason,
)
from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.quality.assertions import CERTIFICATES
from reelmart.sources.tables import (
    ACTORS,
    CREDIT_INTAKE,
    FILM_ACTORS,
    FILM_ATTRIBUTES,
    FILM_CATEGORY,
    FILM_CHANGES,
    FILM_FIELDS,
    FILM_INTAKE,
    FILMS,
    FOREIGN_KEYS,
    USER_RATING,
    USERS,
    Table,
)

ColumnsByTable = Mapping[Table, Sequence[str]]

UNIQUE_COLUMNS = {
    FILMS: ["title"],
    ACTORS: ["actor_name"],
    USERS: ["email"],
    FILM_CHANGES: ["change_id"],
}
NOT_NULL_COLUMNS = {
    FILMS: FILM_ATTRIBUTES,
    ACTORS: ["actor_name"],
    FILM_CATEGORY: ["film_id", "category_name"],
}


def check_unique(
    spark: SparkSession, data_dir: str, columns: ColumnsByTable = UNIQUE_COLUMNS
) -> DataFrame:
    """Return duplicate values in columns that should be unique."""
    return union_by_name(
        prepend_literal_columns(
            find_duplicate_values(table.read(spark, data_dir), column_name).select(
                col(column_name).cast("string").alias("repeated_value"), "n_rows"
            ),
            table_name=table.name,
            column_name=column_name,
        )
        for table, column_names in columns.items()
        for column_name in column_names
    )


def check_not_null(
    spark: SparkSession, data_dir: str, columns: ColumnsByTable = NOT_NULL_COLUMNS
) -> DataFrame:
    """Return the row ID and column name of every null in a required column."""
    return union_by_name(
        prepend_literal_columns(
            null_cells(table.read(spark, data_dir), table.key[0], column_names),
            table_name=table.name,
        )
        for table, column_names in columns.items()
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    table: Table = FILMS,
    column: str = "rating",
    accepted: Sequence[object] = CERTIFICATES,
) -> DataFrame:
    """Return values that are not in `accepted`. Checks the films' MPAA ratings by default."""
    return find_unexpected_values(table.read(spark, data_dir), column, accepted).toDF(
        "bad_value", "n_rows"
    )


def check_relationships(
    spark: SparkSession,
    data_dir: str,
    foreign_keys: Mapping[Table, Mapping[str, Table]] = FOREIGN_KEYS,
) -> DataFrame:
    """Return foreign keys that reference a missing film or actor. `row_ref` is the rest of the child row's key."""

    def check_foreign_key(child: Table, column: str, parent: Table) -> DataFrame:
        orphans_df = find_orphans(
            child.read(spark, data_dir),
            column,
            parent.read(spark, data_dir),
            parent.key[0],
        )
        row_ref_column = next((name for name in child.key if name != column), column)
        violations_df = orphans_df.select(
            col(column).alias("missing_id"), col(row_ref_column).alias("row_ref")
        )
        return prepend_literal_columns(
            violations_df, child_table=child.name, child_column=column
        )

    return union_by_name(
        check_foreign_key(child, column, parent)
        for child, parents in foreign_keys.items()
        for column, parent in parents.items()
    )


def constraint_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit keys that would be null or duplicated if all incoming credits were inserted."""
    return key_violations(
        CREDIT_INTAKE.read(spark, data_dir),
        FILM_ACTORS.read(spark, data_dir),
        FILM_ACTORS.key,
    )


def constraint_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming films whose user rating is outside the range 1 to 5 after casting to the target type."""
    raw_value = col(USER_RATING.name).alias("raw_value")
    intake_df = FILM_INTAKE.read(spark, data_dir)
    return intake_df.select(
        "intake_id", "batch_id", raw_value, range_violation(USER_RATING).alias("side")
    ).filter("side IS NOT NULL")


def constraint_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming values that are too long, too large or malformed for their target column in `films`."""
    field_checks = [
        struct(
            lit(field.name).alias("column_name"),
            cast_error_reason(field).alias("problem"),
            col(field.name).alias("raw_value"),
        )
        for field in FILM_FIELDS
    ]
    return (
        FILM_INTAKE.read(spark, data_dir)
        .select("intake_id", inline(array(*field_checks)))
        .filter("problem IS NOT NULL")
    )
