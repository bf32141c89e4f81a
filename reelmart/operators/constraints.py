"""Validate type, range, primary key and foreign key constraints with Spark before a write."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    trim,
    when,
)
from pyspark.sql.types import DateType, StringType

from reelmart.functions.conversions import entered_value, is_number
from reelmart.functions.text import join_matching_names
from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.joins import join_lookup
from reelmart.sources.scratch import materialize, checkpoint_iteration
from reelmart.sources.tables import Field


class ConstraintViolation(Exception):
    """Raised when rows cannot be published because they violate a constraint."""


def require_unique(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise `ConstraintViolation` if any key is duplicated."""
    duplicates = df.groupBy(*key).count().filter("count > 1").orderBy(*key).take(3)
    if duplicates:
        raise ConstraintViolation(
            f"{table_name} repeats its key, for example {[row.asDict() for row in duplicates]}"
        )


def key_violations(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that would contain a null or be duplicated if all incoming rows were inserted."""
    all_keys = union_by_name(
        [
            prepend_literal_columns(incoming.select(*key), _offered=True),
            prepend_literal_columns(existing.select(*key), _offered=False),
        ]
    )
    counts = all_keys.groupBy(*key).agg(
        count_if("_offered").alias("offered_rows"),
        count_if(~col("_offered")).alias("stored_rows"),
    )
    violation = when(_has_null_key(key), "null_key").when(
        expr("offered_rows + stored_rows > 1"), "repeated"
    )
    return counts.select(
        *key, violation.alias("violation"), "offered_rows", "stored_rows"
    ).filter("violation IS NOT NULL")


def cast_to_field_type(field: Field) -> Column:
    """Cast the field's string column to its declared type, returning null where the cast fails."""
    return entered_value(col(field.name), field.data_type)


def cast_error_reason(field: Field) -> Column:
    """Return why the raw value is invalid for the field's type (too_long, malformed or too_large), or null."""
    raw_value = col(field.name)
    if isinstance(field.data_type, StringType):
        return when(length(raw_value) > lit(field.max_length), "too_long")
    cast_failed = raw_value.isNotNull() & cast_to_field_type(field).isNull()
    if isinstance(field.data_type, DateType):
        return when(cast_failed, "malformed")
    return when(
        cast_failed,
        when(is_number(trim(raw_value)), "too_large").otherwise("malformed"),
    )


def range_violation(field: Field) -> Column:
    """Return 'low' or 'high' for a number outside the field's bounds after rounding, otherwise null."""
    lower_bound, upper_bound = field.bounds
    raw_value = trim(field.name)
    value = cast_to_field_type(field)
    overflow_side = when(raw_value.startswith("-"), "low").otherwise("high")
    return (
        when(value < lower_bound, "low")
        .when(value > upper_bound, "high")
        .when(value.isNull() & is_number(raw_value), overflow_side)
    )


def faulty_columns(fields: Sequence[Field]) -> Column:
    """Return the names of the string columns that violate their field's constraints, or null for a valid row."""

    def is_invalid(field: Field) -> Column:
        invalid = cast_error_reason(field).isNotNull()
        if field.required:
            invalid |= isnull(field.name)
        if field.bounds:
            invalid |= ~cast_to_field_type(field).between(*field.bounds)
        return invalid

    return join_matching_names({field.name: is_invalid(field) for field in fields})


def with_dangling_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add `dangling_keys`, which lists the foreign keys that a row violates, or is null if there are none.

    `parents` maps each foreign key column to the referenced table, which must have a unique column of the
    same name. Null values do not violate a foreign key.
    """
    flagged, violations = df, {}
    for name, parent_df in parents.items():
        flagged = join_lookup(
            flagged,
            parent_df.select(name, lit(True).alias(f"_known_{name}")),
            [name],
            "left",
        )
        violations[f"foreign_key({name})"] = isnotnull(name) & isnull(f"_known_{name}")
    return flagged.select(
        *df.columns, join_matching_names(violations).alias("dangling_keys")
    )


def validate_batches(
    incoming: DataFrame,
    batch_col: str,
    existing: DataFrame,
    key: Sequence[str],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Validate rows as if their batches were inserted sequentially, each one atomically.

    `batch_col` is an integer column that orders the batches. Adds `broken_constraints`, null for a valid row.
    A batch is accepted when all its rows are valid, and later batches that reuse its keys are then rejected.
    """
    duplicates = (
        incoming.groupBy(batch_col, *key).count().filter("count > 1").drop("count")
    )
    flagged = join_lookup(
        incoming,
        prepend_literal_columns(duplicates, _repeated=True),
        [batch_col, *key],
        "left",
    )
    flagged = join_lookup(
        flagged,
        prepend_literal_columns(
            _find_existing_keys(existing, incoming, key), _stored=True
        ),
        key,
        "left",
    )
    flagged = materialize(with_dangling_keys(flagged, parents))

    def list_violations(key_conflict_expr: str) -> Column:
        key_errors = join_matching_names(
            {"not_null": _has_null_key(key), "primary_key": expr(key_conflict_expr)}
        )
        return nullif(concat_ws(",", key_errors, "dangling_keys"), lit(""))

    invalid_batches = (
        flagged.filter(list_violations("_repeated OR _stored").isNotNull())
        .select(batch_col)
        .distinct()
    )
    batch_keys = join_lookup(
        flagged.select(batch_col, *key), invalid_batches, [batch_col], "left_anti"
    )
    key_owners = _resolve_key_conflicts(batch_keys, batch_col, key).withColumnRenamed(
        batch_col, "_owner"
    )
    return join_lookup(flagged, key_owners, key, "left").select(
        *incoming.columns,
        list_violations(f"_repeated OR _stored OR _owner < `{batch_col}`").alias(
            "broken_constraints"
        ),
    )


def _has_null_key(key: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in key))


def _find_existing_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming keys that already exist. This join order avoids shuffling the table for a small input."""
    return existing.select(*key).join(
        incoming.select(*key).distinct(), list(key), "left_semi"
    )


def _resolve_key_conflicts(
    batch_keys: DataFrame, batch_col: str, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch_keys` whose batch shares no key with an earlier accepted batch.

    Keys shared by the same set of batches form one conflict, so a resent batch costs two rows regardless of size.
    Each pass finds batches certain to be accepted, and removes them and their competitors from the conflict table.
    """
    batch_keys = materialize(batch_keys.withColumnRenamed(batch_col, "batch"))
    conflict_id = expr(
        "struct(min(batch) AS first, bit_xor(xxhash64(batch)) AS others) AS conflict"
    )
    shared_keys = (
        batch_keys.groupBy(*key)
        .agg(conflict_id, count("*").alias("claims"))
        .filter("claims > 1")
    )
    conflicts = materialize(
        join_lookup(batch_keys, shared_keys, key).select("batch", "conflict").distinct()
    )
    rejected = batch_keys.select("batch").limit(0)
    while not conflicts.isEmpty():
        accepted = join_lookup(
            conflicts, _find_guaranteed_winners(conflicts), ["batch"], "left_semi"
        ).withColumnRenamed("batch", "winner")
        resolved = join_lookup(conflicts, accepted, ["conflict"]).selectExpr(
            "batch", "batch <> winner AS lost"
        )
        resolved = materialize(resolved.distinct())
        conflicts = checkpoint_iteration(
            join_lookup(conflicts, resolved, ["batch"], "left_anti"), conflicts
        )
        rejected = checkpoint_iteration(
            rejected.union(resolved.filter("lost").select("batch")), rejected, resolved
        )
    return join_lookup(batch_keys, rejected, ["batch"], "left_anti").withColumnRenamed(
        "batch", batch_col
    )


def _find_guaranteed_winners(conflicts: DataFrame) -> DataFrame:
    """Return the batches whose earlier conflicting batches were all rejected within the same range partition.

    Each task scans its batches in order, so the first partition is fully resolved, and a chain of overlapping
    batches takes one pass per partition that it spans.
    """

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for record_batch in record_batches
            for row in zip(*record_batch.to_pydict().values())
        )
        resolved = set()
        unresolved = set()
        accepted_ids = []
        range_start = None
        for batch_id, batch_rows in groupby(rows, key=itemgetter(0)):
            range_start = batch_id if range_start is None else range_start
            first_batch_by_conflict = {
                tuple(conflict): first_batch for _, first_batch, *conflict in batch_rows
            }
            if not resolved.isdisjoint(first_batch_by_conflict):
                continue
            if (
                unresolved.isdisjoint(first_batch_by_conflict)
                and min(first_batch_by_conflict.values()) >= range_start
            ):
                accepted_ids.append(batch_id)
                resolved.update(first_batch_by_conflict)
            else:
                unresolved.update(first_batch_by_conflict)
        yield pa.record_batch({"batch": pa.array(accepted_ids, pa.int64())})

    first_batches = conflicts.groupBy("conflict").agg(F.min("batch").alias("rival"))
    sorted_conflicts = (
        join_lookup(conflicts, first_batches, ["conflict"])
        .select("batch", "rival", "conflict.*")
        .orderBy("batch")
    )
    return sorted_conflicts.mapInArrow(scan_partition, "batch long")
