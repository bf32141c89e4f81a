"""Data quality assertions: find violating rows and report failure counts per assertion."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reelmart.operators.grouping import create_literal_df, union_by_name
from reelmart.operators.joins import hint_hash_join

log = logging.getLogger(__name__)

Reader = Callable[[str], DataFrame]


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values, with their counts in `n_rows`."""
    counts = df.filter(f"`{column}` IS NOT NULL").groupBy(column).count()
    return counts.withColumnRenamed("count", "n_rows").filter("n_rows > 1")


def null_cells(df: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """Return the `column_name` and `row_id` of every null in the given columns, using a single scan."""
    nulls = _null_violations(df, [(name, name) for name in columns], "_column")
    return nulls.selectExpr("_column AS column_name", f"`{id_column}` AS row_id")


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence[object]
) -> DataFrame:
    """Return the non-null values not in `accepted_values`, with their counts in `n_rows`."""
    return (
        df.filter(~col(column).isin(*accepted_values))
        .groupBy(column)
        .agg(count("*").alias("n_rows"))
    )


def find_orphans(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return child rows whose non-null key has no parent. Tables bucketed by the join keys are not shuffled."""
    parent_keys = hint_hash_join(parent_df.select(col(parent_column).alias("_parent")))
    return child_df.filter(col(column).isNotNull()).join(
        parent_keys, col(column) == col("_parent"), "left_anti"
    )


@dataclass(frozen=True)
class Assertion:
    """A data quality check on one column of a named table. It passes when it has no violations."""

    check: ClassVar[str]
    table: str
    column: str

    def violations(self, read_table: Reader) -> DataFrame:
        raise NotImplementedError


class NotNull(Assertion):
    check = "not_null"

    def violations(self, read_table: Reader) -> DataFrame:
        return read_table(self.table).filter(f"`{self.column}` IS NULL")


class Unique(Assertion):
    check = "unique"

    def violations(self, read_table: Reader) -> DataFrame:
        return find_duplicate_values(read_table(self.table), self.column)


@dataclass(frozen=True)
class AcceptedValues(Assertion):
    check = "accepted_values"
    values: tuple[object, ...]

    def violations(self, read_table: Reader) -> DataFrame:
        return find_unexpected_values(read_table(self.table), self.column, self.values)


@dataclass(frozen=True)
class Relationship(Assertion):
    check = "relationships"
    parent_table: str
    parent_column: str

    def violations(self, read_table: Reader) -> DataFrame:
        return find_orphans(
            read_table(self.table),
            self.column,
            read_table(self.parent_table),
            self.parent_column,
        )


def assertion_report(
    spark: SparkSession, read_table: Reader, assertions: Sequence[Assertion]
) -> DataFrame:
    """Return one row per assertion with its number of `failures` and a `status` of pass, fail or error.

    An assertion on a missing table or column is reported as an error and does not stop the others from running.
    All not-null assertions on a table share one scan.
    """
    read_table = cache(read_table)
    failure_dfs = [spark.range(0).selectExpr("int(id) AS _rule")]
    rule_rows, null_rules = [], defaultdict(list)
    for rule_id, rule in enumerate(assertions):
        violations = _violations_if_valid(rule, read_table)
        rule_rows.append(
            (rule_id, rule.table, rule.column, rule.check, violations is not None)
        )
        if violations is None:
            continue
        if isinstance(rule, NotNull):
            null_rules[rule.table].append((rule_id, rule.column))
        else:
            failure_dfs.append(violations.selectExpr(f"{rule_id} AS _rule"))
    failure_dfs += [
        _null_violations(read_table(table), columns, "_rule").select("_rule")
        for table, columns in null_rules.items()
    ]
    rules_df = create_literal_df(
        spark,
        rule_rows,
        "_rule int, table_name string, column_name string, check_name string, ran boolean",
    )
    return rules_df.join(
        union_by_name(failure_dfs).groupBy("_rule").count(), "_rule", "left"
    ).selectExpr(
        "table_name",
        "column_name",
        "check_name",
        "if(ran, nvl(count, 0), NULL) AS failures",
        "CASE WHEN NOT ran THEN 'error' WHEN count > 0 THEN 'fail' ELSE 'pass' END AS status",
    )


def _violations_if_valid(assertion: Assertion, read_table: Reader) -> DataFrame | None:
    try:
        return assertion.violations(read_table)
    except AnalysisException as error:
        log.error("Cannot run %s: %s", assertion, error.getCondition())
        return None


def _null_violations(
    df: DataFrame, columns: Sequence[tuple[int | str, str]], output_col: str
) -> DataFrame:
    """Return each row once per null in the labelled columns, with that column's label in `output_col`."""
    labels = ", ".join(
        f"nvl2(`{column}`, NULL, {label!r})" for label, column in columns
    )
    null_rows = df.filter(" OR ".join(f"`{column}` IS NULL" for _, column in columns))
    return null_rows.selectExpr(
        "*", f"explode(array({labels})) AS {output_col}"
    ).filter(f"{output_col} IS NOT NULL")
