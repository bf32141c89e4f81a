"""Extract a relational source database into the landing area."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.profile import profile_columns
from reelmart.sources.jdbc import Database
from reelmart.sources.warehouse import Warehouse


def extract(source: Database, landing: Warehouse) -> list[str]:
    """Atomically copy all source tables to the landing area under lowercase names, and return those names."""
    tables = source.read_all(landing.spark)
    landing.replace(tables)
    return list(tables)


def profile_landed_tables(landing: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return row, null and distinct counts for each landed column, for reconciliation with the source."""
    profiles = union_by_name(
        prepend_literal_columns(profile_columns(landing.read(name)), table_name=name)
        for name in table_names
    )
    return profiles.selectExpr(
        "table_name",
        "lower(column_name) AS column_name",
        "column_position",
        "row_count",
        "null_count",
        "distinct_count",
    )
