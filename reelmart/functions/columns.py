"""Helpers for functions that accept either a Column or a column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal `default`."""
    return coalesce(value, lit(default))
