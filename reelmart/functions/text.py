"""String functions. Strings are always compared and sorted by code point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collate,
    collect_list,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    trim,
    when,
)

from reelmart.functions.columns import ColumnOrName

LIST_SEPARATOR = ", "


def upper(text: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode's default rules. The built-in `upper` depends on each executor's locale."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def normalize_for_matching(text: ColumnOrName, whitespace_chars: str) -> Column:
    """Collapse each run of `whitespace_chars` to a single space, then trim and convert to uppercase."""
    return upper(trim(regexp_replace(text, f"[{whitespace_chars}]+", " ")))


def collect_sorted(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a sorted array, keeping duplicates."""
    return sort_array(collect_list(value))


def join_values(values: ColumnOrName) -> Column:
    """Join an array of strings with `LIST_SEPARATOR`. Return null for a null array."""
    return array_join(values, LIST_SEPARATOR)


def join_distinct_values(values: ColumnOrName) -> Column:
    """Deduplicate an array of strings and join it with `join_values`."""
    return join_values(array_distinct(values))


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in input order, or null if none match."""
    names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(names, lit(""))


def sql_literal(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
