"""Format and parse plain-text SQL dumps. Statements in a dump are never executed.

Archived lines have the columns `dump_date`, `line_id` and `line_text`. Each line is parsed according to the
nearest preceding header, which is resolved without loading an entire dump into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    when,
)

from reelmart.functions.conversions import exact_value
from reelmart.functions.text import join_matching_names
from reelmart.operators.grouping import get_latest_per_key
from reelmart.operators.joins import join_lookup
from reelmart.operators.sections import forward_fill_headings
from reelmart.sources.tables import TEXT, Field, Table

# Markers and patterns for the plain-text dump format.
COPY_START_PATTERN = r"(?s)\ACOPY public\.([^ ]+) \((.*)\) FROM stdin;\z"
COPY_END_MARKER = r"\."
CREATE_TABLE_PATTERN = r"(?s)\ACREATE TABLE public\.(.+) \(\z"
COLUMN_LINE_PATTERN = r"(?s)\A    ([^ ]*?)(?: (.*?))?,?\z"
COLUMN_INDENT = "    "
NULL_MARKER = r"\N"
ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}

# Ordered (search, replacement) pairs of SQL literals. Fields never contain raw tabs, so a tab plus a digit
# is a safe placeholder for a backslash or tab that a later step could otherwise misinterpret.
UNESCAPE_STEPS = [
    (r"'\\\\'", r"'\t1'"),
    (r"'\\t'", r"'\t2'"),
    (r"'\\n'", r"'\n'"),
    (r"'\\r'", r"'\r'"),
    (r"'\t1'", r"'\\'"),
    (r"'\t2'", r"'\t'"),
]


def format_schema_ddl(tables: Sequence[Table]) -> str:
    """Return the DDL that drops and recreates the tables."""

    def format_column(field: Field) -> str:
        sql_type = (
            f"character varying({field.max_length})"
            if field.data_type == TEXT
            else field.data_type.simpleString()
        )
        return f"{COLUMN_INDENT}{field.name} {sql_type.replace('decimal', 'numeric')}{' NOT NULL' * field.required}"

    lines = [f"DROP TABLE IF EXISTS public.{table.name};" for table in reversed(tables)]
    for table in tables:
        lines += [
            f"CREATE TABLE public.{table.name} (",
            ",\n".join(map(format_column, table.fields)),
            ");",
        ]
    return "".join(f"{line}\n" for line in lines)


def format_copy_header(table: Table) -> str:
    return f"COPY public.{table.name} ({', '.join(table.columns)}) FROM stdin;"


def format_data_line(table: Table) -> Column:
    """Serialize a table row as a line of escaped, tab-separated fields."""

    def escape_field(field: Field) -> Column:
        text = col(field.name).cast("string")
        for character, escape in ESCAPES.items() if field.data_type == TEXT else ():
            text = replace(text, lit(character), lit(escape))
        return coalesce(text, lit(NULL_MARKER))

    return concat_ws("\t", *map(escape_field, table.fields))


def parse_lines(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse the given tables' data lines in one pass, for `get_valid_rows` and `get_malformed_lines`.

    The output has the union of all table columns, with nulls for those not in a row's own table. Fields are
    matched by name, so columns may have been added, dropped or reordered since the dump was taken.
    """
    column_types = {
        field.name: field.data_type for table in tables for field in table.fields
    }
    text = col("line_text")
    is_marker = (text == COPY_END_MARKER) | (
        text.startswith("COPY ") & text.rlike(COPY_START_PATTERN)
    )
    parsed = (
        forward_fill_headings(
            lines, "dump_date", "line_id", is_marker, _parse_block_header(tables)
        )
        .filter("heading.table_name IS NOT NULL")
        .withColumn("fields", split(text, "\t"))
        .selectExpr(
            "*",
            *[
                f"nullif(get(fields, heading.{name}), r'{NULL_MARKER}') AS _{name}"
                for name in column_types
            ],
        )
        .withColumns(
            {
                name: exact_value(col(f"_{name}"), dtype)
                for name, dtype in column_types.items()
            }
        )
    )
    cast_failures = {
        name: F.expr(f"_{name} IS NOT NULL AND {name} IS NULL")
        for name, dtype in column_types.items()
        if dtype != TEXT
    }
    has_wrong_field_count = F.expr("size(fields) <> heading.field_count")
    parse_error = when(has_wrong_field_count, "wrong field count").otherwise(
        concat(lit("bad value in "), join_matching_names(cast_failures))
    )
    return parsed.withColumn("damage", parse_error).selectExpr(
        "line_id",
        "dump_date",
        "heading.table_name",
        "damage",
        "nvl2(damage, line_text, NULL) AS line_text",
        *column_types,
    )


def get_valid_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Return a table's valid, typed rows with their `line_id` and `dump_date`."""
    column_exprs = [
        _unescape_sql(field.name) if field.data_type == TEXT else field.name
        for field in table.fields
    ]
    return parsed.filter(f"table_name = '{table.name}' AND damage IS NULL").selectExpr(
        "line_id", "dump_date", *column_exprs
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with the reason in `damage`."""
    return parsed.filter("damage IS NOT NULL").select(
        "line_id", "dump_date", "table_name", "damage", "line_text"
    )


def parse_column_definitions(lines: DataFrame) -> DataFrame:
    """Return `dump_date`, `table_name`, `column_name` and `definition` for each column defined in a dump."""
    text = col("line_text")
    is_create_table = text.startswith("CREATE TABLE ") & text.rlike(
        CREATE_TABLE_PATTERN
    )
    header = struct(
        "line_id", regexp_extract(text, CREATE_TABLE_PATTERN, 1).alias("table_name")
    )
    section_lines = forward_fill_headings(
        lines, "dump_date", "line_id", is_create_table, header
    )
    is_indented = text.startswith(COLUMN_INDENT)
    section_keys = ["dump_date", "heading"]
    section_ends = (
        section_lines.filter(~is_indented)
        .groupBy(*section_keys)
        .agg(F.min("line_id").alias("first_other_line"))
    )
    definitions = (
        join_lookup(
            section_lines.filter(is_indented), section_ends, section_keys, "left"
        )
        .filter("first_other_line IS NULL OR line_id < first_other_line")
        .select(
            "dump_date",
            "heading.table_name",
            regexp_extract(text, COLUMN_LINE_PATTERN, 1).alias("column_name"),
            regexp_extract(text, COLUMN_LINE_PATTERN, 2).alias("definition"),
            "line_id",
        )
    )
    return get_latest_per_key(
        definitions, ["dump_date", "table_name", "column_name"], "line_id"
    ).drop("line_id")


def _parse_block_header(tables: Sequence[Table]) -> Column:
    """Parse a COPY start or end marker into a struct of table name, field count and requested column positions.

    The table name is null for end markers and for tables not in `tables`.
    """
    table_name_sql = f"regexp_extract(line_text, r'{COPY_START_PATTERN}', 1)"
    columns_sql = f"array_remove(split(regexp_extract(line_text, r'{COPY_START_PATTERN}', 2), ', '), '')"

    def build_table_filter(selected_tables: Sequence[Table]) -> str:
        return f"{table_name_sql} IN ({', '.join(repr(table.name) for table in selected_tables)})"

    def build_position_sql(name: str) -> str:
        table_has_column = build_table_filter(
            [table for table in tables if name in table.columns]
        )
        return f"if({table_has_column}, int(array_position({columns_sql}, '{name}')) - 1, NULL) AS {name}"

    positions_sql = ", ".join(
        map(
            build_position_sql,
            dict.fromkeys(name for table in tables for name in table.columns),
        )
    )
    return F.expr(
        f"struct(if({build_table_filter(tables)}, {table_name_sql}, NULL) AS table_name, size({columns_sql}) AS field_count, {positions_sql})"
    )


def _unescape_sql(column_name: str) -> str:
    expr = column_name
    for escape, replacement in UNESCAPE_STEPS:
        expr = f"replace({expr}, {escape}, {replacement})"
    return f"{expr} AS {column_name}"
