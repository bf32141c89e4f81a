"""Exact column profiling and row-level diff counts between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from reelmart.operators.grouping import prepend_literal_columns, union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count, top value frequency, range and max length.

    One grouping set per column counts all values in a single scan. Each column is non-null only in
    its own grouping set, so plain aggregates over those counts produce the statistics.
    """
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        count("*").alias("_rows")
    )
    row_count = f"coalesce(sum(_rows), 0) DIV {len(df.columns)}"

    def build_stats_sql(name: str, data_type: str) -> str:
        quoted_col = f"`{name}`"
        non_null_count = f"nvl2(`{name}`, _rows, 0)"
        return f"""struct(
            '{name}' AS column_name,
            {df.columns.index(name) + 1} AS column_position,
            {row_count} AS row_count,
            {row_count} - coalesce(sum({non_null_count}), 0) AS null_count,
            count({quoted_col}) AS distinct_count,
            coalesce(max({non_null_count}), 0) AS top_value_rows,
            CAST(min({quoted_col}) AS STRING) AS min_value,
            CAST(max({quoted_col}) AS STRING) AS max_value,
            {f"max(length({quoted_col}))" if data_type == "string" else "CAST(NULL AS INT)"} AS max_length)"""

    return value_counts.selectExpr(
        f"inline(array({', '.join(build_stats_sql(*field) for field in df.dtypes)}))"
    )


def count_differences(before_df: DataFrame | None, after_df: DataFrame) -> DataFrame:
    """Return one row with both row counts and the number of rows added and removed. Nulls compare as equal."""
    if before_df is None:
        row_counts = after_df.selectExpr("0L AS _before", "1L AS _after")
    else:
        row_counts = (
            union_by_name(
                [
                    prepend_literal_columns(before_df, _after=False),
                    prepend_literal_columns(after_df, _after=True),
                ]
            )
            .groupBy(*after_df.columns)
            .agg(
                expr("count_if(NOT _after) AS _before"),
                expr("count_if(_after) AS _after"),
            )
        )
    return row_counts.selectExpr(
        "coalesce(sum(_before), 0) AS rows_before",
        "coalesce(sum(_after), 0) AS rows_after",
        "coalesce(sum(greatest(_after - _before, 0)), 0) AS rows_added",
        "coalesce(sum(greatest(_before - _after, 0)), 0) AS rows_removed",
    )
