"""Helpers for combining and grouping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    inline,
    lit,
    max_by,
    sequence,
    struct,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Embed a few JSON-serializable rows as a literal in the plan. `createDataFrame` would start Python workers."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def materialize_as_literal(df: DataFrame) -> DataFrame:
    """Collect a small, fixed-size DataFrame and return it as a literal that does not depend on any files."""
    return create_literal_df(
        df.sparkSession, df.collect(), ", ".join(map(" ".join, df.dtypes))
    )


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns that identify the source of the rows after a union."""
    return df.select(*[lit(value).alias(name) for name, value in literals.items()], "*")


def repartition_by_key(
    df: DataFrame, key: str, num_buckets: int | None = None
) -> DataFrame:
    """Repartition by key, so later aggregations, joins and writes with the same bucket count need no shuffle."""
    return df.repartition(num_buckets, key) if num_buckets else df.repartition(key)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest `sequence_col` for each key. Each task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(max_by(struct(*value_cols), sequence_col).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def get_top_value_per_key(
    df: DataFrame, key: str, value_col: str, weight_col: str
) -> DataFrame:
    """Return the value with the highest weight for each key, breaking ties by lowest value."""
    top_entry = F.min(struct((-col(weight_col)).alias("_lightness"), value_col))
    return df.groupBy(key).agg(top_entry[value_col].alias(value_col))


def fill_missing_days(daily_df: DataFrame, group_col: str, date_col: str) -> DataFrame:
    """Fill gaps in each group's date range with null-valued rows. Input must be unique by group and date."""
    date_ranges = daily_df.groupBy(group_col).agg(
        sequence(F.min(date_col), F.max(date_col)).alias(date_col)
    )
    return date_ranges.withColumn(date_col, explode(date_col)).join(
        daily_df, [group_col, date_col], "left"
    )
