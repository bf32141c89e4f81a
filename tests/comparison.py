"""Compare a Spark result with a reference SQL query in DuckDB: column names, types and all rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str):
    """Return a DuckDB connection with a view for every table in `data_dir`."""
    connection = duckdb.connect(config={"threads": "1"})
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    return connect(str(data_dir)).sql(sql).fetchall()


def collect_row_counts(df: DataFrame) -> Counter:
    """Count each distinct row, converting timestamps to epoch microseconds so time zones have no effect."""
    columns = [
        f"unix_micros({name})" if dtype == "timestamp" else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    return Counter(map(tuple, df.selectExpr(*columns).collect()))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    duckdb_schema = [
        (name, dtype.lower()) for name, dtype, *_ in fetch(data_dir, f"DESCRIBE {sql}")
    ]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_schema
    ]
    columns = [
        f'epoch_us("{name}")' if dtype == "timestamp" else f'"{name}"'
        for name, dtype in duckdb_schema
    ]
    expected = Counter(fetch(data_dir, f"SELECT {', '.join(columns)} FROM ({sql})"))
    actual = collect_row_counts(df)
    missing = sorted(expected - actual, key=str)
    unexpected = sorted(actual - expected, key=str)
    assert (
        actual == expected
    ), f"{len(missing)} missing: {missing[:3]}\n{len(unexpected)} surplus: {unexpected[:3]}"
