"""Helpers for running this package's Python code on executors over size-limited chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmart.llm.arrays import chunk_slices
from reelmart.sources.files import FileSystem
from reelmart.sources.scratch import get_shared_folder

PACKAGE = Path(__file__).parents[1]
CHUNK_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. This is a no-op if it was already submitted as an archive."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(PACKAGE.parent)), module.read_bytes()
                )
        path = f"{get_shared_folder(spark)}/{PACKAGE.name}-modules.zip"
        FileSystem(spark).create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[list[bytes]], object],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `batch_fn`, which takes a list of UTF-8 texts and returns one result per text.

    Spark's batches are split into chunks to limit the size of the arrays that `batch_fn` allocates.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        results = [
            pa.array(batch_fn(utf8(texts[chunk])), arrow_type)
            for chunk in chunk_slices(sizes, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.withColumns({name: struct_col[name] for name in field_names})


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
