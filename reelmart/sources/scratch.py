"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelmart.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[FileSystem | None] = ContextVar(
    "scratch_scope", default=None
)
_scratch_locations: WeakKeyDictionary[DataFrame, tuple[FileSystem, str]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_folder or _get_temp_folder())
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="reelmart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path under the shared folder without creating it."""
    return _new_scratch_location(spark, prefix)[1]


def _new_scratch_location(spark: SparkSession, prefix: str) -> tuple[FileSystem, str]:
    fs = _scratch_scope.get() or FileSystem(spark)
    return fs, fs.fresh_folder(f"{get_shared_folder(spark)}/{prefix}-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. They must not be read afterwards."""
    fs = FileSystem(spark)
    token = _scratch_scope.set(fs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs.discard_all()


def writer_without_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the _SUCCESS marker, for output that is only read after the write returns."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size statistics.
    Checkpoints inherit size estimates, which grow exponentially across iterative joins.
    """
    fs, folder = _new_scratch_location(rows.sparkSession, "rows")
    writer_without_success_marker(rows).parquet(folder, compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _scratch_locations[materialized_df] = fs, folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if df in _scratch_locations:
            fs, folder = _scratch_locations.pop(df)
            fs.discard(folder)


def checkpoint_iteration(rows: DataFrame, *previous_dfs: DataFrame) -> DataFrame:
    """Materialize an iteration's result, then release the earlier results that are no longer needed."""
    materialized_df = materialize(rows)
    release(*previous_dfs)
    return materialized_df


def self_cleaning(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query function to materialize its result and then delete its intermediate tables.

    The function must take a SparkSession as its first argument.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope(spark):
            return caller_context.run(materialize, query(spark, *args, **kwargs))

    return wrapper
