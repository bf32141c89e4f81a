"""Change the number or sizes of a corpus's shards with minimal data movement.

Transfers are planned as a minimum-cost flow over the shard sizes. Each transfer is a contiguous block of
rows from the end of its source shard. Only files with outgoing rows are rewritten, and text is never
shuffled. The plan and the manifest have one entry per file or transfer, never per row.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.flows import Transfer, plan_transfers
from reelmart.llm.tasks import unique_column_name
from reelmart.operators.joins import broadcast_if_small
from reelmart.operators.windows import SlicedWindow, running_sum
from reelmart.sources.files import FileSystem
from reelmart.sources.scratch import materialize, release

MANIFEST = "_manifest.json"
ROW_OVERHEAD = 8
# Broadcast plans for up to about a million files. Only larger plans require a shuffle join.
MAX_PLAN_BYTES = 40 << 20
# Spark file URIs can have one or more slashes after the scheme.
SCHEME = r"^[^/]*:/+"


def row_size(text: Column | str = "text") -> Column:
    """Return a document's size in bytes: the UTF-8 length of its text (0 if null) plus 8 for its id."""
    return coalesce(octet_length(text), lit(0)).cast("long") + ROW_OVERHEAD


@dataclass(frozen=True)
class ShardedTable:
    """A mapping of Parquet file URIs to shards. File order determines row order within each shard."""

    schema: StructType
    files: Mapping[str, int]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> ShardedTable:
        """Wrap a plain Parquet table, treating each file as a separate shard."""
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        return cls(
            df.schema,
            {file: shard for shard, file in enumerate(sorted(df.inputFiles()))},
        )

    @classmethod
    def load(cls, spark: SparkSession, table_dir: str) -> ShardedTable:
        """Load a table from the manifest that `reshard` wrote to `table_dir`."""
        manifest = json.loads(FileSystem(spark).read_text(f"{table_dir}/{MANIFEST}"))
        return cls(StructType.fromJson(manifest["schema"]), manifest["files"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding or replacing the `shard` and `slot` (zero-based index within the shard) columns."""
        df = _scan(spark, self, list(self.files))
        file_counts = dict(df.groupBy("file").count().collect())
        shard_counts = Counter()
        offsets = []
        for file_id, shard in enumerate(self.files.values()):
            offsets.append((file_id, shard_counts[shard]))
            shard_counts[shard] += file_counts.get(file_id, 0)
        data_cols = [
            col("record")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        ]
        with_offsets = df.join(
            _build_lookup_df(spark, offsets, "file int, base long"), "file"
        )
        return with_offsets.select(*data_cols, "shard", expr("base + row AS slot"))


def reshard(
    spark: SparkSession,
    table: ShardedTable,
    capacities: Sequence[int] | int,
    output_dir: str,
    zones: Mapping[int, Hashable] | None = None,
) -> tuple[ShardedTable, list[Transfer]]:
    """Reshard a table to the given byte capacities, or into `capacities` equal shards if it is an integer.

    New files are written to `output_dir`, which must not exist. The manifest is written last and also lists
    reused source files, and no source file is modified or deleted. Each row is assigned to the transfer containing
    its middle byte, so a shard can deviate from its planned size by half a row per block boundary.

    Rows are identified by position, so null or duplicate ids, duplicate texts and extra columns are preserved.
    Null texts count as zero bytes, texts are never split, and an empty table produces empty shards.
    """
    df = _scan(spark, table, list(table.files))
    row_sizes = materialize(
        df.withColumn("size", row_size("record.text")).drop("record")
    )
    shard_sizes = dict(row_sizes.groupBy("shard").sum("size").collect())
    if isinstance(capacities, int):
        capacities = [-(-sum(shard_sizes.values()) // capacities)] * capacities
    transfers = plan_transfers(shard_sizes, capacities, zones)
    blocks = _plan_blocks(row_sizes, transfers)
    release(row_sizes)

    paths = list(table.files)
    affected_paths = {
        paths[file_id]
        for file_id, target, _, _ in blocks
        if target != table.files[paths[file_id]]
    }
    unchanged_paths = {paths[file_id] for file_id, *_ in blocks} - affected_paths
    files = {
        path: shard for path, shard in table.files.items() if path in unchanged_paths
    }
    files |= _rewrite_shards(
        _scan(spark, table, sorted(affected_paths)), blocks, output_dir
    )
    FileSystem(spark).create_text(
        f"{output_dir}/{MANIFEST}",
        json.dumps({"schema": table.schema.jsonValue(), "files": files}),
    )
    return ShardedTable(table.schema, files), transfers


def _plan_blocks(
    row_sizes: DataFrame, transfers: list[Transfer]
) -> list[tuple[int, int, int, int]]:
    """Return (file, target shard, first row, last row) for each block. Shards retain their leading bytes."""
    offsets, extents = Counter(), []
    for source, target, size in sorted(
        transfers, key=lambda transfer: transfer.source != transfer.target
    ):
        extents.append((source, target, offsets[source], offsets[source] + size))
        offsets[source] += size
    with_offsets = SlicedWindow(row_sizes, ["shard"], ["file", "row"]).apply(
        row_sizes, end=running_sum("size")
    )
    routed = with_offsets.join(
        _build_lookup_df(
            row_sizes.sparkSession,
            extents,
            "shard int, target int, low long, high long",
        ),
        "shard",
    )
    routed = routed.where("end - size div 2 BETWEEN low AND high - 1")
    return [
        tuple(block)
        for block in routed.groupBy("file", "target")
        .agg(F.min("row"), F.max("row"))
        .collect()
    ]


def _rewrite_shards(
    df: DataFrame, blocks: list[tuple], output_dir: str
) -> dict[str, int]:
    """Write the rows partitioned by target shard and return a mapping of the new files to their shards."""
    spark = df.sparkSession
    routed = df.join(
        _build_lookup_df(spark, blocks, "file int, target int, first long, last long"),
        "file",
    )
    shard_col = unique_column_name(df.select("record.*"), "shard")
    output_df = routed.where("row BETWEEN first AND last").select(
        "record.*", col("target").alias(shard_col)
    )
    output_df.write.partitionBy(shard_col).parquet(output_dir)
    output_files = sorted(
        spark.read.schema(output_df.schema).parquet(output_dir).inputFiles()
    )
    return {
        file: int(unquote(file).split("/")[-2].removeprefix(f"{shard_col}="))
        for file in output_files
    }


def _scan(spark: SparkSession, table: ShardedTable, paths: list[str]) -> DataFrame:
    """Read the given files, returning each row as a `record` struct with its `file`, `shard` and `row` indices."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
    source_df = (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(*escaped_paths)
    )
    metadata = source_df.metadataColumn("_metadata")
    records = source_df.select(
        struct("*").alias("record"),
        regexp_replace(metadata["file_path"], SCHEME, "").alias("path"),
        metadata["row_index"].alias("row"),
    )
    file_entries = [
        (re.sub(SCHEME, "", path), file_id, shard)
        for file_id, (path, shard) in enumerate(table.files.items())
    ]
    return records.join(
        _build_lookup_df(spark, file_entries, "path string, file int, shard int"),
        "path",
    ).drop("path")


def _build_lookup_df(
    spark: SparkSession, entries: list[tuple], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, entry)) for entry in entries], schema
    )
    return broadcast_if_small(spark.createDataFrame(table), MAX_PLAN_BYTES)
