"""Read and write a tokenized corpus as ORC files sorted by ascending document id.

Each row holds one document's token ids as an integer array, which ORC stores with run-length encoding
(RLE v2: runs, deltas and bit packing). Every stripe has a row index with min/max statistics and a Bloom filter
on `doc_id`. Tasks can read a file's stripes in parallel, and lookups skip data that cannot match.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from reelmart.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    chunk_slices,
    to_list_array,
)
from reelmart.llm.tasks import ship_library, utf8
from reelmart.llm.tokenizing import CHUNK_BYTES, DocumentEncoder
from reelmart.operators.joins import broadcast_if_small
from reelmart.sources.scratch import materialize

# `part` is the file's index in sort order, and `part_start` is the document's token offset within that file.
SCHEMA = "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>"
# Large enough to broadcast the offsets of about a million files.
MAX_OFFSETS_BYTES = 12 << 20


@dataclass(frozen=True)
class StripeLayout:
    """ORC writer settings: stripe size, row index stride, Bloom filter false-positive rate and compression."""

    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positives,
        }


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: DocumentEncoder,
    layout: StripeLayout = StripeLayout(),
) -> None:
    """Tokenize each document in full and write the result to `output_dir`, failing if it already exists.

    Null and empty texts encode to just the end token id. All rows are written, with duplicate ids ordered
    by text hash and null ids last. Other columns are ignored. Empty input produces a directory that reads
    as an empty table.
    """
    ship_library(docs.sparkSession)
    # Break ties by source partition so that duplicate rows can be spread across multiple files.
    with_origin = docs.select("doc_id", "text", spark_partition_id().alias("origin"))
    sorted_docs = with_origin.orderBy(
        asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    )
    partitioned = sorted_docs.select(
        col("doc_id").cast("long"), spark_partition_id().alias("part"), "text"
    )
    partitioned.mapInArrow(
        partial(_encode_partition, encoder=encoder), SCHEMA
    ).write.options(**layout.options()).orc(output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`."""
    docs = spark.read.schema(SCHEMA).orc(input_dir)
    # Aggregate to one row per file. This scans only two small columns and skips the token ids.
    token_counts = docs.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    file_offsets = materialize(
        token_counts.selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS base")
    )
    with_offsets = docs.join(
        broadcast_if_small(file_offsets, MAX_OFFSETS_BYTES), "part"
    )
    return with_offsets.selectExpr(
        "doc_id", "base + part_start AS start", "n_tokens", "token_ids"
    )


def look_up_documents(
    spark: SparkSession, input_dir: str, doc_ids: Collection[int]
) -> DataFrame:
    """Read `token_ids` for the given documents, using predicate pushdown to skip stripes and row groups."""
    docs = spark.read.schema(SCHEMA).orc(input_dir)
    return docs.filter(col("doc_id").isin(list(doc_ids))).select(
        "doc_id", "n_tokens", "token_ids"
    )


def with_checksums(docs: DataFrame) -> DataFrame:
    """Replace `token_ids` with `ids_crc32`, the CRC-32 of the ids encoded as little-endian 32-bit integers."""
    ship_library(docs.sparkSession)
    schema = (
        docs.drop("token_ids").withColumn("ids_crc32", lit(None).cast("long")).schema
    )
    return docs.mapInArrow(_compute_checksums, schema)


def _encode_partition(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), CHUNK_BYTES
        ):
            rows = batch[chunk]
            ids, offsets = encoder.encode(utf8(rows["text"]))
            span_cols = {
                "part_start": tokens_written + offsets[:-1],
                "n_tokens": offsets[1:] - offsets[:-1],
            }
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "part": rows["part"],
                    **span_cols,
                    "token_ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lengths = from_lists(batch["token_ids"])
        checksums = [
            zlib.crc32(ids[start:stop].astype("<u4"))
            for start, stop in pairwise(lengths_to_offsets(lengths))
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
