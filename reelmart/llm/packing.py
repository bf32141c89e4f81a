"""Pack documents into training sequences so that similar documents are adjacent.

Each document's token counts are feature-hashed into a vector and randomly projected to a few dimensions.
Documents are range-sorted by the Hilbert curve index of that point, concatenated, and split into sequences.
Only the final sequence needs padding.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelmart.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    mix64,
    segment_ids,
    chunk_slices,
    to_list_array,
)
from reelmart.llm.tasks import make_text_udf
from reelmart.llm.tokenizing import CHUNK_BYTES, DocumentEncoder
from reelmart.operators.windows import SlicedWindow, running_sum
from reelmart.sources.scratch import materialize

KEY_BITS = 60
HASH_BUCKETS = 1024
CELL_BATCH_SIZE = 1 << 19


def pack_by_hilbert_order(
    docs: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = 1024,
    dimensions: int = 4,
) -> DataFrame:
    """Split documents into segments and assign each segment a sequence and an offset within it.

    Each row has `doc_id`, `start` (the token offset within the document), `length`, `doc_tokens`, `sequence_id`,
    `offset`, the document's `curve_key`, and the segment's token `ids` as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just the EOS token, and a long document spans as many sequences as needed. Every
    row is packed, even with a null or duplicate `doc_id`. Ties on `curve_key` are ordered by `doc_id`. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    # Use the narrowest dtype that fits the token ids to reduce shuffle size.
    id_type = np.dtype("<u2" if encoder.highest_id < 1 << 16 else "<u4")
    encode_batch = partial(
        _locate, encoder=encoder, id_type=id_type, dimensions=dimensions
    )
    encode_udf = make_text_udf(
        spark, encode_batch, "curve_key long, doc_tokens long, ids binary", CHUNK_BYTES
    )
    encoded = docs.select("doc_id", encode_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    # Once materialised, `serial` is a stable tie-breaker, so identical rows can be spread across window slices.
    tie_breakers = {"digest": xxhash64("ids"), "serial": monotonically_increasing_id()}
    staged = materialize(encoded.withColumns(tie_breakers), compression="zstd")

    window = SlicedWindow(staged, [], ["curve_key", "doc_id", *tie_breakers])
    with_offsets = window.apply(staged, end=running_sum("doc_tokens")).withColumn(
        "begin", expr("end - doc_tokens")
    )
    sequence_ids_expr = (
        f"sequence(begin div {sequence_length}, (end - 1) div {sequence_length})"
    )
    segments = (
        with_offsets.withColumn("sequence_id", explode(expr(sequence_ids_expr)))
        .withColumn("opening", col("sequence_id") * sequence_length)
        .withColumn("start", expr("greatest(opening - begin, 0)"))
        .withColumn("offset", expr("greatest(begin - opening, 0)"))
        .withColumn(
            "length", expr(f"least(doc_tokens - start, {sequence_length} - offset)")
        )
    )
    ids = expr(
        f"substring(ids, int(start * {id_type.itemsize} + 1), int(length * {id_type.itemsize})) AS ids"
    )
    result = segments.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        ids,
    )
    return result.mapInArrow(
        lambda batches: (_cast_token_ids(batch, id_type) for batch in batches),
        result.schema,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Return one row per sequence, with padded `input_ids` and the `doc_ids` and `lengths` of its segments in order."""

    def pad_sequences(sequences: list[bytes]) -> pa.ListArray:
        padding = np.full(sequence_length, pad_id, "<u4").tobytes()
        ids = np.frombuffer(
            b"".join(ids + padding[len(ids) :] for ids in sequences), "<i4"
        )
        return to_list_array(ids, np.arange(len(sequences) + 1) * sequence_length)

    sorted_segments = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    input_ids = make_text_udf(segments.sparkSession, pad_sequences, "array<int>")(
        concatenated_ids
    ).alias("input_ids")
    metadata_cols = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    ]
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments)
        .select("sequence_id", input_ids, *metadata_cols)
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros(len(cells), np.int64), 0
    for level in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            keys = keys << 1 | parity
    return keys


def _locate(
    texts: list[bytes], encoder: DocumentEncoder, id_type: np.dtype, dimensions: int
) -> pa.StructArray:
    ids, bounds = encoder.encode(texts)
    lengths = np.diff(bounds)
    bits = KEY_BITS // dimensions
    chunks = chunk_slices(lengths + HASH_BUCKETS, CELL_BATCH_SIZE)
    points = np.vstack(
        [
            _project(ids[bounds[c.start] : bounds[c.stop]], lengths[c], dimensions)
            for c in chunks
        ]
    )
    # The projections are roughly standard normal, so an approximate normal CDF spreads them evenly over the grid.
    cells = (1 + np.tanh(0.85 * points)) / 2 * (1 << bits)
    keys = hilbert_keys(np.minimum(cells.astype(np.int64), (1 << bits) - 1), bits)
    packed_ids = to_binary_array(ids.astype(id_type), bounds * id_type.itemsize).cast(
        pa.binary()
    )
    return pa.StructArray.from_arrays(
        [keys, lengths, packed_ids], ["curve_key", "doc_tokens", "ids"]
    )


def _project(ids: np.ndarray, lengths: np.ndarray, dimensions: int) -> np.ndarray:
    """Apply a fixed random projection to each document's hashed token counts, sqrt-scaled and L2-normalised.

    The sums are over integer values and therefore exact, so a document's projection does not depend on its batch.
    """
    buckets = (ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> 16) % HASH_BUCKETS
    counts = np.bincount(
        segment_ids(lengths) * HASH_BUCKETS + buckets,
        minlength=len(lengths) * HASH_BUCKETS,
    )
    vectors = np.rint(16 * np.sqrt(counts)).reshape(-1, HASH_BUCKETS)
    signs = 1.0 - 2.0 * (mix64(np.arange(HASH_BUCKETS * dimensions)) & 1).reshape(
        HASH_BUCKETS, dimensions
    )
    return vectors @ signs / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cast_token_ids(batch: pa.RecordBatch, id_type: np.dtype) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype("<u4")
    uint32_ids = to_binary_array(
        ids, lengths_to_offsets(batch["length"].to_numpy()) * ids.itemsize
    ).cast(pa.binary())
    return batch.drop_columns("ids").append_column("ids", uint32_ids)
