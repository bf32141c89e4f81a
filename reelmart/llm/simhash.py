"""Near-duplicate text detection using SimHash fingerprints and BK-trees.

A single tree over the corpus would not fit in memory and would prune poorly, so fingerprints are sharded by
subsets of their bits such that any two within the radius share a shard (Manku, Jain and Das Sarma, 2007).
Each shard's trees are then joined to its probes, using a broadcast join if the materialized forest is known to
be small and a shuffle join otherwise. Tasks emit spanning edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelmart.llm.arrays import (
    DisjointSets,
    lengths_to_offsets,
    changes,
    from_lists,
    segment_ids,
    chunk_slices,
    concat_ranges,
    to_list_array,
)
from reelmart.llm.clusters import label_components, spanning_edges
from reelmart.llm.tasks import ship_library, make_text_udf, unique_column_name
from reelmart.operators.joins import join_lookup, broadcast_if_small
from reelmart.sources.scratch import materialize, release, checkpoint_iteration

BITS = 64
SEED = 42
FINGERPRINTS_PER_SHARD = 32
SHARED_BANDS = (2, 3, 4)
BATCH_SIZE = 1 << 16
# A forest of many tiny trees takes about ten times its stored size in memory.
MAX_BROADCAST_BYTES = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingles' XXH64 hashes as a signed integer, or 0 if there are no words.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than `shingle_words` is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + BATCH_SIZE].view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `radius`. Null and empty texts have
    fingerprint 0 and are matched like any other. All rows are returned, including duplicates. Null ids are
    excluded from the minimum, so `component_id` is null only if all ids in the component are null. Other columns
    are ignored, and empty input produces an empty result.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    distinct_fingerprints, components = _group_fingerprints(fingerprints, radius)
    release(distinct_fingerprints)
    return join_lookup(fingerprints, components, ["member"]).selectExpr(
        "doc_id", "member AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component, choosing the minimum id and preserving all columns.

    Ties are broken by the lowest text hash, then arbitrarily among rows with the same id and text.
    """
    join_key = unique_column_name(docs, "document")
    distinct_fingerprints, components = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), radius
    )
    canonical_docs = (
        distinct_fingerprints.join(components, "member")
        .groupBy("label")
        .agg(F.min("first").alias("first"))
    )
    canonical_keys = canonical_docs.select(
        concat_ws(" ", "first.doc_id", "first.digest").alias(join_key)
    )
    distinct_docs = docs.withColumn(
        join_key, concat_ws(" ", "doc_id", xxhash64("text"))
    ).dropDuplicates([join_key])
    return distinct_docs.join(canonical_keys, join_key, "left_semi").drop(join_key)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [fingerprint(t, shingle_words) for t in texts],
        "long",
    )
    return docs.select(
        "doc_id", xxhash64("text").alias("digest"), simhash_udf("text").alias("member")
    )


def _group_fingerprints(
    fingerprints: DataFrame, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames that map each distinct fingerprint to its `first` row and its component."""
    first_doc = F.min(
        struct(isnull("doc_id").alias("nameless"), "doc_id", "digest")
    ).alias("first")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("member")
        .agg(first_doc)
        .withColumn("least_id", col("first.doc_id"))
    )
    forest = build_forest(distinct_fingerprints.select("member"), radius)
    components = label_components(distinct_fingerprints, search_forest(forest, radius))
    release(forest)
    return distinct_fingerprints, components


def build_forest(
    fingerprints: DataFrame, radius: int, tree_size: int = 2048
) -> DataFrame:
    """Build and materialize BK-trees over distinct fingerprints (`member`), one row per tree.

    Oversized shards are hash-partitioned into multiple trees of about `tree_size` nodes.
    """
    ship_library(fingerprints.sparkSession)
    masks = shard_masks(fingerprints.count(), radius)
    shard_keys = array(
        *[xxhash64(lit(mask), col("member").bitwiseAND(mask)) for mask in masks]
    )
    members = fingerprints.withColumn("shard", explode(shard_keys))
    num_blocks = ceil(count("*") / tree_size).cast("int").alias("blocks")
    oversized_shards = materialize(
        members.groupBy("shard").agg(num_blocks).filter("blocks > 1")
    )
    members = join_lookup(
        members, broadcast_if_small(oversized_shards), ["shard"], "left"
    ).fillna({"blocks": 1})
    members = members.withColumn("block", pmod(F.hash("member"), "blocks"))
    tree_nodes = members.groupBy("shard", "block", "blocks").agg(
        collect_list("member").alias("nodes")
    )
    schema = "shard long, block int, blocks int, nodes array<long>, edges array<int>"
    return checkpoint_iteration(
        tree_nodes.filter("size(nodes) > 1 OR blocks > 1").mapInArrow(
            _build_bk_trees, schema
        ),
        oversized_shards,
    )


def search_forest(
    forest: DataFrame, radius: int, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return spanning edges (`member`, `neighbour`) connecting all fingerprints within `radius` of each other.

    Each tree's fingerprints probe that tree and all later trees in its shard, with each pair as a separate task.
    """
    join_keys = ["shard", "probe_block", "tree_block"]
    probes = forest.selectExpr(
        "shard",
        "block AS probe_block",
        "explode(sequence(block, blocks - 1)) AS tree_block",
        "nodes AS probes",
    )
    trees = broadcast_if_small(forest, max_broadcast_bytes).selectExpr(
        "shard",
        "explode(sequence(0, block)) AS probe_block",
        "block AS tree_block",
        "nodes",
        "edges",
    )
    block_pairs = probes.repartition(*join_keys).join(trees, join_keys).drop(*join_keys)
    return block_pairs.mapInArrow(
        partial(_search, radius=radius), "member long, neighbour long"
    ).distinct()


def shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    With `radius + n` bands of bits, at least n must match exactly. Above about 67 million fingerprints,
    a larger n is used to produce more, smaller shards; this does not change the matches found.
    """
    for shared_bands in SHARED_BANDS:
        bands = np.array_split(np.int64(1) << np.arange(BITS), radius + shared_bands)
        if num_fingerprints <= FINGERPRINTS_PER_SHARD << (
            BITS * shared_bands // len(bands)
        ):
            break
    return [
        int(np.bitwise_or.reduce(np.concatenate(subset)))
        for subset in combinations(bands, shared_bands)
    ]


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build all BK-trees in each batch, one level at a time.

    A node's edge is encoded as `parent * (BITS + 1) + distance to the parent`, or -1 for the root. Nodes are
    sorted by edge in ascending order, so the children within any distance range are contiguous.
    """
    for batch in _split_batches(batches):
        values, sizes = from_lists(batch["nodes"])
        tree_ids = segment_ids(sizes)
        offsets = lengths_to_offsets(sizes)
        nodes = np.empty_like(values)
        edges = np.empty(len(values), np.int32)
        node_counts = np.zeros_like(sizes)
        edge_keys = np.full(len(values), -1)
        while len(values):
            order = np.lexsort((values, edge_keys, tree_ids))
            values = values[order]
            edge_keys = edge_keys[order]
            tree_ids = tree_ids[order]
            insert_mask = changes(tree_ids) | changes(edge_keys)
            insert_counts = np.bincount(tree_ids[insert_mask], minlength=len(sizes))
            positions = concat_ranges(node_counts, insert_counts)
            node_counts = node_counts + insert_counts
            nodes[offsets[tree_ids[insert_mask]] + positions] = values[insert_mask]
            edges[offsets[tree_ids[insert_mask]] + positions] = edge_keys[insert_mask]
            parent_idx = positions[np.cumsum(insert_mask) - 1][~insert_mask]
            values = values[~insert_mask]
            tree_ids = tree_ids[~insert_mask]
            edge_keys = parent_idx * (BITS + 1) + _hamming_distance(
                values, nodes[offsets[tree_ids] + parent_idx]
            )
        columns = [
            *batch.columns[:-1],
            to_list_array(nodes, offsets),
            to_list_array(edges, offsets),
        ]
        yield pa.record_batch(columns, [*batch.column_names, "edges"])


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Run a vectorized BK-tree search for all probes in each batch.

    From a node at distance d, only edges in [d - radius, d + radius] can lead to a match.
    """
    for batch in _split_batches(batches):
        (probes, probe_counts), (nodes, sizes) = from_lists(
            batch["probes"]
        ), from_lists(batch["nodes"])
        roots = lengths_to_offsets(sizes)[:-1]
        edges = from_lists(batch["edges"])[0] + np.repeat(roots, sizes) * (BITS + 1)
        edges[roots] += 1
        fingerprints, vertex_ids = np.unique(
            np.concatenate([probes, nodes]), return_inverse=True
        )
        components = DisjointSets(len(fingerprints))
        stack = [(np.arange(len(probes)), np.repeat(roots, probe_counts))]
        while stack:
            probe_idx, node_idx = stack.pop()
            distance = _hamming_distance(probes[probe_idx], nodes[node_idx])
            is_match = distance <= radius
            components.union(
                vertex_ids[probe_idx[is_match]],
                vertex_ids[len(probes) + node_idx[is_match]],
            )
            first_child = np.searchsorted(
                edges, node_idx * (BITS + 1) + np.maximum(distance - radius, 1)
            )
            child_counts = (
                np.searchsorted(
                    edges,
                    node_idx * (BITS + 1) + np.minimum(distance + radius, BITS),
                    "right",
                )
                - first_child
            )
            if child_counts.any():
                slices = chunk_slices(child_counts, BATCH_SIZE)
                stack += [
                    (
                        np.repeat(probe_idx[s], child_counts[s]),
                        concat_ranges(first_child[s], child_counts[s]),
                    )
                    for s in slices
                ]
        yield pa.record_batch(spanning_edges(fingerprints, components))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in chunk_slices(
                batch["nodes"].value_lengths().to_numpy(), BATCH_SIZE
            )
        )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
