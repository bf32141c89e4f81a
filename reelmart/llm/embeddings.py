"""Detect near-duplicate embeddings using a forest of random-projection spill trees.

Each node splits its vectors on a random hyperplane, and vectors close to the plane go to both children. Exact
cosine similarity is computed only within leaves. The planes pass through the origin and are derived from the
node id, so no tree is stored and the probability of missing a pair is known regardless of the data.

Tasks never emit the full list of pairs. Each pair is counted in only one of its shared leaves, and a task returns
a link count and a spanning edge per vector. Exact duplicates are collapsed before comparison. Oversized leaves,
which are unavoidable with many near-duplicates, are split into tiles across tasks. A leaf's dense core is verified
against its centroid, which guarantees that all its pairs are linked, so it is only compared with the rest of the leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist, fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.arrays import (
    DisjointSets,
    lengths_to_offsets,
    from_lists,
    mix64,
    segment_ids,
    to_list_array,
)
from reelmart.llm.clusters import label_components
from reelmart.llm.tasks import ship_library
from reelmart.operators.joins import join_lookup, broadcast_if_small
from reelmart.sources.scratch import materialize, release, checkpoint_iteration

NUM_PROJECTIONS = 512
VECTOR_BATCH_SIZE = 2048
LEAF_BATCH_SIZE = 1024
MAX_CORES = 512
NO_CORE = -1
VALID_VECTOR_FILTER = """
    label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


@dataclass(frozen=True)
class SpillForest:
    """Configuration for a spill-tree similarity search.

    Tree depth is chosen to give leaves of about `leaf_size` vectors. The number of trees is chosen so that a pair
    exactly at `threshold` is missed with probability about `miss_rate`; more similar pairs are missed less often.
    A vector goes to both children if its projection, which is standard normal, is within `spill` of zero.
    """

    threshold: float = 0.93
    leaf_size: int = 128
    spill: float = 0.1
    miss_rate: float = 1e-4
    tile_size: int = 1024
    seed: int = 0

    def trees(self, depth: int) -> int:
        tree_miss_rate = 1 - (1 - self._parting_chance) ** depth
        return (
            math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))
            if tree_miss_rate
            else 1
        )

    @cached_property
    def _parting_chance(self) -> float:
        """Probability that a single split separates a pair at the similarity threshold.

        This happens when half the gap between their projections exceeds the magnitude of their mean by `spill`.
        """
        mean_std = math.sqrt((1 + self.threshold) / 2)
        half_gap_std = math.sqrt((1 - self.threshold) / 2)
        half_gaps = [
            half_gap_std * NormalDist().inv_cdf(p) for p in np.arange(0.5005, 1, 0.001)
        ]
        return fmean(
            2 * NormalDist().cdf(max(half_gap - self.spill, 0) / mean_std) - 1
            for half_gap in half_gaps
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each vector to its `leaves` in every tree under its `root`, and drop the `depth` column."""
        for batch in batches:
            shapes = np.column_stack(
                [batch["embedding"].value_lengths(), batch["depth"]]
            )
            for shape in np.unique(shapes, axis=0):
                group = batch.filter((shapes == shape).all(axis=1))
                for start in range(0, len(group), VECTOR_BATCH_SIZE):
                    rows = group.slice(start, VECTOR_BATCH_SIZE)
                    leaves = self._descend(
                        _unit_vectors(rows["embedding"]),
                        rows["root"].to_numpy(),
                        shape[1],
                    )
                    yield rows.drop_columns("depth").append_column("leaves", leaves)

    def _descend(
        self, unit_vectors: np.ndarray, roots: np.ndarray, depth: int
    ) -> pa.ListArray:
        projections = unit_vectors @ np.random.default_rng(self.seed).standard_normal(
            (unit_vectors.shape[1], NUM_PROJECTIONS)
        )
        nodes = mix64(
            mix64(roots)[:, None] + np.arange(self.trees(depth), dtype=np.uint64)
        ).ravel()
        vector_idx = np.repeat(np.arange(len(unit_vectors)), self.trees(depth))
        for _ in range(depth):
            projection = projections[vector_idx, nodes % NUM_PROJECTIONS]
            parent, side = np.nonzero(
                np.column_stack([projection < self.spill, projection >= -self.spill])
            )
            vector_idx = vector_idx[parent]
            nodes = mix64(nodes[parent] + side.astype(np.uint64) + 1)
        return to_list_array(
            nodes.view(np.int64),
            lengths_to_offsets(np.bincount(vector_idx, minlength=len(unit_vectors))),
        )

    def compare(self, key: tuple, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs between two blocks of a leaf, skipping those that share a core or a lower leaf id."""
        leaf, low, high = (part.as_py() for part in key)
        members, copies, core, block = (
            tile[name].to_numpy() for name in ("member", "copies", "core", "block")
        )
        unit_vectors = _unit_vectors(tile["embedding"].combine_chunks())
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        is_match = unit_vectors[left] @ unit_vectors[right].T >= self.threshold
        is_match = np.triu(is_match, 1) if low == high else is_match
        is_match &= (core[left, None] != core[right]) | (core[right] == NO_CORE)
        rows = is_match.any(axis=1)
        columns = is_match.any(axis=0)
        left = left[rows]
        right = right[columns]
        is_match = is_match[rows][:, columns]
        is_match &= ~_shares_earlier_leaf(
            tile["leaves"].combine_chunks(), leaf, left, right
        )

        n_links = np.zeros(len(members), np.int64)
        components = DisjointSets(len(members))
        n_links[left] += is_match @ copies[right]
        n_links[right] += copies[left] @ is_match
        rows, columns = np.nonzero(is_match)
        components.union(left[rows], right[columns])
        return pa.table(
            {
                "member": members,
                "neighbour": members[components.roots],
                "n_links": n_links,
            }
        ).filter(n_links > 0)


def embedding_groups(
    vectors: DataFrame, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`, `label`) into connected components of near-duplicates.

    Two rows are linked if they have the same label and their cosine similarity is at least the threshold.
    The output has `vec_id`, `n_links` (number of directly linked rows), `component_id` (the minimum id in the
    component) and `kept` (whether the row has that id). Rows with a null label, and vectors that are null, empty,
    zero or contain a null or non-finite value, are never linked. Nor are vectors of different dimensions.
    Duplicate rows link to each other and get the same result. Null ids are ignored when taking the minimum.
    Other columns are ignored, and empty input gives an empty result.
    """
    ship_library(vectors.sparkSession)
    df = vectors.select("vec_id", "label", "embedding")
    is_valid = coalesce(expr(VALID_VECTOR_FILTER), lit(False))
    indexed = _with_cores(_assign_leaves(df.filter(is_valid), forest), forest)
    edges = _verify_candidates(indexed, forest)
    components = label_components(
        indexed, edges.select("member", "neighbour").distinct()
    )
    degrees = edges.groupBy("member").agg(F.sum("n_links").alias("n_links"))
    members = indexed.join(components.drop("label"), "member").join(
        degrees, "member", "left"
    )
    members = members.selectExpr(
        "label",
        "embedding",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "component_id",
    )

    clustered = materialize(
        join_lookup(df.filter(is_valid), members, ["label", "embedding"]).drop(
            "label", "embedding"
        )
    )
    release(indexed, edges, components)
    singletons = df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered.unionByName(singletons).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _assign_leaves(vectors: DataFrame, forest: SpillForest) -> DataFrame:
    """Deduplicate vectors per label and materialize each with a `member` id, a count of `copies` and its `leaves`."""
    members = vectors.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("least_id"), count("*").alias("copies")
    )
    id_columns = {
        "member": monotonically_increasing_id(),
        "root": xxhash64("label", size("embedding")),
    }
    members = materialize(members.withColumns(id_columns))
    levels = log(1 / NormalDist().cdf(forest.spill), count("*") / forest.leaf_size)
    depths = members.groupBy("root").agg(greatest(ceil(levels), lit(0)).alias("depth"))
    schema = members.withColumn("leaves", lit(None).cast("array<long>")).schema
    return checkpoint_iteration(
        join_lookup(members, depths, ["root"]).mapInArrow(forest.route, schema), members
    )


def _with_cores(indexed: DataFrame, forest: SpillForest) -> DataFrame:
    """Add each vector's `core`: the largest oversized leaf whose centroid is within half the threshold angle.

    By the triangle inequality, any two vectors in a core are linked. Only the `MAX_CORES` largest oversized
    leaves get a core; the rest fall back to all-pairs comparison.
    """
    exploded = indexed.select("root", "embedding", explode("leaves").alias("leaf"))
    oversized_leaves = (
        exploded.groupBy("leaf").count().filter(col("count") > forest.tile_size)
    )
    largest_leaves = broadcast(
        oversized_leaves.orderBy(desc("count"), "leaf").limit(MAX_CORES)
    )
    centroids = (
        exploded.join(largest_leaves, "leaf")
        .select("root", "leaf", "count", posexplode("embedding").alias("axis", "value"))
        .groupBy("root", "leaf", "count", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("root", "leaf", "count")
        .agg(expr("array_sort(collect_list(struct(axis, value))).value AS centre"))
        .toArrow()
        .sort_by([("count", "descending"), ("leaf", "ascending")])
    )
    min_cosine = math.sqrt((1 + forest.threshold) / 2) + 1e-9

    def assign_cores(roots: pa.Array, embeddings: pa.Array) -> pa.Array:
        cores = np.full(len(roots), NO_CORE)
        for root in centroids["root"].unique().to_pylist():
            core_ids, rows = (
                np.flatnonzero(column.to_numpy() == root)
                for column in (centroids["root"], roots)
            )
            if len(rows):
                unit_centroids = _unit_vectors(
                    centroids["centre"].take(core_ids).combine_chunks()
                )
                is_near = (
                    _unit_vectors(embeddings.take(rows)) @ unit_centroids.T
                    >= min_cosine
                )
                cores[rows] = np.where(
                    is_near.any(axis=1), core_ids[is_near.argmax(axis=1)], NO_CORE
                )
        return pa.array(cores)

    return checkpoint_iteration(
        indexed.withColumn(
            "core", arrow_udf(assign_cores, "long")("root", "embedding")
        ),
        indexed,
    )


def _verify_candidates(indexed: DataFrame, forest: SpillForest) -> DataFrame:
    """Materialize the edges of each tile and core: a `member`, a connected `neighbour` and a partial `n_links` count.

    An oversized leaf is split into `tight` blocks for its largest core and `loose` blocks for its other vectors.
    Tight blocks are only compared with loose blocks.
    """
    exploded = indexed.select(
        "member",
        "copies",
        "core",
        "embedding",
        "leaves",
        explode("leaves").alias("leaf"),
    )
    largest_core = F.max(when(col("core") != NO_CORE, struct("count", "core"))).alias(
        "largest"
    )
    leaf_sizes = (
        exploded.groupBy("leaf", "core")
        .count()
        .groupBy("leaf")
        .agg(F.sum("count").alias("size"), largest_core)
    )
    oversized_leaves = materialize(
        leaf_sizes.filter(col("size") > forest.tile_size).selectExpr(
            "leaf",
            "largest.core AS main_core",
            f"ceil(nvl(largest.count, 0) / {forest.tile_size}) AS tight",
            f"ceil((size - nvl(largest.count, 0)) / {forest.tile_size}) AS loose",
        )
    )
    tiles = (
        join_lookup(exploded, broadcast_if_small(oversized_leaves), ["leaf"], "left")
        .fillna({"tight": 0, "loose": 1})
        .filter("loose > 0")
        .selectExpr(
            *exploded.columns,
            "if(core = main_core, loose + pmod(hash(member), tight), pmod(hash(member), loose)) AS block",
            "explode(sequence(0, if(core = main_core, loose, loose + tight) - 1)) AS other",
        )
        .selectExpr(
            *exploded.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .groupBy("leaf", "low", "high")
    )
    schema = "member long, neighbour long, n_links long"
    tile_edges = tiles.applyInArrow(lambda key, tile: forest.compare(key, tile), schema)
    core_members = indexed.filter(col("core") != NO_CORE)
    cores = broadcast(
        core_members.groupBy("core").agg(
            F.min("member").alias("neighbour"), F.sum("copies").alias("size")
        )
    )
    core_edges = core_members.join(cores, "core").selectExpr(
        "member", "neighbour", "size - copies AS n_links"
    )
    return checkpoint_iteration(tile_edges.unionByName(core_edges), oversized_leaves)


def _unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shares_earlier_leaf(
    leaves: pa.ListArray, leaf: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) pairs that share a leaf with an id less than `leaf`."""
    leaf_ids, counts = from_lists(leaves.take(np.concatenate([left, right])))
    vector_idx = segment_ids(counts)[leaf_ids < leaf]
    earlier_leaves, leaf_idx = np.unique(leaf_ids[leaf_ids < leaf], return_inverse=True)
    shares_leaf = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(earlier_leaves), LEAF_BATCH_SIZE):
        in_batch = (leaf_idx >= start) & (leaf_idx < start + LEAF_BATCH_SIZE)
        membership = np.zeros(
            (len(counts), min(LEAF_BATCH_SIZE, len(earlier_leaves) - start)), np.float32
        )
        membership[vector_idx[in_batch], leaf_idx[in_batch] - start] = 1
        shares_leaf |= membership[: len(left)] @ membership[len(left) :].T > 0
    return shares_leaf
