"""Cluster near-duplicates into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from reelmart.llm.arrays import DisjointSets
from reelmart.operators.graph import connect
from reelmart.operators.joins import join_lookup
from reelmart.sources.scratch import checkpoint_iteration


def spanning_edges(
    node_ids: np.ndarray, disjoint_sets: DisjointSets
) -> dict[str, np.ndarray]:
    """Return an edge from each non-root node to its root, preserving the connectivity of the merged pairs."""
    non_roots = np.flatnonzero(node_ids[disjoint_sets.roots] != node_ids)
    return {
        "member": node_ids[non_roots],
        "neighbour": node_ids[disjoint_sets.roots[non_roots]],
    }


def label_components(duplicate_groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Map exact-duplicate groups (`member`, `least_id`) to their component's `label` and minimum id, `component_id`."""
    labels = connect(edges)
    labelled = join_lookup(
        duplicate_groups.select("member", "least_id"), labels, ["member"], "left"
    )
    labelled = labelled.withColumn("label", coalesce("label", "member"))
    components = labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    return checkpoint_iteration(
        join_lookup(labelled, components, ["label"]).drop("least_id"), labels
    )
