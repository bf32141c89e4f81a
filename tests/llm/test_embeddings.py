from __future__ import annotations

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from reelmart.llm.embeddings import SpillForest, embedding_groups
from reelmart.llm.queries import near_duplicate_vectors
from tests.comparison import fetch
from tests.execution import rows_shuffled, collect_task_metrics
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    reference_component_ids,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows: list[tuple]) -> Counter:
    ids, vectors, labels = zip(*rows)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = reference_component_ids(ids, zip(*np.nonzero(adjacency)))
    return Counter(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            component_ids,
            [a == b for a, b in zip(ids, component_ids)],
        )
    )


def make_pairs_with_cosine(cosine: float, num_pairs: int, seed: int) -> np.ndarray:
    planes = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_pairs, 32, 2))
    ).Q
    return np.concatenate([planes[:, :, 0], planes @ [cosine, (1 - cosine**2) ** 0.5]])


def test_near_duplicate_vectors_matches_brute_force(spark, medium_dir):
    rows = fetch(medium_dir, "SELECT vec_id, embedding, label FROM embeddings")
    assert collect_row_counts(near_duplicate_vectors(spark, medium_dir)) == brute_force(
        rows
    )


@pytest.mark.parametrize("spread", [0.22, 0.12])
def test_tiling_gives_exact_link_counts_for_large_cluster(spark, spread):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((120, 16))
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(120, size=500)])
    vectors = centroids[cluster_ids] + spread * rng.standard_normal((800, 16))
    vectors = np.concatenate(
        [vectors, vectors[:40], vectors[-40:], 3 * vectors[100:140]]
    )
    rows = [
        (1000 - index, vector.tolist(), index % 10 // 9)
        for index, vector in enumerate(vectors)
    ]
    forest = SpillForest(leaf_size=64, tile_size=60, miss_rate=1e-9)
    assert collect_row_counts(
        embedding_groups(create_df(spark, rows, EMBEDDING_SCHEMA), forest)
    ) == brute_force(rows)


def test_large_dense_cluster_avoids_quadratic_shuffle(spark, tmp_path):
    rng, results = np.random.default_rng(0), []
    vectors = np.concatenate(
        [1 + 0.05 * rng.standard_normal((6000, 32)), rng.standard_normal((600, 32))]
    )
    df = create_df(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    forest = SpillForest(tile_size=100)
    task_metrics = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: results.extend(embedding_groups(df, forest).collect()),
    )
    assert sorted(row[:3] for row in results) == [
        (n, 5999, 0) if n < 6000 else (n, 0, n) for n in range(6600)
    ]
    # A tiled all-pairs comparison of the cluster would shuffle about 800 copies of each vector.
    assert rows_shuffled(task_metrics) < 50 * len(vectors)


def test_deep_trees_find_pairs_just_above_the_threshold_and_none_below(spark):
    vectors = np.concatenate(
        [
            make_pairs_with_cosine(0.9301, 1000, 1),
            make_pairs_with_cosine(0.9299, 500, 2),
        ]
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    matches = (
        embedding_groups(
            create_df(spark, rows, EMBEDDING_SCHEMA), SpillForest(leaf_size=48)
        )
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.vec_id < 2000 and row.n_links == 1 and row.component_id == row.vec_id % 1000
        for row in matches
    )
    assert len(matches) >= 0.995 * 2000


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 1),
        (23, [1.0, 1.0, 0.0], 0),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (None, [1e300, 1e300], 0),
        (31, [1e-300, 1e-300], 0),
    ]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    assert collect_row_counts(
        embedding_groups(
            with_conflicting_columns(create_df(spark, rows, EMBEDDING_SCHEMA))
        )
    ) == Counter(singletons + linked)


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_df(spark, [], EMBEDDING_SCHEMA)).count() == 0
