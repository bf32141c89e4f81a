from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from reelmart.llm.queries import near_duplicate_documents
from reelmart.llm.simhash import (
    drop_near_duplicates,
    build_forest,
    search_forest,
    shard_masks,
    simhash_groups,
)
from tests.comparison import fetch
from tests.execution import LARGE_DATA_SETTINGS, final_plan, collect_task_metrics
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    reference_component_ids,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints: list[int], radius: int = 4) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count() <= radius
    ]


def brute_force(docs: list[tuple]) -> Counter:
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    return Counter(
        zip(ids, fingerprints, reference_component_ids(ids, close_pairs(fingerprints)))
    )


def test_near_duplicate_query_matches_brute_force(spark, medium_dir):
    rows = near_duplicate_documents(spark, medium_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    expected = brute_force(fetch(medium_dir, "SELECT doc_id, text FROM documents"))
    assert (
        Counter(
            (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
        )
        == expected
    )


def test_simhash_groups_match_brute_force_on_edge_cases(spark):
    rows = simhash_groups(
        with_conflicting_columns(create_df(spark, edge_case_documents()))
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows
    ) == brute_force(edge_case_documents())


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast_bytes"),
    [(4, 2048, 1 << 30), (4, 16, 0), (1, 16, 0)],
)
def test_forest_search_matches_brute_force_components(
    spark, configure, radius, tree_size, broadcast_bytes
):
    rng = Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(900):
        base = fingerprints[0] if rng.random() < 0.3 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = [value - 2**63 for value in set(fingerprints)]
    configure(LARGE_DATA_SETTINGS)

    forest_df = build_forest(
        create_df(spark, zip(fingerprints), "member long"), radius, tree_size
    )
    edges_df = search_forest(forest_df, radius, broadcast_bytes)
    actual_pairs = [
        (fingerprints.index(member), fingerprints.index(neighbour))
        for member, neighbour in edges_df.collect()
    ]
    assert reference_component_ids(
        fingerprints, actual_pairs
    ) == reference_component_ids(fingerprints, close_pairs(fingerprints, radius))
    assert forest_df.selectExpr("max(size(nodes))").first()[0] <= 2 * tree_size
    assert ("BroadcastHashJoin" in final_plan(edges_df)) == bool(broadcast_bytes)


def test_child_nodes_are_keyed_by_hamming_distance_to_parent(spark):
    for tree in build_forest(spark.range(300).toDF("member"), radius=4).collect():
        assert tree.edges == sorted(set(tree.edges))
        for node, edge in zip(tree.nodes[1:], tree.edges[1:]):
            assert (node ^ tree.nodes[edge // 65]).bit_count() == edge % 65


@pytest.mark.parametrize("fingerprints", [10, 10**7, 10**9, 10**11])
def test_fingerprints_within_radius_share_a_shard_at_any_scale(fingerprints):
    masks = shard_masks(fingerprints, 4)
    rng = Random(2)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = random_text(1, 3000)
    text_b = random_text(2, 50)
    text_c = random_text(3, 50)
    rows = [
        (7, text_a),
        (3, text_a + " more"),
        (9, text_a.upper()),
        (5, text_b),
        (5, text_b),
        (None, text_b),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            [*rows, (None, text_c), (11, None), (12, ""), (3, random_text(4, 50))],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (3, text_a + " more"),
        (5, text_b),
        (None, text_c),
        (11, None),
        (3, random_text(4, 50)),
    ]
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        expected
    )


def test_deduplication_shuffles_text_once(spark, configure, tmp_path):
    configure(LARGE_DATA_SETTINGS)
    deduplicated_df = drop_near_duplicates(
        create_df(
            spark,
            [(doc_id, Random(doc_id).randbytes(5000).hex()) for doc_id in range(100)],
        )
    )
    task_metrics = collect_task_metrics(
        spark, tmp_path / "log", deduplicated_df.collect
    )
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        )
        < 1.2 * 100 * 10_000
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).count() == 0
