"""Similarity joins must return exactly the same pairs as a brute-force comparison."""

from __future__ import annotations

from fractions import Fraction
from functools import cache
from itertools import combinations, product
from random import Random

import pytest

from reelmart.operators import similarity
from tests.comparison import collect_row_counts


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_one_edit_pairs_match_brute_force(spark):
    texts = sorted(
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aé𝄞", repeat=length)
    )
    pairs_df = similarity.find_one_edit_pairs(
        spark.createDataFrame(zip(texts), "text string"), "text"
    )
    expected = [(a, b) for a, b in combinations(texts, 2) if edit_distance(a, b) == 1]
    assert sorted((pair.a.text, pair.b.text) for pair in pairs_df.collect()) == expected


@pytest.mark.parametrize(
    ("threshold", "min_shared"),
    [(Fraction(3, 4), 3), (Fraction(1, 3), 1), (Fraction(1), 2)],
)
def test_similar_sets_match_brute_force(spark, monkeypatch, threshold, min_shared):
    monkeypatch.setattr(similarity, "ROWS_PER_LANE", 7)
    rng = Random(1)
    sets = [{0, *rng.sample(range(12), rng.randrange(9))} for _ in range(150)]
    sets += [set(range(start, 400)) for start in (0, 100, 101)]
    df = spark.createDataFrame(
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        "id long, item long",
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= max(min_shared, threshold * len(a | b))
    ]
    assert expected
    assert (
        sorted(
            collect_row_counts(
                similarity.find_similar_sets(df, "id", "item", threshold, min_shared)
            ).elements()
        )
        == expected
    )
