from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from reelmart.definitions import get_query_sql
from reelmart.llm.passages import remove_repeated_passages
from reelmart.llm.queries import repeated_passages
from tests.comparison import assert_matches_sql
from tests.execution import LARGE_DATA_SETTINGS, final_plan
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)


def brute_force(docs: list[tuple], window: int) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[
            doc_id,
            len(words),
            len(removed),
            tuple(word for pos, word in enumerate(words) if pos not in removed),
        ] += 1
    return results


def outcome(result_df) -> Counter:
    rows = result_df.collect()
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in rows
    )


def make_overlapping_documents(
    seed: int, vocabulary_size: int
) -> list[tuple[int, str]]:
    """Generate documents with shuffled IDs that mix random words with excerpts from earlier documents."""
    rng = Random(seed)
    word_lists = [random_text(seed, 400, vocabulary_size).split()]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            source = word_lists[0] if rng.random() < 0.4 else rng.choice(word_lists)
            start = rng.randint(0, len(source))
            words += source[start : start + rng.randint(1, 300)]
            words += random_text(
                rng.random(), rng.randint(0, 25), vocabulary_size
            ).split()
        word_lists.append(words)
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", "  \t"]) for word in words)
        for words in word_lists
    ]
    return list(zip(rng.sample(range(-50, 500), len(word_lists)), texts))


def test_repeated_passages_matches_sql_definition(spark, medium_dir):
    assert_matches_sql(
        repeated_passages(spark, medium_dir),
        get_query_sql(repeated_passages),
        medium_dir,
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "shard_bytes"),
    [(20, 5000, 1 << 22), (20, 5000, 4000), (20, 2, 20_000), (3, 30, 9000)],
)
def test_overlapping_repeats_match_brute_force(spark, window, vocabulary, shard_bytes):
    docs = make_overlapping_documents(window, vocabulary)
    assert outcome(
        remove_repeated_passages(create_df(spark, docs), window, shard_bytes)
    ) == brute_force(docs, window)


def test_edge_case_rows_match_brute_force_and_preserve_input_columns(spark):
    rows = [
        *edge_case_documents(),
        (11, random_text("long", 60_000)),
        (None, random_text("lowest", 30)),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, rows)), shard_bytes=200_000
    ).cache()
    assert outcome(deduped_df) == brute_force(rows, 20)
    assert collect_row_counts(deduped_df.select("shard", "rank")) == {
        ("own shard", "own rank"): len(rows)
    }


def test_duplicate_rows_give_same_result_with_and_without_shard_overflow(spark):
    repeated = [
        (1, f" {random_text(1, 20)}\n"),
        (2, random_text(2, 19)),
        (3, f"a\xa0b {random_text(1, 30)}"),
        (None, None),
        (4, " "),
    ]
    rows = [*repeated * 20, (0, random_text(1, 25)), (5, random_text(1, 40))]
    small_shards_df, single_shard_df = (
        remove_repeated_passages(create_df(spark, rows), shard_bytes=size)
        for size in (1000, 1 << 22)
    )
    assert collect_row_counts(small_shards_df) == collect_row_counts(single_shard_df)
    assert outcome(small_shards_df) == brute_force(rows, 20)


def test_preserves_whitespace_between_remaining_words(spark):
    passage = random_text(1, 20)
    short_text = random_text(1, 19)
    docs = [
        (1, f" {passage}\n"),
        (2, f"\tA  b.\n{passage}\nC\td "),
        (3, f"E\n\n{passage} "),
        (4, short_text),
        (5, None),
    ]
    texts = dict(
        remove_repeated_passages(create_df(spark, docs))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {
        1: f" {passage}\n",
        2: "\tA  b.\nC\td ",
        3: "E",
        4: short_text,
        5: None,
    }


def test_plan_has_single_file_scan(spark, configure, small_dir):
    configure(LARGE_DATA_SETTINGS)
    assert final_plan(repeated_passages(spark, small_dir)).count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).count() == 0
