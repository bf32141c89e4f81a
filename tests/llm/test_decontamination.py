from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from reelmart.definitions import get_query_sql
from reelmart.llm.decontamination import drop_contaminated, find_contamination
from reelmart.llm.queries import benchmark_overlap
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs: list[tuple], items: list[tuple]) -> Counter:
    ngram_index, results = defaultdict(set), Counter()
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        hits, item_ids = set(), set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if words[start : start + ngram_size] in ngram_index:
                    hits.update(range(start, start + ngram_size))
                    item_ids |= ngram_index[words[start : start + ngram_size]] - {None}
        results[
            doc_id,
            len(words),
            len(hits),
            tuple(sorted(item_ids)),
            bool(hits) and 20 * len(hits) >= len(words),
        ] += 1
    return results


def outcome(result_df) -> Counter:
    rows = result_df.collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    )


def test_benchmark_overlap_matches_sql_definition(spark, medium_dir):
    assert_matches_sql(
        benchmark_overlap(spark, medium_dir),
        get_query_sql(benchmark_overlap),
        medium_dir,
    )


@pytest.mark.parametrize("vocabulary", [2, 300])
def test_matches_brute_force_across_item_lengths(spark, vocabulary):
    rng = Random(vocabulary)
    items = [
        (length, random_text(length, length, vocabulary))
        for length in range(1 if vocabulary > 2 else 9, 45)
    ]
    docs = []
    for doc_id in range(150):
        words = rng.choice(items)[1].upper().split()
        excerpt = ", ".join(
            words[rng.choice([0, 0, 3]) :][: rng.choice([12, 13, 14, 99])]
        )
        prefix = random_text(doc_id, rng.randrange(200), vocabulary)
        docs.append((doc_id, f"{prefix} {excerpt}! {random_text(-doc_id, doc_id % 3)}"))
    assert outcome(
        find_contamination(create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA))
    ) == brute_force(docs, items)


def test_edge_case_documents_and_items_match_brute_force(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "echo " * 200),
        (4, "École 中文"),
        (5, "ß 中文"),
        (None, random_text("nameless", 13)),
    ]
    items += [
        (6, random_text("twice", 15)),
        (6, random_text("twice", 15)),
        (6, random_text("first under one id", 20)),
        (7, "ONE"),
    ]
    docs_df = create_df(spark, edge_case_documents())
    benchmark_df = create_df(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(
        with_conflicting_columns(docs_df), with_conflicting_columns(benchmark_df)
    )
    assert outcome(result_df) == brute_force(edge_case_documents(), items)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = random_text("item", 13)
    rows = [
        (1, f"{random_text(1, 247)} {item}"),
        (2, f"{random_text(2, 248)} {item}"),
        (1, "same id, clean"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    benchmark_df = create_df(spark, [(0, item)], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_row_counts(clean_df.select("doc_id", "text")) == Counter(rows[1:])


def test_merges_overlapping_and_adjacent_matches_into_spans(spark):
    item = random_text("item", 30)
    docs_df = create_df(spark, [(1, f"a b {item} {item} c {random_text('item', 14)}")])
    assert find_contamination(
        docs_df, create_df(spark, [(0, item)], ITEM_SCHEMA)
    ).first().spans == [(2, 62), (63, 77)]


def test_handles_empty_inputs(spark):
    docs_df = create_df(spark, [(1, "a b")])
    benchmark_df = create_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert outcome(find_contamination(docs_df, benchmark_df.limit(0))) == {
        (1, 2, 0, (), False): 1
    }
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0
