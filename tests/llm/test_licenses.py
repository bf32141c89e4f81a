from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.license_texts import CORE_PHRASES, TEMPLATES
from reelmart.llm.licenses import LicenseMatcher, scan_licenses
from reelmart.llm.queries import license_findings
from reelmart.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import fetch
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

LETTERS = st.text("abc", max_size=12)


def core_findings(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = [(label, phrase.encode().split()) for label, phrase in CORE_PHRASES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(LETTERS, max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for stop, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        suffixes = [text[start:stop] for start in range(stop)]
        match = next(
            (suffix for suffix in suffixes if any(suffix in seq for seq in sequences)),
            "",
        )
        ends = [
            (i, end)
            for i, seq in enumerate(sequences)
            for end in range(len(seq) + 1)
            if seq[:end].endswith(match)
        ]
        assert length == len(match)
        assert automaton.ends[state] == (ends if match else [])


def test_license_findings_matches_brute_force_on_typical_and_edge_case_rows(
    spark, medium_dir, tmp_path
):
    rows = (
        fetch(medium_dir, "SELECT doc_id, text FROM documents") + edge_case_documents()
    )
    rows += [
        (-1, "cc cc BY-NC cc by nc_under the\nMIT license"),
        (-2, "under the"),
        (-3, "MIT License, cc by ncé"),
    ]
    rows += [(-4, f"{random_text(1, 60_000)} {dict(TEMPLATES)['apache-2']}")]
    with_conflicting_columns(create_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings_df = license_findings(spark, str(tmp_path))
    assert collect_row_counts(findings_df.drop("labels", "score")) == Counter(
        core_findings(*row) for row in rows
    )
    for row in findings_df.collect():
        assert (
            set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


@pytest.mark.parametrize(("label", "template"), TEMPLATES)
def test_edited_template_matches_as_single_span(label, template):
    words = re.findall("[A-Za-z0-9]+", template)
    edited = [
        *words[:6],
        "CHANGED",
        *words[7:-6],
        *random_text(2, 9).split(),
        *words[-6:],
    ]
    (result,) = LicenseMatcher().scan(
        [f"{random_text(1, 25)} {' // '.join(edited)} {random_text(3, 5)}".encode()]
    )
    assert result["spans"] == [
        (label, 25, 25 + len(edited), (len(words) - 1) / len(words))
    ]
    assert result["licenses"] == [label]


def test_scattered_or_reordered_fragments_match_no_license():
    words = dict(TEMPLATES)["mit"].split()
    fragments = [
        " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
    ]
    for result in LicenseMatcher().scan(
        [
            f" {random_text(1, 40)} ".join(fragments).encode(),
            " ".join(fragments[::-1]).encode(),
        ]
    ):
        assert result["licenses"] == [] and 0 < result["score"] < 0.3


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(create_df(spark, [])).count() == 0
