"""Licence detection that tolerates reflowed text, insertions and minor edits.

A single suffix automaton indexes the words of all reference phrases and templates. Streaming a text through it
yields the longest match ending at each word. Long matches that occur in the same order in the text and a template
are chained, and a chain that covers most of its template identifies the licence. The scan requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmart.llm.arrays import changes
from reelmart.llm.license_texts import PHRASES, TEMPLATES
from reelmart.llm.suffix_automaton import SuffixAutomaton
from reelmart.llm.tasks import make_text_udf, with_struct_fields
from reelmart.llm.words import LOWER_ALPHANUMERIC, WordBatch

FINDINGS_SCHEMA = """
    n_words long,
    mentions array<struct<label string, phrase string, start long>>,
    spans array<struct<label string, start long, stop long, coverage double>>,
    licenses array<string>,
    score double
"""


class MatchChain(NamedTuple):
    """Chained matches that span text words [`start`, `stop`) and cover `covered` template words up to `template_stop`."""

    covered: int
    start: int
    stop: int
    template_stop: int


class LicenseMatcher:
    """Match licence phrases exactly and templates approximately. A template requires a chain of matches, each at
    least `min_match` words long and at most `max_gap` words apart, covering at least a `min_coverage` fraction of it.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 30,
        min_coverage: float = 0.7,
    ) -> None:
        self._entries = [*phrases, *templates]
        self._n_phrases = len(phrases)
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = WordBatch(
            [text.encode() for _, text in self._entries], LOWER_ALPHANUMERIC
        )
        tokens = words.to_arrow().dictionary_encode()
        self._vocabulary = tokens.dictionary
        self._sizes = words.counts.tolist()
        sequences = [
            part.tolist()
            for part in np.split(tokens.indices.to_numpy(), words.bounds[1:-1])
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min([min_match, *self._sizes[: len(phrases)]])
        phrases_by_state = defaultdict(list)
        for entry, phrase in enumerate(sequences[: len(phrases)]):
            *_, (_, state) = automaton.matching_statistics(phrase)
            phrases_by_state[state].append(entry)
        self._phrases_ending = [
            [
                entry
                for suffix in automaton.suffix_states(state)
                for entry in phrases_by_state[suffix]
            ]
            for state in range(len(automaton.ends))
        ]

    def scan(self, texts: Sequence[bytes]) -> list[dict]:
        words = WordBatch(texts, LOWER_ALPHANUMERIC)
        match_stats = defaultdict(list)
        for text_idx, start, tokens in self._known_runs(words):
            for stop, (length, state) in enumerate(
                self._automaton.matching_statistics(tokens), start + 1
            ):
                if length >= self._shortest:
                    match_stats[text_idx].append((stop, length, state))
        return [
            self._findings(count, match_stats[text_idx])
            for text_idx, count in enumerate(words.counts.tolist())
        ]

    def _known_runs(self, words: WordBatch) -> Iterator[tuple[int, int, list[int]]]:
        """Yield runs of in-vocabulary words long enough to contain a match, as any other word resets the automaton."""
        tokens = (
            pc.index_in(words.to_arrow(), value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        is_run_start = changes(tokens >= 0)
        is_run_start[words.bounds[words.bounds < len(words)]] = True
        starts = np.flatnonzero(is_run_start)
        lengths = np.diff(starts, append=len(words))
        is_candidate = (tokens[starts] >= 0) & (lengths >= self._shortest)
        starts = starts[is_candidate]
        lengths = lengths[is_candidate]
        bounds = words.bounds.tolist()
        for text_idx, start, length in zip(
            words.text_of(starts).tolist(), starts.tolist(), lengths.tolist()
        ):
            yield text_idx, start - bounds[text_idx], tokens[
                start : start + length
            ].tolist()

    def _findings(self, n_words: int, match_stats: list[tuple[int, int, int]]) -> dict:
        mentions = [
            (*self._entries[entry], stop - self._sizes[entry])
            for stop, length, state in match_stats
            for entry in self._phrases_ending[state]
            if self._sizes[entry] <= length
        ]
        chains = self._best_chains(match_stats)
        coverages = {
            entry: chain.covered / self._sizes[entry] for entry, chain in chains.items()
        }
        spans = []
        # Related licences share most of their wording, so when spans overlap, keep the one with the most matched words.
        for entry in sorted(
            chains, key=lambda entry: (-chains[entry].covered, -coverages[entry], entry)
        ):
            chain = chains[entry]
            has_overlap = any(
                start < chain.stop and chain.start < stop for _, start, stop, _ in spans
            )
            if coverages[entry] >= self._min_coverage and not has_overlap:
                spans.append(
                    (self._entries[entry][0], chain.start, chain.stop, coverages[entry])
                )
        return {
            "n_words": n_words,
            "mentions": mentions,
            "spans": spans,
            "licenses": sorted({label for label, *_ in mentions + spans}),
            "score": 1.0 if mentions else max(coverages.values(), default=0.0),
        }

    def _best_chains(
        self, match_stats: list[tuple[int, int, int]]
    ) -> dict[int, MatchChain]:
        """Return the highest-coverage chain of maximal matches for each template."""
        matches = {
            stop - length: (stop, state)
            for stop, length, state in match_stats
            if length >= self._min_match
        }
        best: dict[int, MatchChain] = {}
        active: dict[int, list[MatchChain]] = defaultdict(list)
        for start, (stop, state) in matches.items():
            for entry, template_stop in self._automaton.ends[state]:
                if entry >= self._n_phrases:
                    active[entry] = [
                        chain
                        for chain in active[entry]
                        if start - chain.stop <= self._max_gap
                    ]
                    chain = self._longest_chain(
                        active[entry],
                        MatchChain(stop - start, start, stop, template_stop),
                    )
                    active[entry].append(chain)
                    best[entry] = max(
                        best.get(entry, chain),
                        chain,
                        key=lambda candidate: candidate.covered,
                    )
        return best

    def _longest_chain(
        self, active_chains: list[MatchChain], match: MatchChain
    ) -> MatchChain:
        candidates = [match]
        for chain in active_chains:
            template_advance = match.template_stop - chain.template_stop
            added_words = min(match.covered, match.stop - chain.stop, template_advance)
            if added_words > 0 and template_advance - match.covered <= self._max_gap:
                candidates.append(
                    match._replace(
                        covered=chain.covered + added_words, start=chain.start
                    )
                )
        return max(candidates)


def scan_licenses(docs: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Scan each row's full `text` and add the licence findings as columns, replacing any with the same names.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Word positions are zero-based.
    `mentions` lists every phrase occurrence, `spans` the best span of each matched template, and `licenses` the
    labels from both. `score` is 1 if there is a mention, otherwise the highest coverage of any template.
    Null or empty text has no words and scores 0. Rows are scanned independently, so ids and duplicates have no effect.
    """
    scan_udf = make_text_udf(
        docs.sparkSession, (matcher or LicenseMatcher()).scan, FINDINGS_SCHEMA
    )
    return with_struct_fields(docs, scan_udf("text"))
