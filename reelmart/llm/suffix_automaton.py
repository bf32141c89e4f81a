"""A generalized suffix automaton: a compact index of every substring of multiple sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built in linear time (Blumer et al., 1985).

    Each state represents the substrings that share the same end positions. `ends[state]` lists those
    positions as (sequence index, exclusive end offset).
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._suffix, self._longest = [-1], [0]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = ROOT
            for end_pos, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_idx, end_pos))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_idx, end_pos in prefixes:
            for suffix_state in self.suffix_states(state):
                self.ends[suffix_state].append((sequence_idx, end_pos))

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest matching substring ending at each token."""
        state = length = ROOT
        for token in tokens:
            while state != ROOT and token not in self._moves[state]:
                state = self._suffix[state]
                length = self._longest[state]
            state = self._moves[state].get(token, ROOT)
            length = length + 1 if state != ROOT else 0
            yield length, state

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield `state` and every state along its suffix links, excluding the root."""
        while state != ROOT:
            yield state
            state = self._suffix[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._solid_target(last, token)
        new_state = self._add_state({}, ROOT, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._suffix[last]
        if last >= 0:
            self._suffix[new_state] = self._solid_target(last, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._suffix[target], self._longest[state] + 1
        )
        self._suffix[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._suffix[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._suffix.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
