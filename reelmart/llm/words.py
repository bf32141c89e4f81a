"""Batch word tokenization, n-gram hashing and fingerprinting by winnowing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmart.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    changes,
    mix64,
    concat_ranges,
)

SPACE = 0x20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Translation tables for `bytes.translate` that map every word delimiter to a space.
VERBATIM = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
LOWER_ALPHANUMERIC = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)


class FingerprintRuns(NamedTuple):
    """Runs of consecutive windows that share a fingerprint (their minimum n-gram hash)."""

    fingerprints: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


class WordBatch:
    """A tokenized batch of UTF-8 texts, with words indexed from 0 across the whole batch.

    Text `i` contains the words from `bounds[i]` up to `bounds[i + 1]`, and starts at byte `origins[i]` of `data`.
    Word `j` is `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        self._edges = np.flatnonzero(changes(is_word_byte))
        self.starts, self.ends = self._edges[1::2], self._edges[2::2]
        self.origins = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.bounds = np.searchsorted(self._edges, self.origins) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def phrase(self, start: int, stop: int) -> bytes:
        """Join a non-empty range of words with single spaces."""
        return b" ".join(self.data[self.starts[start] : self.ends[stop - 1]].split())

    def to_arrow(self) -> pa.LargeBinaryArray:
        return to_binary_array(self.data, self._edges).take(
            np.arange(1, 2 * len(self), 2)
        )

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read a prefix of up to eight bytes from each byte range as an integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & LOW_BYTES[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        sums = (
            self.heads(self.starts, lengths) + lengths.view(np.uint64) * ODD_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_blocks = (lengths[long_words] - 1) // 8
            indices = np.repeat(long_words, n_blocks)
            offsets = 8 * concat_ranges(np.ones_like(long_words), n_blocks)
            tail_blocks = self.heads(
                self.starts[indices] + offsets, lengths[indices] - offsets
            )
            sums[long_words] += np.add.reduceat(
                mix64(tail_blocks + mix64(offsets)), lengths_to_offsets(n_blocks)[:-1]
            )
        return mix64(sums)

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of `length` words. Use `fit` to mask out those that cross a text boundary."""
        count = max(len(self) - length + 1, 0)
        ngram_hashes = self.hashes[:count].copy()
        for offset in range(1, length):
            ngram_hashes *= ODD_MULTIPLIER
            ngram_hashes += self.hashes[offset : offset + count]
        return ngram_hashes

    def fit(self, length: int) -> np.ndarray:
        """Return a mask of the start positions whose n-gram of `length` words lies within one text."""
        ngram_counts = np.maximum(self.counts - length + 1, 0)
        flags = np.tile([True, False], len(self.counts))
        return np.repeat(
            flags, np.column_stack([ngram_counts, self.counts - ngram_counts]).ravel()
        )

    def winnow(self, window: int, gram: int) -> FingerprintRuns:
        """Select the minimum hash of `gram` consecutive words in every sliding window of `window` words.

        Identical windows select the same hash, so texts that share `window` consecutive words share a fingerprint
        (Schleimer, Wilkerson and Aiken, 2003).
        """
        min_hashes, span = self.run_hashes(gram), 1
        while span <= window - gram:
            step = min(span, window - gram + 1 - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        is_valid_window = self.fit(window)[: len(min_hashes)]
        is_run_start = changes(min_hashes) | changes(is_valid_window)
        is_run_start[self.bounds[self.bounds < len(min_hashes)]] = True
        starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(starts, append=len(min_hashes))
        is_valid = is_valid_window[starts]
        return FingerprintRuns(
            min_hashes[starts[is_valid]].view(np.int64),
            starts[is_valid],
            run_lengths[is_valid],
        )
