"""Cached tokenization that exactly matches the `tokenizers` library at a fraction of the cost.

BPE tokenizers never merge across pre-tokenizer boundaries, and the same pieces recur throughout a corpus.
Texts are therefore split at guaranteed pre-tokenizer boundaries, and each worker calls the library only
for pieces missing from its cache. Texts are left unsplit if the tokenizer's configuration does not support this.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmart.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    chunk_slices,
    to_list_array,
)

CHUNK_BYTES = 4 << 20
CALL_BYTES = 64 << 10
MAX_CACHE_BYTES = 48 << 20

# Normalizers and pre-tokenizers for which splitting a text into pieces does not change its token ids.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOCAL_PRE_TOKENIZERS = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
]


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


BLANK = _byte_class(rb"[ \n]")
LETTER = _byte_class(rb"[A-Za-z]")
PUNCTUATION = _byte_class(rb"[.,]")
# UTF-8 leading bytes of characters that cannot be whitespace.
VISIBLE = _byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts as token ids, appending `end_id` to each. The tokenizer file need not exist on executors."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.highest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = _worker_encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class PieceEncoder:
    """A tokenizer that caches token ids per piece, with the cache limited to about `memory_bytes`."""

    def __init__(
        self, tokenizer_json: str, memory_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._may_cut = _supports_piecewise_encoding(config)
        # Added tokens are extracted first, so whitespace before one is trailing whitespace and must not be split.
        added_token_first_bytes = {
            token["content"].encode()[0] for token in config["added_tokens"]
        }
        self._visible = bytes(
            flag and byte not in added_token_first_bytes
            for byte, flag in enumerate(VISIBLE)
        )
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        piece_offsets = (
            self._cuts(data, text_offsets) if self._may_cut else np.unique(text_offsets)
        )
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._recall(pieces.dictionary).take(pieces.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where it is safe to split.

        These are text boundaries, a space or newline before a visible character, and a period or comma after a letter.
        """
        byte_classes = (BLANK, self._visible, LETTER, PUNCTUATION)
        is_blank, is_visible, is_letter, is_punct = (
            np.frombuffer(data.translate(table), bool) for table in byte_classes
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_blank[:-1] & is_visible[1:]
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, tokenizing and caching any cache misses.

        A full cache evicts its newest half, since frequent pieces tend to be cached early.
        """
        while self._pieces.nbytes + self._ids.nbytes > self._memory_bytes:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        piece_idx = pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        cache_idx = np.full(len(pieces), -1)
        hits = np.flatnonzero(piece_idx >= 0)
        cache_idx[piece_idx[hits]] = hits
        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        new_ids = [
            self._ask(misses[chunk])
            for chunk in chunk_slices(pc.binary_length(misses).to_numpy(), CALL_BYTES)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        # Arrow's memory pool would otherwise retain the buffers that were just replaced.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def _ask(self, pieces: pa.Array) -> pa.ListArray:
        strings = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(strings) + 1)
        )
        return to_list_array(np.array(encoding.ids, np.int32), offsets)


_worker_encoder = lru_cache(maxsize=1)(PieceEncoder)


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return whether encoding a text piece by piece produces the same token ids as encoding it whole."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        steps = stage.get(steps_key, [stage]) if stage else []
        return [
            {name: value for name, value in step.items() if name != "trim_offsets"}
            for step in steps
        ]

    return (
        all(
            step in LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and get_steps(config["pre_tokenizer"], "pretokenizers") in LOCAL_PRE_TOKENIZERS
        and not any(
            re.search(r"[\s.,]", token["content"])
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
