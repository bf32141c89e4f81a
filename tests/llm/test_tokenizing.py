from __future__ import annotations

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm.tokenizing import PieceEncoder, tokenizer_file

WHITESPACE_CHARS = "  \n\n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
EDGE_CASE_TOKENS = [
    *WHITESPACE_CHARS,
    *"aSs1'.,<éΣİ中😀\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_TOKENS), max_size=10).map("".join) | st.text(),
    min_size=1,
    max_size=30,
)


@cache
def encoders(name: str, prefix_space: bool) -> tuple[PieceEncoder, Tokenizer]:
    config = json.loads(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return PieceEncoder(json.dumps(config), memory_bytes=2000), Tokenizer.from_str(
        json.dumps(config)
    )


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_cached_piece_encoding_matches_full_text_tokenization(
    name, prefix_space, texts
):
    encoder, tokenizer = encoders(name, prefix_space)
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected
