from __future__ import annotations

import zlib
from collections import Counter
from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmart.llm.packing import assemble_sequences, hilbert_keys, pack_by_hilbert_order
from reelmart.llm.queries import packed_pieces
from reelmart.llm.tokenizing import DocumentEncoder, tokenizer_file
from tests.comparison import fetch
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, tokenizer_file("byte_bpe_50k.json"), end_id=0)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_covers_every_token_once_without_gaps(
    spark, small_dir, plain_ids
):
    tokens_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text in fetch(small_dir, "SELECT doc_id, text FROM documents")
    }
    global_offset, doc_offsets = 0, Counter()
    for piece in (
        packed_pieces(spark, small_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(global_offset, 1024),
            doc_offsets[piece.doc_id],
        )
        assert 0 < piece.length <= 1024 - piece.offset and piece.doc_tokens == len(
            tokens_by_doc[piece.doc_id]
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        global_offset += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_case_documents_round_trip_through_sequences(spark, encoder, plain_ids):
    pieces_df = pack_by_hilbert_order(
        with_conflicting_columns(create_df(spark, edge_case_documents())),
        encoder,
        sequence_length=64,
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, sequence_length=64)
        .orderBy("sequence_id")
        .collect()
    )
    assert {len(sequence.input_ids) for sequence in sequences} == {64}
    tokens = [token for sequence in sequences for token in sequence.input_ids]
    doc_spans = (
        pieces_df.filter("start = 0")
        .selectExpr("doc_id", "64 * sequence_id + offset", "doc_tokens")
        .collect()
    )
    actual = Counter(
        (doc_id, tuple(tokens[start : start + length]))
        for doc_id, start, length in doc_spans
    )
    assert actual == Counter(
        (doc_id, plain_ids(text)) for doc_id, text in edge_case_documents()
    )
    assert set(tokens[sum(length for *_, length in doc_spans) :]) <= {7}


def test_clusters_documents_by_topic_regardless_of_partitioning(spark, encoder):
    rng = Random(0)
    topics = [
        "red green blue pink grey",
        "cat dog horse cow sheep",
        "one two three four five",
    ]
    topics += ["rain snow wind fog sun"]
    docs_df = create_df(
        spark,
        [(n, " ".join(rng.choices(topics[n % 4].split(), k=200))) for n in range(200)],
    )
    pieces_df = pack_by_hilbert_order(docs_df, encoder)
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    assert all(
        left.curve_key <= right.curve_key for left, right in pairwise(sorted_pieces)
    )
    assert len(list(groupby(piece.doc_id % 4 for piece in sorted_pieces))) <= 20
    assert collect_row_counts(
        pack_by_hilbert_order(docs_df.repartition(5), encoder)
    ) == collect_row_counts(pieces_df)


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        assemble_sequences(
            pack_by_hilbert_order(create_df(spark, []), encoder), pad_id=0
        ).count()
        == 0
    )
