from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from reelmart.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text("passage", 60)
QUESTION = random_text("question", 30)
CLEAN = {doc_id: random_text(doc_id, 80) for doc_id in range(60)}
# Synthetic examples that use mild insults as a placeholder for toxic content.
TOXIC = {
    doc_id: f"{random_text(doc_id, 60)} you fool, you utter twit"
    for doc_id in range(100, 120)
}
PLANTED = {
    200: CLEAN[5],
    201: f"{random_text('a', 200)}\n{PASSAGE}",
    202: f"{random_text('b', 200)}\n{PASSAGE}\nThe end.",
    203: f"{random_text('c', 100)} {QUESTION}",
    204: PASSAGE,
    205: random_text("near", 4000),
    206: random_text("near", 4000) + " more",
}


def documents(spark, rows):
    return create_df(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, (CLEAN | TOXIC | PLANTED).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC] if doc_id % 4
    ]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_packed_output_reflects_all_pipeline_stages(spark, corpus_dir):
    tokens_by_doc = {}
    for piece in run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = CLEAN | {
        201: PLANTED[201],
        202: f"{random_text('b', 200)}\nThe end.",
        205: PLANTED[205],
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_substring_dedup_updates_n_chars(spark, corpus_dir):
    docs_df = documents(spark, [(1, PASSAGE), (2, f"Café {PASSAGE}")])
    deduped_df = dict(STAGES)["substring_dedup"](spark, docs_df, corpus_dir)
    assert collect_row_counts(deduped_df) == Counter(
        [(1, PASSAGE, "en", None, len(PASSAGE)), (2, "Café", "en", None, 4)]
    )


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    docs_df = with_conflicting_columns(documents(spark, edge_case_documents()))
    result_df = stage(spark, docs_df, corpus_dir)
    rows = result_df.collect()
    assert {4, 5, 6, 7, 9, 10, None} <= {row.doc_id for row in rows}
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert collect_row_counts(
            docs_df.filter("doc_id IN (4, 5, 6, 7, 10)")
        ) <= Counter(map(tuple, rows))
    assert stage(spark, documents(spark, []), corpus_dir).count() == 0
