"""Data skew tests: duplicates of one (ID, text) pair make up a third of the table, and no task may receive them all."""

from __future__ import annotations

from itertools import accumulate

import pytest

from reelmart.llm.packing import pack_by_hilbert_order
from reelmart.llm.passages import remove_repeated_passages
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.tokenizing import DocumentEncoder, tokenizer_file
from reelmart.sources.scratch import materialize
from tests.execution import LARGE_DATA_SETTINGS, collect_task_metrics
from tests.llm.corpora import collect_row_counts, random_text

ROWS = 12_000
COPIES = ROWS // 3
REPEATED_TEXT = random_text("repeated", 25)


@pytest.fixture(scope="module")
def docs(spark):
    columns = [
        "if(id % 3 = 0, 0, id) AS doc_id",
        f"if(id % 3 = 0, '{REPEATED_TEXT}', concat('note ', id)) AS text",
    ]
    return materialize(
        spark.range(ROWS, numPartitions=16).selectExpr(*columns, "id AS serial")
    )


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, tokenizer_file("byte_bpe_50k.json"), end_id=0)


@pytest.fixture
def run_evenly(spark, configure, tmp_path):
    """Provide a function that runs an action on many partitions, asserts limited shuffle skew, and returns the result."""
    configure(
        {
            **LARGE_DATA_SETTINGS,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.minPartitionNum": "16",
        }
    )

    def run_and_check_skew(action):
        results = []
        task_metrics = collect_task_metrics(
            spark, tmp_path / "log", lambda: results.append(action())
        )
        assert (
            max(
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            )
            < COPIES / 2
        )
        return results[0]

    return run_and_check_skew


def test_passage_dedup_keeps_text_in_exactly_one_duplicate(docs, run_evenly):
    deduped_df = run_evenly(
        lambda: materialize(remove_repeated_passages(docs, shard_bytes=10_000))
    )
    hot_key_df = deduped_df.filter("doc_id = 0").select("text", "n_words", "n_removed")
    assert collect_row_counts(hot_key_df) == {
        (REPEATED_TEXT, 25, 0): 1,
        ("", 25, 25): COPIES - 1,
    }
    assert collect_row_counts(
        deduped_df.select("doc_id", "serial")
    ) == collect_row_counts(docs.select("doc_id", "serial"))


def test_all_duplicates_are_packed_without_gaps(docs, encoder, run_evenly):
    pieces = run_evenly(
        lambda: pack_by_hilbert_order(docs, encoder).drop("ids").collect()
    )
    offsets, lengths = zip(
        *sorted(
            (1024 * piece.sequence_id + piece.offset, piece.length) for piece in pieces
        )
    )
    assert list(offsets) == [0, *accumulate(lengths[:-1])]
    assert sum(piece.start == 0 for piece in pieces) == ROWS


def test_all_duplicates_are_written_in_order(
    spark, docs, encoder, run_evenly, tmp_path
):
    run_evenly(lambda: write_token_files(docs, f"{tmp_path}/ids", encoder))
    rows = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in docs.collect())
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_near_dedup_keeps_exactly_one_duplicate(docs, run_evenly):
    assert (
        run_evenly(
            lambda: drop_near_duplicates(docs.filter("doc_id < 30"))
            .filter("doc_id = 0")
            .count()
        )
        == 1
    )
