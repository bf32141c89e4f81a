from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelmart.llm.queries import stored_token_ids
from reelmart.llm.token_files import (
    StripeLayout,
    look_up_documents,
    read_token_files,
    write_token_files,
)
from reelmart.llm.tokenizing import DocumentEncoder, tokenizer_file
from tests.comparison import fetch
from tests.execution import rows_scanned
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=2)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


@pytest.fixture(scope="module")
def striped(spark, encoder, tmp_path_factory):
    """Write one multi-stripe ORC file with the even document IDs below 24,000 and return its directory."""
    output_dir = tmp_path_factory.mktemp("tokens") / "striped"
    docs_df = create_df(
        spark, [(2 * i, random_text(i, 12)) for i in range(12_000)]
    ).coalesce(1)
    write_token_files(
        docs_df,
        str(output_dir),
        encoder,
        StripeLayout(stripe_bytes=1 << 16, false_positives=0.0001),
    )
    return output_dir


def test_stored_token_ids_match_reference_tokenizer(
    spark, configure, small_dir, plain_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, offset = [], 0
    for doc_id, text in fetch(
        small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        token_ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(stored_token_ids(spark, small_dir).collect()) == expected


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, encoder, plain_ids, tmp_path
):
    write_token_files(
        with_conflicting_columns(create_df(spark, edge_case_documents())),
        f"{tmp_path}/ids",
        encoder,
    )
    rows = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    expected = Counter(
        (doc_id, plain_ids(text)) for doc_id, text in edge_case_documents()
    )
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        *sorted(row.doc_id for row in rows[:-2]),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_stripes_have_run_length_encoding_indexes_and_bloom_filters(spark, striped):
    (orc_path,), orc = striped.glob("*.orc"), spark._jvm.org.apache.orc.OrcFile
    options = orc.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(orc_path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    doc_id_column, token_column = 1, 6
    assert len(reader.getStripes()) > 2
    assert {
        (doc_id_column, "ROW_INDEX"),
        (doc_id_column, "BLOOM_FILTER_UTF8"),
        (token_column, "ROW_INDEX"),
    } <= streams
    assert footer.getColumns(token_column).getKind().name() == "DIRECT_V2"


def test_multi_stripe_file_is_read_as_multiple_partitions(spark, configure, striped):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    docs_df = read_token_files(spark, str(striped))
    assert docs_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_lookups_skip_row_groups_by_range_and_by_bloom_filter(
    spark, striped, plain_ids
):
    assert tuple(
        look_up_documents(spark, str(striped), [9000]).first().token_ids
    ) == plain_ids(random_text(4500, 12))
    assert 0 < rows_scanned(look_up_documents(spark, str(striped), [9000])) <= 1000
    assert rows_scanned(look_up_documents(spark, str(striped), [9001, 15_001])) == 0


def test_write_fails_if_output_directory_exists(spark, encoder, striped):
    with pytest.raises(AnalysisException):
        write_token_files(create_df(spark, [(1, "a")]), str(striped), encoder)


def test_empty_table_round_trips(spark, encoder, tmp_path):
    write_token_files(create_df(spark, []), f"{tmp_path}/ids", encoder)
    assert read_token_files(spark, f"{tmp_path}/ids").count() == 0
