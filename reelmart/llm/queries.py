"""Summary reports that run each operator on a full table in a data directory with production settings.

Reports contain counts and checksums instead of texts and token ids, so runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from reelmart.llm.decontamination import find_contamination
from reelmart.llm.embeddings import embedding_groups
from reelmart.llm.html.extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from reelmart.llm.license_texts import CORE_PHRASES
from reelmart.llm.licenses import scan_licenses
from reelmart.llm.packing import pack_by_hilbert_order
from reelmart.llm.passages import remove_repeated_passages
from reelmart.llm.resharding import ShardedTable, reshard, row_size
from reelmart.llm.simhash import simhash_groups
from reelmart.llm.token_files import read_token_files, with_checksums, write_token_files
from reelmart.llm.tokenizing import DocumentEncoder, tokenizer_file
from reelmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from reelmart.sources.scratch import new_scratch_path


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and connected component (Hamming distance <= 4)."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ORC, then read them back to report each document's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    encoder = DocumentEncoder(
        spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    write_token_files(read_table(spark, data_dir, "documents"), output_path, encoder)
    return with_checksums(read_token_files(spark, output_path))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows, and hash the deduplicated text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's edges and connected component within its label (cosine similarity >= 0.93)."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are used for evaluation and never for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in `data_dir`, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and, separately, the positions and labels of the three core phrases."""
    phrases = [phrase for _, phrase in CORE_PHRASES]
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "core", F.filter("mentions", lambda mention: mention["phrase"].isin(phrases))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(core)) AS n_base",
        "array_min(core.start) AS first_word",
        "array_max(core.start) AS last_word",
        "array_join(array_sort(array_distinct(core.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "score",
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token ids and their checksum."""
    encoder = DocumentEncoder(
        docs.sparkSession, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    pieces = pack_by_hilbert_order(docs, encoder).withColumn("ids_crc32", crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing in Hilbert curve order."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with benchmark items, and summarize the matched items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on a sample of pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(label_by_markup(pages)))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    num_shards: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebalance the documents into shards of equal byte size and report each document's new shard and slot."""
    source = ShardedTable.of_files(spark, table_path(data_dir, "documents"))
    resharded, _ = reshard(
        spark, source, num_shards, output_dir or new_scratch_path(spark, "shards")
    )
    return resharded.read(spark).select(
        "doc_id",
        row_size().alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
