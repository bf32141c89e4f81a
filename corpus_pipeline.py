"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing the `documents`, `labels`
and `benchmark` tables. Every stage except the last returns the retained rows with the input columns.
See each stage's operator for how it handles nulls, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.packing import assemble_sequences
from reelmart.llm.passages import remove_repeated_passages
from reelmart.llm.queries import pack_for_training, read_table, toxicity_model
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.toxicity import drop_toxic
from reelmart.session import start_session
from reelmart.sources.scratch import release, scratch_scope, self_cleaning


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a classifier trained on the `labels` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and update `n_chars`. Drop documents that lose all their words."""
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("given"))
    )
    columns = {name: col("given")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.select(*[column.alias(name) for name, column in columns.items()])


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document chunk with its token IDs."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = self_cleaning(stage)(spark, docs, sf_dir), docs
        release(previous_docs)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and write it as padded training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args()
    spark = start_session("corpus pipeline")
    with scratch_scope(spark):
        assemble_sequences(run(spark, options.data), pad_id=0).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
