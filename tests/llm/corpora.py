"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    _metadata _slice block component_id digest document draw end file fingerprint found given ids length member n_words
    offset part rank record row score shard size slot spans start target toxic words
""".split()


def random_text(seed: object, num_words: int, vocabulary_size: int = 5000) -> str:
    rng = Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(num_words))


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, special characters, and null, extreme and duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (
            5,
            "ÉCOLE école İ ß 中文 😀 no\xa0break nul\x00byte <|endoftext|>\n\n<|endoftext|>",
        ),
        (6, random_text("long", 60_000)),
        (7, "x" * 20_000),
        (8, "echo " * 300),
        (9, random_text("twice", 40)),
        (9, random_text("twice", 40)),
        (10, random_text("first under one id", 40)),
        (10, random_text("second under one id", 40)),
        (None, random_text("nameless", 40)),
        (None, None),
        (-(2**63), random_text("lowest", 30)),
        (2**63 - 1, random_text("highest", 30)),
    ]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def reference_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for index in components[right]:
                components[index] = components[left]
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
