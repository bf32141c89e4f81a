"""Exact similarity joins. Candidate pairs are pruned by filters that produce no false negatives."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelmart.operators.joins import join_lookup
from reelmart.operators.ranking import with_row_number
from reelmart.sources.scratch import materialize

ROWS_PER_LANE = 1024


def generate_candidate_pairs(
    df: DataFrame,
    token_col: str,
    frequency_col: str,
    item_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Self-join to pair items that share a token. Other columns get the suffixes `_a` and `_b`.

    `frequency_col` holds an upper bound on the token's row count. Frequent tokens are salted to spread
    their pairs across tasks. If `num_partitions` is omitted, Spark chooses the partition count.
    """
    num_salts = ceil(col(frequency_col) / ROWS_PER_LANE)
    payload_cols = [
        name for name in df.columns if name not in (token_col, frequency_col)
    ]

    def build_join_side(salt, suffix: str) -> DataFrame:
        side_df = df.select(
            token_col,
            salt.alias("_lane"),
            *[col(name).alias(name + suffix) for name in payload_cols],
        )
        return (
            side_df.repartition(num_partitions, token_col, "_lane")
            if num_partitions
            else side_df
        )

    salted_df = build_join_side(pmod(xxhash64(item_col), num_salts), "_a")
    replicated_df = build_join_side(explode(sequence(lit(0), num_salts - 1)), "_b")
    return (
        salted_df.join(replicated_df, [token_col, "_lane"])
        .filter(f"{item_col}_a < {item_col}_b")
        .drop("_lane")
    )


def find_similar_sets(
    df: DataFrame,
    set_id_col: str,
    element_col: str,
    threshold: Fraction,
    min_overlap: int = 1,
) -> DataFrame:
    """Find all set pairs with Jaccard similarity of at least `threshold`. `df` must be deduplicated and materialized.

    Returns `set_a`, `set_b`, `shared` and `similarity`. Uses prefix filtering: with elements ordered by ascending
    frequency, similar sets must share a prefix element, so common elements generate no candidates. Length filters
    and a 64-bit parity signature then prune most candidates, and the rest are verified by exact overlap.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    set_elements = df.selectExpr(f"{set_id_col} AS set", f"{element_col} AS element")
    frequencies = set_elements.groupBy("element").agg(count("*").alias("frequency"))
    set_stats = set_elements.groupBy("set").agg(
        count("*").alias("size"),
        expr("bit_xor(shiftleft(1L, pmod(hash(element), 64)))").alias("signature"),
    )
    enriched_df = join_lookup(
        join_lookup(set_elements, frequencies, ["element"]),
        set_stats.filter(col("size") >= min_overlap),
        ["set"],
    )
    prefixes = (
        with_row_number(
            materialize(enriched_df), "place", ["frequency", "element"], ["set"]
        )
        .withColumn("rest", expr("size - place + 1"))
        .filter(
            f"frequency > 1 AND rest >= {min_overlap:d} AND rest * {denominator} >= size * {numerator}"
        )
    )
    # Meeting the threshold requires an overlap of numerator / (numerator + denominator) of the combined set sizes.
    scaled_required_overlap = f"(size_a + size_b) * {numerator}"
    max_overlap = "least(rest_a, rest_b, (size_a + size_b - bit_count(signature_a ^ signature_b)) DIV 2)"
    candidates = (
        generate_candidate_pairs(prefixes, "element", "frequency", "set")
        .filter(
            f"{max_overlap} * {numerator + denominator} >= {scaled_required_overlap}"
        )
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
    set_a_elements = join_lookup(
        set_elements.withColumnRenamed("set", "set_a"), candidates, ["set_a"]
    )
    shared_elements = set_a_elements.join(
        set_elements.withColumnRenamed("set", "set_b"),
        ["set_b", "element"],
        "left_semi",
    )
    return (
        shared_elements.groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .filter(
            f"shared >= {min_overlap:d} AND shared * {numerator + denominator} >= {scaled_required_overlap}"
        )
        .selectExpr(
            "set_a",
            "set_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def find_one_edit_pairs(df: DataFrame, text: str) -> DataFrame:
    """Find all pairs of distinct, non-empty strings at Levenshtein distance 1, measured in code points.

    Returns the two rows as structs `a` and `b`, ordered by `text`. Strings differ by a substitution when
    deleting the same position from both gives the same result, and by an insertion when a deletion from
    one gives the other. Joining on these deletion variants avoids comparing unrelated strings.
    """
    row_struct = (
        f"struct({', '.join([text, *(name for name in df.columns if name != text)])})"
    )
    deletion_positions = f"explode(sequence(0, length({text}))) AS gap"
    variants = df.selectExpr(
        f"{row_struct} AS row", f"xxhash64({text}) AS origin", deletion_positions
    ).selectExpr(
        "*",
        f"xxhash64(if(gap = 0, row.{text}, overlay(row.{text} PLACING '' FROM gap FOR 1))) AS remainder",
    )
    # Few variants are shared by multiple strings. Finding them needs only hashes, so few strings are shuffled.
    variant_flags = variants.groupBy("remainder").agg(
        expr("min(origin) <> max(origin) AS is_shared")
    )
    shared_variants = variants.join(
        materialize(variant_flags.filter("is_shared").select("remainder")),
        "remainder",
        "left_semi",
    )
    return (
        shared_variants.join(
            shared_variants.selectExpr("remainder", "row AS other", "gap AS other_gap"),
            "remainder",
        )
        .filter("(gap = other_gap AND row < other) OR (gap > 0 AND other_gap = 0)")
        .filter(f"levenshtein(row.{text}, other.{text}, 1) = 1")
        .selectExpr("least(row, other) AS a", "greatest(row, other) AS b")
        .distinct()
    )
