"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window, so matching
windows always share a fingerprint. Candidates are found by joining on fingerprint, then expanded to full windows
and verified by exact match. A fixed-size Bloom filter of benchmark fingerprints prunes most non-matches before the
join, so texts are scanned once and never shuffled. A larger benchmark only raises the filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from reelmart.llm.tasks import make_text_udf, unique_column_name
from reelmart.llm.words import LOWER_ALPHANUMERIC, WordBatch
from reelmart.operators.joins import join_lookup, broadcast_if_small
from reelmart.sources.scratch import materialize, checkpoint_iteration

# A seed holds a fingerprint and the words of the consecutive windows that selected it, from word offset `start`.
SEEDS = "n_words long, seeds array<struct<fingerprint long, width int, start long, words string>>"
BLOOM_INDEX_BITS = 18
MAX_SEED_WINDOWS = 64
DOCUMENT_KEY = ["doc_id", "digest"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, tolerance: int = 20
) -> DataFrame:
    """Measure each document's overlap with the benchmark items (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window`
    consecutive words of an item, or the whole item if it is shorter. The output has `doc_id`, `n_words`, `n_hit`
    (words covered by a matching window), the `spans` of those words, the sorted matching `item_ids`, and
    `contaminated`, which is true if there is a match and at least 1 / `tolerance` of the words are covered.

    Null and empty texts have no words in either input, and long texts are not truncated. Every row is returned
    and scored on its own text, even if its id is null or duplicated. Items with the same id count as one. Items
    with a null id still match but are omitted from `item_ids`. Other columns are ignored. An empty benchmark
    produces no matches.
    """
    return _score_contamination(docs, benchmark, window, tolerance).drop("digest")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, tolerance: int = 20
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    digest_col = unique_column_name(docs, "digest")
    flagged = materialize(
        _score_contamination(docs, benchmark, window, tolerance)
        .filter("contaminated")
        .select(*DOCUMENT_KEY)
    )
    lookup = broadcast_if_small(flagged).toDF("doc_id", digest_col)
    return join_lookup(
        docs.withColumn(digest_col, xxhash64("text")),
        lookup,
        ["doc_id", digest_col],
        "left_anti",
    ).drop(digest_col)


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, tolerance: int
) -> DataFrame:
    spark = docs.sparkSession
    item_seeds_udf = make_text_udf(
        spark, lambda texts: [_item_seeds(text, window) for text in texts], SEEDS
    )
    item_seeds = materialize(
        benchmark.select("item_id", inline(item_seeds_udf("text")["seeds"]))
    )
    widths = [row.width for row in item_seeds.select("width").distinct().collect()]
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))

    doc_seeds_udf = make_text_udf(
        spark, lambda texts: _extract_seeds(texts, widths, bloom_filter.value), SEEDS
    )
    fingerprinted = docs.select(
        "doc_id", xxhash64("text").alias("digest"), doc_seeds_udf("text").alias("found")
    )
    fingerprinted = materialize(fingerprinted.select(*DOCUMENT_KEY, "found.*"))
    doc_seeds = fingerprinted.select(*DOCUMENT_KEY, inline("seeds"))
    candidates = join_lookup(
        doc_seeds,
        item_seeds.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )

    item_windows = (
        _expand_seeds_to_windows(item_seeds).select("words", "item_id").distinct()
    )
    matches = join_lookup(
        _expand_seeds_to_windows(candidates),
        item_windows.select("words").distinct(),
        ["words"],
        "left_semi",
    )
    item_matches = join_lookup(
        matches.select(*DOCUMENT_KEY, "words").distinct(), item_windows, ["words"]
    )
    items_by_doc = item_matches.groupBy(*DOCUMENT_KEY).agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    overlaps = checkpoint_iteration(
        join_lookup(_merge_windows_into_spans(matches), items_by_doc, DOCUMENT_KEY),
        item_seeds,
    )

    scored = join_lookup(fingerprinted.drop("seeds"), overlaps, DOCUMENT_KEY, "left")
    scored = scored.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    scored = scored.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start)"),
    )
    is_contaminated = expr(f"n_hit > 0 AND {tolerance} * n_hit >= n_words").alias(
        "contaminated"
    )
    return scored.select(
        *DOCUMENT_KEY, "n_words", "n_hit", "spans", "item_ids", is_contaminated
    )


def _item_seeds(text: bytes, window: int) -> dict:
    width = min(window, len(text.translate(LOWER_ALPHANUMERIC).split()))
    return _extract_seeds([text], [width] if width else [])[0]


def _extract_seeds(
    texts: Sequence[bytes],
    widths: Sequence[int],
    bloom_filter: np.ndarray | None = None,
) -> list[dict]:
    """Extract seeds by winnowing at each window width, pruning them with the Bloom filter if one is given."""
    words = WordBatch(texts, LOWER_ALPHANUMERIC)
    results = [{"n_words": count, "seeds": []} for count in words.counts.tolist()]
    for width in widths:
        runs = np.column_stack(
            words.winnow(width, gram=max(min(width, 5), (width + 1) // 2))
        )
        if bloom_filter is not None:
            runs = runs[_may_contain(bloom_filter, runs[:, 0])]
        for text_idx, (fingerprint, run_start, n_windows) in zip(
            words.text_of(runs[:, 1]), runs.tolist()
        ):
            for start in range(run_start, run_start + n_windows, MAX_SEED_WINDOWS):
                stop = min(start + MAX_SEED_WINDOWS, run_start + n_windows) + width - 1
                phrase = words.phrase(start, stop).decode(errors="backslashreplace")
                results[text_idx]["seeds"].append(
                    (fingerprint, width, start - words.bounds[text_idx], phrase)
                )
    return results


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a fingerprint's high bits select a block and its low bits set three bits in it."""
    block_idx = shiftrightunsigned("fingerprint", 64 - BLOOM_INDEX_BITS).alias("word")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in (6, 12, 18)
    )
    blocks = seeds.groupBy(block_idx).agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    bloom_filter = np.zeros(1 << BLOOM_INDEX_BITS, np.int64)
    bloom_filter[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _may_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << (fingerprints >> shift & 63) for shift in (6, 12, 18)]
    )
    return (
        bloom_filter[fingerprints.astype(np.uint64) >> 64 - BLOOM_INDEX_BITS] & masks
        == masks
    )


def _expand_seeds_to_windows(seeds: DataFrame) -> DataFrame:
    """Explode each seed into one row per window, with its `words` and word offsets [`start`, `stop`)."""
    windows = seeds.withColumn("words", split("words", " "))
    windows = windows.withColumn(
        "skip", explode(expr("sequence(0, size(words) - width)"))
    )
    return windows.withColumns(
        {
            "words": expr("array_join(slice(words, skip + 1, width), ' ')"),
            "start": expr("start + skip"),
            "stop": expr("start + skip + width"),
        }
    )


def _merge_windows_into_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into `spans`."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.select(*DOCUMENT_KEY, "start", "stop")
        .distinct()
        .withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(array_sort(collect_list(struct("start", "stop"))).alias("spans"))
    )
