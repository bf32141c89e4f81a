"""Exact passage-level deduplication using sharded Aho-Corasick automata.

The set of repeated passages grows with the corpus, so it cannot fit in one automaton, and splitting the automaton
and streaming every document through every part would be quadratic. Instead, documents are hash-partitioned into
shards of a few megabytes, and each shard builds an automaton from only the passages that can occur in it:

1. Winnowing selects an anchor in every window. A window with a unique anchor cannot be a duplicate.
2. The remaining windows are counted by hash to confirm duplicates and find their first occurrence.
3. Consecutive duplicate windows are merged into passages, whose text is fetched from that first occurrence.
4. Each document is scanned with its shard's automaton, and every occurrence except the first is removed.

Words are removed only on an exact match, so a 64-bit hash collision can never delete text. Texts are shuffled
once, and a shard emits each anchor and window once, however often it occurs there. If a row has enough exact
duplicates (same id and text) to exceed the shard size, only one copy is sent to the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.arrays import (
    lengths_to_offsets,
    changes,
    chunk_slices,
    find_sorted_indices,
    concat_ranges,
)
from reelmart.llm.tasks import ship_library, utf8
from reelmart.llm.words import VERBATIM, WordBatch
from reelmart.operators.joins import join_lookup, stored_lookup
from reelmart.sources.scratch import materialize

# A global word position (`place`) is the shard id followed by this many bits for the word's index in that shard.
WORD_BITS = 32
# Passages are fetched in pages of this many window start positions, and never cross a page boundary.
PAGE_WORDS = 128
AUTOMATON_BYTES = 1 << 20
ROW_OVERHEAD = 64
MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a run of `window` words that also occurs earlier in the corpus.

    "Earlier" means a smaller `doc_id` or an earlier start in the same text, always evaluated on the input. Words
    are split on ASCII whitespace and compared exactly. Returns all rows and columns with `text` deduplicated,
    and adds `n_words` and `n_removed`, replacing any columns with those names. Whitespace between retained
    words is preserved.

    Null, empty and short texts are unchanged, and long texts are processed in full. Rows that share an id are
    separate documents in an arbitrary but deterministic order, so the second of two identical rows is a duplicate.
    Null ids sort last. Empty input returns an empty DataFrame. `shard_bytes` limits memory per task and does not
    affect the result.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    ship_library(docs.sparkSession)
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", "n_words", "n_removed")
    ]
    cols_by_alias = {
        f"carried_{idx}": name for idx, name in enumerate(passthrough_cols)
    }
    sharded, duplicates = _assign_shards(docs, cols_by_alias, shard_bytes)
    shards = sharded.groupBy("shard")

    passages = _fetch_passages(shards, _find_repeated_spans(shards, window), window)
    schema = sharded.selectExpr(
        "*", "bigint(null) AS n_words", "bigint(null) AS n_removed"
    ).schema
    deduped = shards.cogroup(passages.groupBy("shard")).applyInArrow(
        _remove_shard_repeats, schema
    )
    deduped = deduped.drop("shard").unionByName(
        _remove_duplicate_text(duplicates, window)
    )
    aliases = {name: alias for alias, name in cols_by_alias.items()} | {"text": "text"}
    original_cols = [
        col(aliases[name]).alias(name) for name in docs.columns if name in aliases
    ]
    return deduped.select(*original_cols, "n_words", "n_removed")


def _assign_shards(
    docs: DataFrame, cols_by_alias: dict[str, str], shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `shard` column, and the exact duplicates excluded from the shards to avoid skew.

    `shard` is monotonic in `digest`, so sorting by `rank` and position gives the same order for any shard count.
    """
    df = docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("rank"),
        shiftrightunsigned(xxhash64("doc_id", "text"), 1).alias("digest"),
        "text",
        *[docs[f"`{name}`"].alias(alias) for alias, name in cols_by_alias.items()],
    )
    size = F.sum(zeroifnull(octet_length("text")) + ROW_OVERHEAD)
    stats = df.groupBy("digest").agg(
        size.alias("size"), ((count("*") > 1) & (size > shard_bytes)).alias("crowded")
    )
    total_bytes, n_skewed = stats.selectExpr(
        "nvl(sum(size), 0)", "count_if(crowded)"
    ).first()
    df, duplicates = (
        _split_exact_duplicates(df, stats.filter("crowded").select("digest"))
        if n_skewed
        else (df, df.limit(0))
    )
    shard = shiftright(shiftright("digest", 32) * (total_bytes // shard_bytes + 1), 31)
    return df.withColumn("shard", shard), duplicates


def _split_exact_duplicates(
    df: DataFrame, digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the rows with the given digests. Return all remaining rows and the removed duplicates."""
    flagged = join_lookup(
        df, stored_lookup(digests.withColumn("crowded", lit(True))), ["digest"], "left"
    )
    skewed = materialize(
        flagged.filter("crowded").withColumn("serial", monotonically_increasing_id())
    )
    first_ids = stored_lookup(
        skewed.groupBy("rank", "digest", "text").agg(F.min("serial").alias("serial"))[
            ["serial"]
        ]
    )
    deduped = flagged.filter("crowded IS NULL").unionByName(
        skewed.join(first_ids, "serial", "left_semi").drop("serial")
    )
    return deduped.select(df.columns), skewed.join(
        first_ids, "serial", "left_anti"
    ).select(df.columns)


def _remove_duplicate_text(duplicates: DataFrame, window: int) -> DataFrame:
    """Clear the text of duplicate rows with at least `window` words, since all their windows occur earlier."""
    counted = duplicates.withColumn(
        "n_words", zeroifnull(regexp_count("text", lit(r"[^ \x09-\x0D]+"))).cast("long")
    )
    with_n_removed = counted.withColumn(
        "n_removed", expr(f"if(n_words >= {window}, n_words, 0)")
    )
    return with_n_removed.withColumn("text", expr("if(n_removed > 0, '', text)"))


def _find_repeated_spans(shards: GroupedData, window: int) -> DataFrame:
    """Find each shard's repeated spans, as the first occurrence's position (`source`) and length (`n_words`)."""
    anchors = shards.applyInArrow(
        lambda docs: _list_anchors(docs, window), "shard long, anchor long, copies long"
    )
    anchor_counts = anchors.withColumn(
        "copies", F.sum("copies").over(Window.partitionBy("anchor"))
    )
    repeated_anchors = (
        anchor_counts.filter("copies > 1").select("shard", "anchor").groupBy("shard")
    )
    schema = "hash long, place long, rank long, repeated boolean, opens boolean"
    windows = shards.cogroup(repeated_anchors).applyInArrow(
        lambda docs, group: _list_windows(docs, group, window), schema
    )
    by_hash = (
        Window.partitionBy("hash")
        .orderBy("rank", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repeats = windows.withColumn("source", F.first("place").over(by_hash)).filter(
        "repeated OR source <> place"
    )
    shard_repeats = repeats.selectExpr(
        f"place >> {WORD_BITS} AS shard", "place", "source", "opens"
    )
    # Sorting by position makes adjacent rows similar, which improves shuffle compression.
    shard_repeats = shard_repeats.sortWithinPartitions("place").groupBy("shard")
    return shard_repeats.applyInArrow(
        lambda group: _merge_adjacent_windows(group, window),
        "shard long, source long, n_words long",
    )


def _fetch_passages(shards: GroupedData, spans: DataFrame, window: int) -> DataFrame:
    """Look up each span's text as `passage`. Each page is read once, however many shards request it."""
    spans = spans.withColumn("page", expr(f"source - source % {PAGE_WORDS}"))
    requests = (
        spans.select("page")
        .distinct()
        .withColumn("shard", shiftright("page", WORD_BITS))
        .groupBy("shard")
    )
    schema = "page long, words binary"
    pages = shards.cogroup(requests).applyInArrow(
        lambda docs, group: _read_pages(docs, group, window), schema
    )
    words_expr = "substring_index(substring_index(string(words), ' ', int(source - page + n_words)), ' ', int(-n_words))"
    return join_lookup(spans, pages, ["page"]).selectExpr(
        "shard", "source", f"binary({words_expr}) AS passage"
    )


class _Shard:
    """A shard's documents, sorted in corpus order and split into words."""

    def __init__(self, docs: pa.Table) -> None:
        self.docs = docs.sort_by([("rank", "ascending"), ("digest", "ascending")])
        self.number = docs["shard"][0].as_py()
        self.origin = self.number << WORD_BITS
        self.texts = utf8(self.docs["text"])
        self.words = WordBatch(self.texts, VERBATIM)


def _list_anchors(docs: pa.Table, window: int) -> pa.Table:
    shard = _Shard(docs)
    anchors = pa.array(
        shard.words.winnow(window, _anchor_ngram_size(window)).fingerprints
    ).unique()
    # Count the n-grams directly: in periodic text, one run of windows contains many occurrences of its anchor.
    ngram_hashes = pa.array(
        shard.words.run_hashes(_anchor_ngram_size(window)).view(np.int64)
    )
    anchor_indices = pc.index_in(ngram_hashes, value_set=anchors).drop_null().to_numpy()
    counts = np.bincount(anchor_indices, minlength=len(anchors))
    return pa.table(
        {
            "shard": np.full(len(anchors), shard.number),
            "anchor": anchors,
            "copies": counts,
        }
    )


def _list_windows(docs: pa.Table, repeated_anchors: pa.Table, window: int) -> pa.Table:
    """Return the shard's distinct windows that have a repeated anchor, each at its first position in the shard.

    `opens` marks the start of a passage. It is true unless the window and its predecessor only occur together in
    this shard, so any occurrence of one of a passage's windows in the shard is part of the full passage.
    """
    shard = _Shard(docs)
    anchor_runs = shard.words.winnow(window, _anchor_ngram_size(window))
    is_candidate = (
        find_sorted_indices(
            np.sort(repeated_anchors["anchor"].to_numpy()), anchor_runs.fingerprints
        )
        >= 0
    )
    starts = concat_ranges(
        anchor_runs.starts[is_candidate], anchor_runs.windows[is_candidate]
    )
    hashes = shard.words.run_hashes(window)[starts].view(np.int64)
    hashes, first_idx, hash_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    prev_ids = np.where(
        changes(starts - np.arange(len(starts))), -1, np.roll(hash_ids, 1)
    )
    is_start = (prev_ids[first_idx] < 0) | (counts[prev_ids[first_idx]] != counts)
    is_start[hash_ids[prev_ids != prev_ids[first_idx][hash_ids]]] = True
    ranks = shard.docs["rank"].to_numpy()[shard.words.text_of(starts[first_idx])]
    positions = shard.origin + starts[first_idx]
    windows = pa.table(
        {
            "hash": hashes,
            "place": positions,
            "rank": ranks,
            "repeated": counts > 1,
            "opens": is_start,
        }
    )
    return windows.take(np.argsort(first_idx))


def _merge_adjacent_windows(repeats: pa.Table, window: int) -> pa.Table:
    """Merge windows into spans where they are consecutive both in this shard and at their source."""
    repeats = repeats.sort_by("place")
    pos, source, is_start = (
        repeats[name].to_numpy() for name in ("place", "source", "opens")
    )
    breaks = (
        is_start
        | changes(pos - np.arange(len(pos)))
        | changes(source - pos)
        | changes(source // PAGE_WORDS)
    )
    span_starts = np.flatnonzero(breaks)
    n_words = np.diff(span_starts, append=len(pos)) + window - 1
    return pa.table(
        {
            "shard": repeats["shard"].take(span_starts),
            "source": source[span_starts],
            "n_words": n_words,
        }
    )


def _read_pages(docs: pa.Table, requests: pa.Table, window: int) -> pa.Table:
    """Return the words of each requested page, joined by single spaces."""
    shard = _Shard(docs)
    starts = requests["page"].to_numpy() - shard.origin
    stops = np.minimum(starts + PAGE_WORDS + window - 1, len(shard.words))
    return pa.table(
        {
            "page": requests["page"],
            "words": pa.array(map(shard.words.phrase, starts, stops), pa.binary()),
        }
    )


def _remove_shard_repeats(docs: pa.Table, passages: pa.Table) -> pa.Table:
    shard = _Shard(docs)
    words = shard.words
    is_removed = np.zeros(len(words), bool)
    for start, stop, source in _find_occurrences(words, shard.texts, passages):
        if shard.origin + start != source:
            is_removed[start:stop] = True
    n_removed = np.diff(lengths_to_offsets(is_removed)[words.bounds])
    texts = shard.docs["text"].cast(pa.large_binary()).to_pylist()
    for text_idx in np.flatnonzero(n_removed):
        texts[text_idx] = _remove_words(texts[text_idx], text_idx, words, is_removed)
    deduped_texts = pa.array(texts, pa.binary()).view(pa.string())
    result = shard.docs.set_column(
        docs.column_names.index("text"), "text", deduped_texts
    )
    return result.append_column("n_words", [words.counts]).append_column(
        "n_removed", [n_removed]
    )


def _anchor_ngram_size(window: int) -> int:
    """Return the anchor length in words: long enough to rarely match by chance, short enough for many windows to share."""
    return max(1, 2 * window // 5)


def _find_occurrences(
    words: WordBatch, texts: list[bytes], passages: pa.Table
) -> Iterator[tuple[int, int, int]]:
    """Yield the word range and source position of every passage occurrence in the texts.

    Passages are padded with spaces so they only match whole words. Bytes are decoded as Latin-1, one character each.
    """
    streams = (
        [(b" %b " % b" ".join(text.split())).decode("latin-1") for text in texts]
        if len(passages)
        else []
    )
    space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    for chunk in chunk_slices(
        pc.binary_length(passages["passage"]).to_numpy(), AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton()
        for passage, source in zip(
            utf8(passages["passage"][chunk]), passages["source"][chunk].to_pylist()
        ):
            automaton.add_word(
                f" {passage.decode('latin-1')} ", (passage.count(b" ") + 1, source)
            )
        automaton.make_automaton()
        for stream, base_offset in zip(streams, space_offsets[words.bounds].tolist()):
            for end, (length, source) in automaton.iter(stream):
                stop = int(space_offsets.searchsorted(base_offset + end))
                yield stop - length, stop, source


def _remove_words(
    text: bytes, text_idx: int, words: WordBatch, is_removed: np.ndarray
) -> bytes:
    """Remove flagged words and the whitespace after them. Strip trailing whitespace if the last word is removed."""
    word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
    starts = np.append(words.starts[word_slice] - words.origins[text_idx], len(text))
    retained_runs = np.flatnonzero(
        np.diff(~is_removed[word_slice], prepend=False, append=False)
    ).reshape(-1, 2)
    result = b"".join(
        text[starts[first] if first else 0 : starts[stop]]
        for first, stop in retained_runs
    )
    return result.rstrip() if is_removed[word_slice][-1] else result
