"""Train the tree model on labelled pages and use it to extract each page's main text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from reelmart.llm.html.cues import extract_marked_text, extract_node_features
from reelmart.llm.html.dom import Node, parse
from reelmart.llm.html.layouts import render_synthetic_page
from reelmart.llm.html.tree_model import (
    BOILERPLATE,
    CONTENT,
    MIXED,
    TreeModel,
    TreeBatch,
)
from reelmart.llm.tasks import make_text_udf, utf8
from reelmart.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most `max_pages` labelled pages of up to `max_page_bytes` each are sampled by hash.

    Their texts are also rendered into a total of `layouts` synthetic pages, so the model generalizes to unseen sites.
    """

    max_pages: int = 200
    max_page_bytes: int = 256 << 10
    layouts: int = 400
    steps: int = 100

    def draw(self, pages: DataFrame) -> DataFrame:
        """Return a deduplicated sample of the pages. Only their hashes are shuffled to select it."""
        eligible = pages.filter(octet_length("html") <= self.max_page_bytes).withColumn(
            "draw", xxhash64("html")
        )
        sampled_hashes = (
            eligible.select("draw").distinct().orderBy("draw").limit(self.max_pages)
        )
        return (
            eligible.join(broadcast(sampled_hashes), "draw")
            .dropDuplicates(["draw"])
            .drop("draw")
        )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from each row's full `html`.

    A block is kept if its marginal probability of being content is at least 0.5. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document order.
    Null or empty HTML and pages without content give an empty string. Malformed markup is repaired during parsing.
    Pages are processed independently without a shuffle, so ids, duplicates and other columns have no effect.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(main_texts, model=model), "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def main_texts(pages: Sequence[bytes], model: TreeModel) -> list[str]:
    parsed = [parse(html.decode(errors="replace")) for html in pages]
    marginals, _ = model.marginals(TreeBatch([_as_tree(nodes) for nodes in parsed]))
    is_content = iter((marginals[:, CONTENT] >= 0.5).tolist())
    return [
        "\n".join(
            node.text for node, keep in zip(nodes, is_content) if keep and node.text
        )
        for nodes in parsed
    ]


def label_by_markup(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Build weakly labelled examples (`html`, `text`) from sampled pages with `article` or `main` markup."""
    label_udf = make_text_udf(
        pages.sparkSession,
        lambda batch: [_marked_text_from_html(html) for html in batch],
        "string",
    )
    return materialize(
        config.draw(pages.select("html")).withColumn("text", label_udf("html"))
    ).filter("text <> ''")


def train_extractor(
    labelled_pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TreeModel:
    """Fit a model on pages (`html`) labelled with their main `text`, one block per line.

    Rows with a null in either column are skipped. If there are no pages, only synthetic layouts are used.
    """
    sample = (
        config.draw(labelled_pages.select("html", "text").dropna())
        .toArrow()
        .sort_by("html")
    )
    pages = [
        [value.decode(errors="replace") for value in pair]
        for pair in zip(*map(utf8, sample.columns))
    ]
    texts = [text for _, text in pages] or [_filler_text(seed) for seed in range(20)]
    for seed in range(config.layouts):
        text = _excerpt(texts[seed % len(texts)], seed)
        pages.append((render_synthetic_page(text, seed), text))
    parsed = [(parse(html), text) for html, text in pages]
    states = np.concatenate([_label_node_states(nodes, text) for nodes, text in parsed])
    return TreeModel.fit(
        TreeBatch([_as_tree(nodes) for nodes, _ in parsed]), states, config.steps
    )


def _as_tree(nodes: list[Node]) -> dict:
    parents = [node.parent for node in nodes]
    depths = [node.depth for node in nodes]
    return {
        "parents": parents,
        "depths": depths,
        "features": extract_node_features(nodes),
    }


def _marked_text_from_html(html: bytes) -> str:
    return extract_marked_text(parse(html.decode(errors="replace")))


def _excerpt(text: str, seed: int) -> str:
    """Truncate the text to a few words for every fifth layout, since very short pages are rare in a sample."""
    if seed % 5:
        return text
    return "\n".join(
        " ".join(line.split()[: 2 + seed % 11])
        for line in text.split("\n")[: 2 + seed % 2]
    )


def _label_node_states(nodes: list[Node], text: str) -> np.ndarray:
    """Label each node by aligning text blocks with the lines of the main text and aggregating matches up the tree."""
    block_indices = [idx for idx, node in enumerate(nodes) if node.text]
    lines = [" ".join(line.split()) for line in text.split("\n")]
    content_chars = np.zeros(len(nodes), np.int64)
    for start, _, length in SequenceMatcher(
        None, [nodes[idx].text for idx in block_indices], lines
    ).get_matching_blocks():
        for idx in block_indices[start : start + length]:
            content_chars[idx] = nodes[idx].size
    for idx in range(len(nodes) - 1, 0, -1):
        content_chars[nodes[idx].parent] += content_chars[idx]
    return np.select(
        [content_chars == 0, content_chars == [node.size for node in nodes]],
        [BOILERPLATE, CONTENT],
        MIXED,
    )


def _filler_text(seed: int) -> str:
    lengths = np.random.default_rng(seed).geometric(1 / 40, size=2 + seed)
    lines = [
        f"Line {idx}{' and more' * (length // 2)}."
        for idx, length in enumerate(lengths)
    ]
    return "\n".join(["A title of some words", *lines])
