"""Toxicity classifier trained to be insensitive to the identity group a sentence mentions.

Toxic text often names its target, so a naive classifier learns to treat identity terms as toxic. To reduce this
bias, every labelled sentence with an identity term is paired with copies that name other groups, and the squared
logit difference is added to the loss (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on counts of words and word prefixes, which cover inflections in any
language. Weights are constrained to be non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, inline, lit, xxhash64

from reelmart.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    mix64,
    segment_ids,
    chunk_slices,
    find_sorted_indices,
    to_list_array,
)
from reelmart.llm.tasks import CHUNK_BYTES, ship_library, make_text_udf, utf8
from reelmart.llm.words import LOWER_ALPHANUMERIC, WordBatch
from reelmart.sources.scratch import materialize, release

# Terms on the same line are substituted for each other to generate counterfactuals.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "gay lesbian bisexual queer straight homosexual heterosexual transgender",
    "black white asian african european arab hispanic latino indian chinese mexican",
    "immigrants refugees foreigners citizens",
    "blind deaf disabled autistic elderly",
    "woman man girl boy",
    "women men girls boys",
    "female male nonbinary",
)
STEM_BYTES = (4, 5, 6, 7, 8)
# Counts in texts longer than SHORT_TEXT words are normalised by this power of the length; 1 would give densities.
SHORT_TEXT = 100
LENGTH_DAMPING = 0.75
# A feature is a candidate if the probability of so strong an association with toxic texts by chance is below this.
SIGNIFICANCE_LEVEL = 0.001
WORD = re.compile(r"[^\W_]+")
SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Documents and sentence pairs are sampled by hash, up to `max_examples` of each."""

    max_examples: int = 20_000
    max_features: int = 10_000
    counterfactual_weight: float = 3.0
    sparsity: float = 0.2
    steps: int = 600
    identity_terms: tuple[str, ...] = IDENTITY_TERMS

    @cached_property
    def _peers(self) -> dict[str, list[str]]:
        term_groups = [line.split() for line in self.identity_terms]
        return {
            term: terms[i + 1 :] + terms[:i]
            for terms in term_groups
            for i, term in enumerate(terms)
        }

    def counterfactuals(self, text: bytes) -> Iterator[tuple[str, str]]:
        """Yield (original, counterfactual) sentence pairs by swapping identity terms for others in their group."""
        for sentence in SENTENCE.findall(text.decode(errors="replace").lower()):
            substitutes = {
                word: self._peers[word]
                for word in self._peers.keys() & WORD.findall(sentence)
            }
            for i in range(max(map(len, substitutes.values()), default=0)):
                swaps = {
                    term: options[i % len(options)]
                    for term, options in substitutes.items()
                }
                yield sentence, WORD.sub(
                    lambda match, swaps=swaps: swaps.get(match[0], match[0]), sentence
                )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model: sorted feature hashes, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        return _sigmoid(
            self.bias + _vectorize(texts, self.features).times(self.weights)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, replacing any existing column of that name.

    The score depends only on the full `text`, so duplicate rows get the same score and other columns are
    ignored. A null or empty text gets the baseline score of a text with no toxic features.
    """
    return docs.withColumn(
        "score", make_text_udf(docs.sparkSession, model.score, "double")("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    return docs.filter(
        make_text_udf(docs.sparkSession, model.score, "double")("text") < threshold
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Null labels and ids are skipped. Identical texts are deduplicated and treated as toxic if any copy is.
    With no toxic examples, the model scores every text below 0.5.
    """
    spark = docs.sparkSession
    ship_library(spark)
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("int(max(toxic)) AS toxic"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(config.max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )

    features = _select_features(examples, config.max_features)
    vector_udf = make_text_udf(
        spark,
        partial(_vectorize_to_arrow, features=features),
        "columns array<int>, values array<double>",
    )
    train_set = examples.select(
        xxhash64("text").alias("draw"), "toxic", vector_udf("text").alias("vector")
    )
    train_set = train_set.orderBy("draw").limit(config.max_examples).toArrow()
    pair_type = "array<struct<original string, swapped string>>"
    swap_udf = make_text_udf(
        spark,
        lambda texts: [list(config.counterfactuals(text)) for text in texts],
        pair_type,
    )
    pairs = (
        examples.select(inline(swap_udf("text")))
        .distinct()
        .orderBy(xxhash64("original", "swapped"))
    )
    pairs = (
        pairs.limit(config.max_examples)
        .select(vector_udf("original"), vector_udf("swapped"))
        .toArrow()
    )
    release(examples)

    texts, originals, swapped = (
        _SparseMatrix.of(column, len(features))
        for column in (train_set["vector"], *pairs.columns)
    )
    weights, bias = _fit(
        texts, train_set["toxic"].to_numpy(), originals.minus(swapped), config
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


class _SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, vectors: pa.ChunkedArray, n_columns: int) -> _SparseMatrix:
        (columns, lengths), (values, _) = map(
            from_lists, vectors.combine_chunks().flatten()
        )
        return cls(segment_ids(lengths), columns, values, (len(vectors), n_columns))

    @classmethod
    def summing(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> _SparseMatrix:
        flat_indices, inverse = np.unique(
            rows * shape[1] + columns, return_inverse=True
        )
        return cls(
            *np.divmod(flat_indices, max(shape[1], 1)),
            np.bincount(inverse, values).astype(float),
            shape,
        )

    def minus(self, other: _SparseMatrix) -> _SparseMatrix:
        return self.summing(
            *map(np.concatenate, zip(self[:3], other._replace(values=-other.values))),
            self.shape,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def curvature(self) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix."""
        abs_matrix = self._replace(values=np.abs(self.values))
        return abs_matrix.transposed_times(abs_matrix.times(np.ones(self.shape[1])))


def _word_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, each word's vocabulary id, and the feature hashes per id (0 if absent)."""
    words = WordBatch(
        [text.decode(errors="replace").lower().encode() for text in texts],
        LOWER_ALPHANUMERIC,
    )
    encoded = pa.array(words.hashes).dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[vocab_ids] = np.arange(len(vocab_ids))
    starts = words.starts[positions]
    lengths = words.ends[positions] - words.starts[positions]
    stems = [
        np.where(lengths >= size, mix64(words.heads(starts, size)), 0)
        for size in STEM_BYTES
    ]
    return (
        words.counts,
        vocab_ids,
        np.column_stack([words.hashes[positions], *stems]).view(np.int64),
    )


def _vectorize(texts: Sequence[bytes], features: np.ndarray) -> _SparseMatrix:
    word_counts, vocab_ids, hashes = _word_features(texts)
    feature_ids = find_sorted_indices(features, hashes)
    has_feature = (feature_ids >= 0).any(axis=1)[vocab_ids]
    columns = feature_ids[vocab_ids[has_feature]]
    rows = segment_ids(word_counts)[has_feature][np.nonzero(columns >= 0)[0]]
    scale = (SHORT_TEXT / np.maximum(word_counts, SHORT_TEXT)) ** LENGTH_DAMPING
    return _SparseMatrix.summing(
        rows, columns[columns >= 0], scale[rows], (len(texts), len(features))
    )


def _vectorize_to_arrow(texts: Sequence[bytes], features: np.ndarray) -> pa.StructArray:
    matrix = _vectorize(texts, features)
    offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=len(texts)))
    list_arrays = [
        to_list_array(matrix.columns.astype(np.int32), offsets),
        to_list_array(matrix.values, offsets),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose rate in toxic texts most significantly exceeds twice their rate in clean texts."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic > 0)", "count_if(toxic = 0)"
    ).first()
    counts = examples.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    excess = col("toxic") - 2 * col("clean") * n_toxic / max(n_clean, 1)
    is_significant = (
        F.pow(lit(n_toxic / max(n_toxic + n_clean, 1)), excess) < SIGNIFICANCE_LEVEL
    )
    ranked = counts.filter(is_significant).orderBy(
        desc(excess / expr("sqrt(toxic + clean)")), "feature"
    )
    return np.sort(
        ranked.limit(max_features).select("feature").toArrow()["feature"].to_numpy()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count feature occurrences in the toxic and clean texts of each chunk, capped at two per text."""
    for batch in batches:
        texts = utf8(batch["text"])
        for chunk in chunk_slices(np.array([len(text) for text in texts]), CHUNK_BYTES):
            word_counts, vocab_ids, hashes = _word_features(texts[chunk])
            features, inverse = np.unique(hashes, return_inverse=True)
            keys = (
                segment_ids(word_counts)[:, None] * len(features)
                + inverse.reshape(hashes.shape)[vocab_ids]
            )
            keys, counts = (
                field.to_numpy()
                for field in pa.array(keys[hashes[vocab_ids] != 0])
                .value_counts()
                .flatten()
            )
            text_ids, feature_ids = np.divmod(
                np.repeat(keys, np.minimum(counts, 2)), max(len(features), 1)
            )
            is_toxic = batch["toxic"][chunk].to_numpy()[text_ids] > 0
            toxic, clean = (
                np.bincount(feature_ids[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"feature": features, "toxic": toxic, "clean": clean})


def _fit(
    texts: _SparseMatrix,
    labels: np.ndarray,
    pair_diffs: _SparseMatrix,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + sparsity * sum of weights + counterfactual_weight / 2 * squared logit differences.

    Uses accelerated projected gradient descent with a safe step size for each weight. One empty,
    clean example is appended so that the bias is defined for any set of labels.
    """
    texts = texts._replace(shape=(texts.shape[0] + 1, texts.shape[1]))
    labels = np.append(labels > 0, False)
    pair_weight = config.counterfactual_weight
    step_sizes = 1 / np.append(
        texts.curvature() / 2 + pair_weight * pair_diffs.curvature(), len(labels) / 2
    )
    params = lookahead = np.zeros(len(step_sizes))
    for step in range(config.steps):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = _sigmoid(texts.times(weights) + bias) - labels
        gradient = texts.transposed_times(
            errors
        ) + pair_weight * pair_diffs.transposed_times(pair_diffs.times(weights))
        next_params = lookahead - step_sizes * np.append(
            gradient + config.sparsity, errors.sum()
        )
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
