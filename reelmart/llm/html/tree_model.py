"""A tree-structured conditional random field, with exact inference by the sum-product algorithm.

A node's state indicates whether none, some or all of the text in its subtree is content. Node features determine
the unary potentials, and each edge has a pairwise potential over the parent and child states. Messages pass from
the leaves to the roots and back, vectorised over all nodes at the same depth in a batch of pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets, changes, segment_ids
from reelmart.llm.html.cues import NUM_FEATURES

BOILERPLATE, MIXED, CONTENT = range(3)
NUM_STATES = 3


class TreeBatch:
    """A batch of pages stored as one forest. Each page has per-node `parents`, `depths` and `features` in DOM order."""

    def __init__(self, pages: Sequence[dict]) -> None:
        sizes = np.array([len(page["parents"]) for page in pages])
        self.size = sizes.sum()
        self.parents = np.concatenate([page["parents"] for page in pages]) + np.repeat(
            lengths_to_offsets(sizes)[:-1], sizes
        )
        depths = np.concatenate([page["depths"] for page in pages])
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        node_features = [features for page in pages for features in page["features"]]
        self.features = np.array(
            [feature for features in node_features for feature in features]
        )
        self.feature_nodes = segment_ids(
            np.array([len(features) for features in node_features])
        )


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: `weights` is indexed by (feature, state), `transitions` by (parent state, child state)."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, trees: TreeBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected edge count for each pair of states."""
        log_beliefs = _scatter_add_rows(
            self.weights, trees.features, trees.feature_nodes, trees.size
        )
        edge_potentials = np.exp(self.transitions)
        upward_pass = []
        for level in reversed(trees.levels):
            evidence = _softmax(log_beliefs[level])
            messages = evidence @ edge_potentials.T
            sibling_starts = np.flatnonzero(changes(trees.parents[level]))
            log_beliefs[trees.parents[level[sibling_starts]]] += np.add.reduceat(
                np.log(messages), sibling_starts
            )
            upward_pass.append((level, evidence, messages))

        marginals = np.empty_like(log_beliefs)
        pair_counts = np.zeros_like(edge_potentials)
        marginals[trees.roots] = _softmax(log_beliefs[trees.roots])
        for level, evidence, messages in reversed(upward_pass):
            parent_messages = marginals[trees.parents[level]] / messages
            marginals[level] = parent_messages @ edge_potentials * evidence
            pair_counts += parent_messages.T @ evidence * edge_potentials
        return marginals, pair_counts

    @classmethod
    def fit(
        cls,
        trees: TreeBatch,
        states: np.ndarray,
        steps: int,
        l2_penalty: float = 0.1,
        lr: float = 0.2,
    ) -> TreeModel:
        """Fit the model with Adam, maximising the L2-regularised log-likelihood of the labelled node states."""
        targets = np.eye(NUM_STATES)[states]
        children = np.setdiff1d(np.arange(trees.size), trees.roots)
        observed_counts = targets[trees.parents[children]].T @ targets[children]
        parameters, moment1, moment2 = np.zeros(
            (3, NUM_FEATURES + NUM_STATES, NUM_STATES)
        )
        for step in range(1, steps + 1):
            marginals, expected_counts = cls(
                parameters[:NUM_FEATURES], parameters[NUM_FEATURES:]
            ).marginals(trees)
            weight_grad = _scatter_add_rows(
                marginals - targets, trees.feature_nodes, trees.features, NUM_FEATURES
            )
            grad = (
                np.vstack([weight_grad, expected_counts - observed_counts])
                + l2_penalty * parameters
            )
            moment1 = 0.9 * moment1 + 0.1 * grad
            moment2 = 0.95 * moment2 + 0.05 * grad**2
            direction = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
            )
            parameters = parameters - lr * (1 - step / (steps + 1)) * direction
        return cls(parameters[:NUM_FEATURES], parameters[NUM_FEATURES:])


def _scatter_add_rows(
    matrix: np.ndarray, source_rows: np.ndarray, target_rows: np.ndarray, size: int
) -> np.ndarray:
    """Sum the `source_rows` of `matrix` into the corresponding `target_rows` of a new array with `size` rows."""
    return np.column_stack(
        [
            np.bincount(target_rows, column[source_rows], size)
            for column in matrix.T.copy()
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
