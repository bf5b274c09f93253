"""Loopy belief propagation over a graph of tokens with pairwise edges.

Scores are in log space, with one row per label and one column per token or edge. Messages are
updated synchronously for a fixed number of sweeps, so a document's result is batch-independent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

NUM_SWEEPS = 6


@dataclass(frozen=True)
class ChainEdges:
    """Linear-chain edges between adjacent tokens, masked by ``joined``."""

    joined: np.ndarray

    @property
    def backward_weight(self) -> np.ndarray:
        """The weight of each backward message, which is sent to an edge's first token."""
        return self.joined

    def ends(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores of each edge's first and second token."""
        return scores[:, :-1], scores[:, 1:]

    def deliver(
        self, scores: np.ndarray, to_first: np.ndarray, to_second: np.ndarray
    ) -> None:
        """Add incoming messages to each token's scores in place."""
        scores[:, :-1] += to_first
        scores[:, 1:] += to_second


@dataclass(frozen=True)
class SkipEdges:
    """Skip edges between arbitrary tokens, from ``first[i]`` to ``second[i]``."""

    first: np.ndarray
    second: np.ndarray
    joined = True

    @cached_property
    def backward_weight(self) -> np.ndarray:
        """Weights that average a token's backward messages, as repeats add no new evidence."""
        return 1 / np.bincount(self.first)[self.first].astype(np.float32)

    def ends(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores of each edge's first and second token."""
        return scores.take(self.first, axis=1), scores.take(self.second, axis=1)

    def deliver(
        self, scores: np.ndarray, to_first: np.ndarray, to_second: np.ndarray
    ) -> None:
        """Add incoming messages to each token's scores in place."""
        for row, backward, forward in zip(scores, to_first, to_second):
            np.add.at(row, self.first, backward)
            np.add.at(row, self.second, forward)


def _scores_to_weights(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=0))


class Beliefs:
    """Beliefs from sum-product message passing. Each edge set shares one potential table."""

    def __init__(
        self,
        unary: np.ndarray,
        edges: Sequence[ChainEdges | SkipEdges],
        pairwise: np.ndarray,
    ):
        self._edges = edges
        self._potentials = np.exp(pairwise)
        self._messages = [(0, 0)] * len(edges)
        self.scores = unary
        for _ in range(NUM_SWEEPS):
            self._messages = [self._send(set_index) for set_index in range(len(edges))]
            self.scores = unary.copy()
            for edge_set, messages in zip(edges, self._messages):
                edge_set.deliver(self.scores, *messages)

    def _cavities(self, set_index: int) -> list[np.ndarray]:
        """Return the cavity beliefs at each edge's endpoints, excluding that edge's messages."""
        endpoint_scores = self._edges[set_index].ends(self.scores)
        return [
            _scores_to_weights(scores - incoming)
            for scores, incoming in zip(endpoint_scores, self._messages[set_index])
        ]

    def _send(self, set_index: int) -> tuple[np.ndarray, np.ndarray]:
        (first, second), potential = (
            self._cavities(set_index),
            self._potentials[set_index],
        )
        edges = self._edges[set_index]
        backward = np.log(potential @ second) * edges.backward_weight
        return backward, np.log(potential.T @ first) * edges.joined

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each token."""
        weights = _scores_to_weights(self.scores)
        return weights / weights.sum(axis=0)

    def expected_pairs(self, set_index: int) -> np.ndarray:
        """Return the expected count of each label pair over one edge set."""
        (first, second), potential = (
            self._cavities(set_index),
            self._potentials[set_index],
        )
        normalisers = (first * (potential @ second)).sum(axis=0)
        return potential * (
            (first * self._edges[set_index].joined / normalisers) @ second.T
        )
