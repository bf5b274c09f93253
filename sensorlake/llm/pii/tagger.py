"""A skip-chain conditional random field (Sutton and McCallum, 2004) that labels tokens.

Adjacent tokens share a transition table, and similar tokens anywhere in a document share skip-edge
tables. A name introduced in one sentence is therefore also detected where it has no local cue.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import flatten_bytes
from sensorlake.llm.pii.inference import Beliefs
from sensorlake.llm.pii.patterns import Span
from sensorlake.llm.pii.tokens import NUM_EDGE_SETS, NO_FEATURE, Graph, GraphBuilder

Example = tuple[str, Sequence[Span]]

_LEARNING_RATE = 0.3
_REGULARISATION = 0.05
_MASKED_SCORE = -50
_MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.9

# Cached per worker so that the builder and its token cache are reused across tasks.
_get_graph_builder = lru_cache(maxsize=1)(GraphBuilder)


def _to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within the texts at ``text_indices`` to code point offsets."""
    data, offsets = flatten_bytes(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = offsets[text_indices]
    return (
        byte_offsets
        - continuations.searchsorted(text_starts + byte_offsets)
        + continuations.searchsorted(text_starts)
    )


@dataclass(frozen=True)
class Tagger:
    """CRF weights per label and feature (``unary``) and per edge set and label pair (``pairwise``).

    Label 0 is non-PII text, and the remaining labels correspond to the PII ``kinds``.
    """

    kinds: tuple[str, ...]
    cues: tuple[str, ...]
    unary: np.ndarray
    pairwise: np.ndarray
    name_cues: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        cues: Sequence[str],
        steps: int = 80,
        name_cues: Sequence[str] = (),
    ) -> "Tagger":
        """Fit on labelled examples by maximum likelihood, using belief propagation for gradients."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        builder = GraphBuilder(cues, name_cues)
        n_labels = len(kinds) + 1
        unary = np.zeros((n_labels, builder.n_features), np.float32)
        pairwise = np.zeros((NUM_EDGE_SETS, n_labels, n_labels), np.float32)
        tagger = cls(kinds, tuple(cues), unary, pairwise, tuple(name_cues))
        graph = builder.build(_extract_texts(examples))
        labels = _build_target_labels(graph, examples, kinds)
        targets = np.eye(n_labels, dtype=np.float32).take(labels, axis=1)
        _run_adam_ascent(
            [unary, pairwise], lambda: tagger._gradients(graph, targets), steps
        )

        # Mask (PII kind, token type) pairs not seen in training so that they are never predicted.
        is_unseen = np.zeros(unary.shape, bool)
        is_unseen[1:, builder.type_features] = True
        is_unseen[labels, graph.features[0]] = False
        unary[is_unseen] = _MASKED_SCORE
        return tagger

    def _beliefs(self, graph: Graph) -> Beliefs:
        scores = sum(self.unary.take(features, axis=1) for features in graph.features)
        return Beliefs(scores, graph.edges, self.pairwise)

    def _gradients(
        self, graph: Graph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients as observed minus expected counts of features and label pairs."""
        beliefs = self._beliefs(graph)
        features = graph.features.ravel()
        residuals = np.tile(targets - beliefs.marginals(), len(graph.features))
        residuals[:, features == NO_FEATURE] = 0
        unary_grads = [
            np.bincount(features, row, self.unary.shape[1]) for row in residuals
        ]
        pairwise_grads = []
        for set_index, edges in enumerate(graph.edges):
            first, second = edges.ends(targets)
            pairwise_grads.append(
                (first * edges.joined) @ second.T - beliefs.expected_pairs(set_index)
            )
        return np.array(unary_grads), np.array(pairwise_grads)

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's PII spans, merging adjacent tokens with the same predicted label."""
        graph = _get_graph_builder(self.cues, self.name_cues).build(texts)
        labels = self._beliefs(graph).scores.argmax(axis=0)
        continues_run = np.zeros(len(labels) + 1, bool)
        continues_run[1:-1] = graph.edges[0].joined & (labels[1:] == labels[:-1])
        first, last = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (continues_run[:-1], continues_run[1:])
        )
        bounds = _to_code_point_offsets(
            texts, graph.text[first], np.stack([graph.start[first], graph.end[last]])
        )

        spans = [[] for _ in range(len(texts))]
        for text_index, label, (start, end) in zip(
            graph.text[first], labels[first], bounds.T.tolist()
        ):
            spans[text_index].append(Span(self.kinds[label - 1], start, end))
        return spans


def _run_adam_ascent(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
) -> None:
    """Update weights in place with Adam, decaying the learning rate over the last 25% of steps."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        learning_rate = _LEARNING_RATE * min(1, 4 * (1 - step / (steps + 1)))
        for weight, grad, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            grad = grad - _REGULARISATION * weight
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            rms = np.sqrt(v / (1 - _SQUARE_DECAY**step) + 1e-4)
            weight += learning_rate * m / (1 - _MEAN_DECAY**step) / rms


def _extract_texts(examples: Sequence[Example]) -> pa.Array:
    return pa.array([text for text, _ in examples], pa.string())


def _build_target_labels(
    graph: Graph, examples: Sequence[Example], kinds: Sequence[str]
) -> np.ndarray:
    starts = _to_code_point_offsets(_extract_texts(examples), graph.text, graph.start)
    labels = np.zeros(len(starts), np.intp)
    example_offsets = np.searchsorted(graph.text, np.arange(len(examples) + 1))
    for (_, spans), token_slice in zip(
        examples, map(slice, example_offsets, example_offsets[1:])
    ):
        for kind, start, end in spans:
            labels[token_slice][
                (start <= starts[token_slice]) & (starts[token_slice] < end)
            ] = (kinds.index(kind) + 1)
    return labels
