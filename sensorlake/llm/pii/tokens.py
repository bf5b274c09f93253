"""Token graph construction for the PII tagger: tokens, features, and chain and skip edges."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from math import prod

import numpy as np
import pyarrow as pa
import xxhash

from sensorlake.llm.arrays import (
    pack_binary_column,
    dictionary_encode,
    flatten_bytes,
    offsets_to_row_indices,
    run_offsets,
)
from sensorlake.llm.memo import WordCache
from sensorlake.llm.pii.inference import ChainEdges, SkipEdges


class TokenShape(IntEnum):
    """Orthographic shape of a token. Values from ``CAPITALISED`` upwards are PII candidates."""

    NONE, LOWER, OTHER, SHORT_NUMBER = range(4)
    CAPITALISED, UPPER, NUMBER, LONG_NUMBER, CODE, LONG_CODE = range(4, 10)


class GapType(IntEnum):
    """Type of separator between a token and the next one."""

    NONE, SPACE, LINE, STOP, ASSIGNMENT, OTHER = range(6)


_SEPARATORS = b' \t\n\v\f\r=:,;"()[]{}<>|'
_IS_SEPARATOR = np.isin(np.arange(256), list(_SEPARATORS))
_TRAILING_CHARS = _SEPARATORS + b".!?'"
_NUMBER_PATTERN = re.compile(r"[0-9][0-9-]*")
_CODE_PATTERN = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[\w+/!#$%&*-]{6,}", re.ASCII)
# Number of following tokens that a cue word applies to.
_MAX_CUE_DISTANCE = 3

_TOKEN_ATTRIBUTES_DTYPE = np.dtype(
    [
        ("lead", "i4"),
        ("length", "i4"),
        ("cue", "i4"),
        ("shape", "i2"),
        ("gap", "i2"),
        ("key", "u4"),
    ]
)
# Each template combines (attribute, lag) pairs, where lag 0 is the current token. The first template
# is the token's own type. The others fire only if their last attribute is non-zero, so a token in a
# context unseen during training is scored by its type alone.
_FEATURE_TEMPLATES = (
    [("cue", 0), ("shape", 0)],
    [("shape", 0), ("gap", 1), ("cue", 1)],
    [("shape", 0), ("gap", 1), ("cue", 1), ("cue", 2)],
    [("shape", 0), ("gap", 1), ("shape", 1), ("gap", 2), ("cue", 2)],
)
NO_FEATURE = 0
# These words count as cues only directly after another cue, as in "name is" or "account number".
_CONNECTIVES = ("is", "number")
NUM_EDGE_SETS = 3


def _classify_shape(word: str) -> TokenShape:
    stripped = word.replace("-", "").replace("'", "")
    if stripped.isalpha():
        if not word[0].isupper():
            return TokenShape.LOWER
        return TokenShape.UPPER if word.isupper() else TokenShape.CAPITALISED
    if _NUMBER_PATTERN.fullmatch(word):
        if len(stripped) < 6:
            return TokenShape.SHORT_NUMBER
        return (
            TokenShape.LONG_NUMBER if 14 <= len(stripped) <= 19 else TokenShape.NUMBER
        )
    if _CODE_PATTERN.fullmatch(word):
        return TokenShape.LONG_CODE if len(word) >= 20 else TokenShape.CODE
    return TokenShape.OTHER


def _classify_gap(separator: bytes) -> GapType:
    if separator == b" ":
        return GapType.SPACE
    for chars, gap in (
        (b"=:", GapType.ASSIGNMENT),
        (b"\n", GapType.LINE),
        (b".!?", GapType.STOP),
    ):
        if separator.translate(None, chars) != separator:
            return gap
    return GapType.OTHER


@dataclass(frozen=True)
class Graph:
    """Token graph with per-token ``text`` index, ``start``/``end`` byte offsets and ``features``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    edges: tuple[ChainEdges, SkipEdges, SkipEdges]


class GraphBuilder:
    """Builds token graphs that use the lower-case ``cues``, such as ``mrs``, as features.

    ``name_cues`` is the subset of cues that introduce a name. If empty, all cues are used.
    """

    def __init__(self, cues: Sequence[str], name_cues: Sequence[str] = ()):
        self._cues = {cue: cue_id for cue_id, cue in enumerate(cues, 1)}
        self._name_cues = [self._cues[cue] for cue in name_cues or cues]
        self._sizes = {
            "cue": len(cues) + 1,
            "shape": len(TokenShape),
            "gap": len(GapType),
        }
        self._memo = WordCache(self._describe_all)
        self._connectives = [
            self._cues[word] for word in _CONNECTIVES if word in self._cues
        ]
        self.type_features = slice(1, 1 + self._sizes["cue"] * self._sizes["shape"])
        self.n_features = 1 + sum(
            prod(self._sizes[name] for name, _ in template)
            for template in _FEATURE_TEMPLATES
        )

    def _describe(self, token: bytes) -> tuple:
        """Return the attributes of ``token``, which includes its trailing separators.

        Ann, ANN and Ann's normalise to the same key.
        """
        stripped = token.lstrip(_TRAILING_CHARS)
        word_bytes = (
            stripped.rstrip(_TRAILING_CHARS)
            .removesuffix(b"'s")
            .removesuffix("’s".encode())
        )
        word = word_bytes.decode(errors="replace")
        lowercased = word.lower()
        key = xxhash.xxh32_intdigest(lowercased.replace("-", "").encode())
        cue_id = self._cues.get(lowercased, 0)
        gap = _classify_gap(stripped[len(word_bytes) :])
        return (
            len(token) - len(stripped),
            len(word_bytes),
            cue_id,
            _classify_shape(word),
            gap,
            key,
        )

    def _describe_all(self, tokens: list[bytes]) -> pa.Array:
        attributes = np.fromiter(
            map(self._describe, tokens), _TOKEN_ATTRIBUTES_DTYPE, len(tokens)
        )
        return pack_binary_column(attributes, np.arange(len(tokens) + 1))

    def build(self, texts: pa.Array) -> Graph:
        """Build a single graph for a batch of texts. Edges never cross text boundaries."""
        data, offsets = flatten_bytes(texts)
        is_separator = _IS_SEPARATOR[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_separator[:-1] & ~is_separator[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        tokens = (
            flatten_bytes(self._memo(pack_binary_column(data, boundaries)))[0]
            .view(_TOKEN_ATTRIBUTES_DTYPE)
            .copy()
        )
        text_ids = offsets_to_row_indices(np.searchsorted(boundaries, offsets))
        start = boundaries[:-1] + tokens["lead"] - offsets[text_ids]

        chain_edges = ChainEdges(
            (text_ids[1:] == text_ids[:-1]) & (tokens["gap"][:-1] == GapType.SPACE)
        )
        is_connective = np.isin(tokens["cue"], self._connectives)
        is_head_cue = (
            (tokens["cue"] > 0) & ~is_connective & (tokens["gap"] == GapType.SPACE)
        )
        tokens["cue"][is_connective & ~_lag_within_text(is_head_cue, text_ids, 1)] = 0
        effective_cues = np.where(
            is_connective,
            _lag_within_text(tokens["cue"] * is_head_cue, text_ids, 1),
            tokens["cue"],
        )
        is_cued_name = _is_name_after_cue(
            tokens, text_ids, np.isin(effective_cues, self._name_cues)
        )
        edges = (chain_edges, *_build_skip_edges(tokens, text_ids, is_cued_name))
        return Graph(
            text_ids,
            start,
            start + tokens["length"],
            self._features(tokens, text_ids),
            edges,
        )

    def _features(self, tokens: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        attributes = {
            term: _lag_within_text(tokens[term[0]], text_ids, term[1])
            for term in set().union(*_FEATURE_TEMPLATES)
        }
        features = np.zeros((len(_FEATURE_TEMPLATES), len(tokens)), np.intp)
        offset = NO_FEATURE + 1
        for row, template in zip(features, _FEATURE_TEMPLATES):
            for name, lag in template:
                row *= self._sizes[name]
                row += attributes[name, lag]
            row[:] = np.where(attributes[template[-1]] > 0, offset + row, NO_FEATURE)
            offset += prod(self._sizes[name] for name, _ in template)
        return features


def _lag_within_text(values: np.ndarray, text_ids: np.ndarray, lag: int) -> np.ndarray:
    """Return the value ``lag`` tokens earlier in the same text, or 0 if there is none."""
    shifted = np.zeros_like(values)
    count = max(len(values) - lag, 0)
    shifted[lag:] = values[:count] * (text_ids[lag:] == text_ids[:count])
    return shifted


def _is_name_after_cue(
    tokens: np.ndarray, text_ids: np.ndarray, is_cue: np.ndarray
) -> np.ndarray:
    """Flag tokens in a run of capitalised words directly after a cue, as in "Mr. Al Brown"."""
    is_capitalised = np.isin(
        tokens["shape"], (TokenShape.CAPITALISED, TokenShape.UPPER)
    )
    is_cued_name = is_capitalised & _lag_within_text(is_cue, text_ids, 1)
    for _ in range(_MAX_CUE_DISTANCE - 1):
        can_extend = is_cued_name & (tokens["gap"] == GapType.SPACE)
        is_cued_name |= is_capitalised & _lag_within_text(can_extend, text_ids, 1)
    return is_cued_name


def _build_skip_edges(
    tokens: np.ndarray, text_ids: np.ndarray, is_cued_name: np.ndarray
) -> tuple[SkipEdges, SkipEdges]:
    """Connect candidate names and numbers that share a key within a text, one edge per repeat.

    If one occurrence follows a cue word, it is the hub that all others connect to, at any distance.
    Otherwise each occurrence connects to the previous one. A word that also appears in lower case
    in the text is connected only if a cue introduces it as a name somewhere, and its lower-case
    occurrences are always excluded.
    """
    keys = text_ids << 32 | tokens["key"]
    codes, unique_keys = dictionary_encode(keys)
    has_lowercase = np.zeros(len(unique_keys), bool)
    has_lowercase[codes[tokens["shape"] == TokenShape.LOWER]] = True
    is_linkable = ~has_lowercase
    is_linkable[codes[is_cued_name]] = True
    is_candidate = (
        (tokens["shape"] >= TokenShape.CAPITALISED)
        & (tokens["cue"] == 0)
        & is_linkable[codes]
    )
    lags = range(1, _MAX_CUE_DISTANCE + 1)
    is_near_cue = np.any(
        [_lag_within_text(tokens["cue"], text_ids, lag) for lag in lags], axis=0
    )
    is_cued = np.where(has_lowercase[codes], is_cued_name, is_near_cue)

    candidates = np.flatnonzero(is_candidate)
    candidates = candidates[np.lexsort((~is_cued[candidates], codes[candidates]))]
    group_offsets = run_offsets(codes[candidates])
    hubs = candidates[group_offsets[offsets_to_row_indices(group_offsets)]]
    links_to_hub = (hubs != candidates) & is_cued[hubs]
    links_to_prev = (hubs != candidates) & ~is_cued[hubs]
    return SkipEdges(hubs[links_to_hub], candidates[links_to_hub]), SkipEdges(
        np.roll(candidates, 1)[links_to_prev], candidates[links_to_prev]
    )
