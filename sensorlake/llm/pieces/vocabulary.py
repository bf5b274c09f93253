"""The pieces of a SentencePiece model and the lattice transitions allowed between them.

A unigram model selects the piece sequence with the highest total score. A BPE model merges
greedily instead, but its output is the only sequence in which every adjacent pair, re-encoded in
isolation, yields the same two pieces (Berglund and van der Merwe, 2023). Disallowing all other
pairs makes BPE a best-path problem too, so the same search handles both model types.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from io import BytesIO
from itertools import pairwise
from sys import intern

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

# Field numbers and enum values from SentencePiece's model protobuf schema.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_BYTE_FALLBACK_FIELD = 35
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNKNOWN_PENALTY = 10.0

_PAIR_BITS = 20
_IMPOSSIBLE_SCORE = -np.inf


def _read_varint(stream: BytesIO) -> int:
    value, shift = 0, 0
    while (byte := stream.read(1)[0]) > 127:
        value = value | (byte & 127) << shift
        shift = shift + 7
    return value | byte << shift


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs. SentencePiece doesn't expose the ones needed."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _parse_model_and_piece_types(model_bytes: bytes) -> tuple[int, list[int]]:
    piece_types, trainer_spec = [], {}
    for field_number, value in _fields(model_bytes):
        if field_number == _PIECE_FIELD:
            piece_types.append(dict(_fields(value)).get(_TYPE_FIELD, _NORMAL))
        elif field_number == _TRAINER_FIELD:
            trainer_spec = dict(_fields(value))
    model_type = trainer_spec.get(_TYPE_FIELD, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or not trainer_spec.get(_BYTE_FALLBACK_FIELD):
        raise ValueError(
            "Only unigram and BPE models with byte fallback are supported."
        )
    if _USER_DEFINED in piece_types or _UNUSED in piece_types:
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    return model_type, piece_types


def _hash_char_pairs(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:] * np.uint32(
        0x85EBCA6B
    )
    return hashes >> (32 - _PAIR_BITS)


class Vocabulary:
    """A unigram or BPE model with byte fallback, and without user-defined or unused pieces."""

    def __init__(self, model_bytes: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model_bytes)
        model_type, piece_types = _parse_model_and_piece_types(model_bytes)
        self._ids = {
            processor.id_to_piece(i): i
            for i, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._histories = {
            piece: self._history(piece) for piece in self._ids if model_type == _BPE
        }
        # With BPE, only one path reaches each offset, so the search can stop at the first match.
        self.has_single_paths = model_type == _BPE
        valid_pieces = [
            piece
            for piece in self._ids
            if model_type == _UNIGRAM or self._histories[piece][-1][1] == piece
        ]
        self.longest = max(map(len, valid_pieces))
        self._characters = {piece for piece in valid_pieces if len(piece) == 1}
        self._matcher = ahocorasick.Automaton()
        for piece in valid_pieces:
            self._matcher.add_word(piece, (piece, self._scores[piece]))
        self._matcher.make_automaton()
        self._is_inner_pair = np.zeros(1 << _PAIR_BITS, bool)
        inner_pairs = "".join(
            {"".join(pair) for piece in self._ids for pair in pairwise(piece)}
        )
        self._is_inner_pair[_hash_char_pairs(inner_pairs)[::2]] = True
        self.can_follow = lru_cache(maxsize=2**17)(self._can_follow)

    def pieces_in(self, text: str) -> Iterable[tuple[int, tuple[str, float]]]:
        """Find all pieces and unknown characters as (last index, (piece, score)), by last index."""
        matches = self._matcher.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_indices = (
            i for i, char in enumerate(text) if char not in self._characters
        )
        return sorted(
            [*matches, *((i, (text[i], self._unknown_score)) for i in unknown_indices)]
        )

    def ids_of(self, pieces: list[str]) -> list[int]:
        """Convert pieces to token ids, using UTF-8 byte fallback for unknown characters."""
        ids = []
        for piece in pieces:
            piece_id = self._ids.get(piece)
            ids += (
                [self._byte_ids[byte] for byte in piece.encode()]
                if piece_id is None
                else [piece_id]
            )
        return ids

    def forced_cuts(self, text: str) -> np.ndarray:
        """Return offsets where every path splits because no piece contains that character pair."""
        return np.flatnonzero(~self._is_inner_pair[_hash_char_pairs(text)]) + 1

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece and return (next merge score, first symbol, last symbol) per step."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, _IMPOSSIBLE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_IMPOSSIBLE_SCORE)
            steps.append((best_score, intern(symbols[0]), intern(symbols[-1])))
            if best_score == _IMPOSSIBLE_SCORE:
                return steps
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _can_follow(self, left: str, right: str) -> bool:
        """Return whether BPE forms both adjacent pieces before any merge across their boundary."""
        if left not in self._histories or right not in self._histories:
            return True
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        left_score, _, left_symbol = next(left_steps)
        right_score, right_symbol, _ = next(right_steps)
        while True:
            boundary_score = self._scores.get(
                left_symbol + right_symbol, _IMPOSSIBLE_SCORE
            )
            # Ties are broken in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _IMPOSSIBLE_SCORE:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_steps)
            else:
                right_score, right_symbol, _ = next(right_steps)
