"""Batch text encoding with ``tokenizers``, cached so each distinct word is encoded only once."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sensorlake.llm.arrays import pack_binary_column, flatten_bytes
from sensorlake.llm.memo import WordCache

_SPACES, _STOPS = " \t\n\v\f\r", ".,"
_WORDS_PER_CALL = 10_000


def _splits_at_words(definition: dict) -> bool:
    """Check whether the tokenizer is byte-level and its tokens never cross a word boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["rstrip"] or set(token["content"]) & set(_SPACES + _STOPS)
            for token in definition["added_tokens"]
        )
    )


def _find_char_positions(characters: str, data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.any([data == byte for byte in characters.encode()], axis=0)
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where words end.

    A word ends where a period or comma follows an ASCII letter, or where ASCII whitespace follows
    a visible character.
    """
    punctuation = _find_char_positions(_STOPS, data)
    spaces = _find_char_positions(_SPACES, data)
    prev_lower = data.take(punctuation - 1, mode="clip") | 0x20
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    maybe_multibyte_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    punctuation_ends = punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    return np.concatenate(
        [punctuation_ends, spaces[(prev1 > 0x20) & ~maybe_multibyte_space]]
    )


class TextEncoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Falls back to encoding whole texts if tokens might cross word boundaries.
    """

    def __init__(self, definition: str):
        self._by_word = _splits_at_words(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = [
                word.decode(errors="replace")
                for word in words[start : start + _WORDS_PER_CALL]
            ]
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids += [encoding.ids for encoding in encoded]
        return pa.array(ids, pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets, treating nulls as empty."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded_words = self._memo(pack_binary_column(data, boundaries))
        return (
            encoded_words.values.to_numpy(),
            encoded_words.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    # Each task has one core, so the library's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
