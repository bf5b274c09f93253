"""Memoisation that runs expensive computations once per distinct word, not per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import dictionary_encode

_OFFSET_BYTES = 8
_RETAINED_FRACTION = 0.7


class WordCache:
    """Maps arrays of words to results through a size-aware LFU cache of ``budget`` bytes.

    ``compute`` takes a list of uncached words as bytes and returns an array with one result each.
    Cache contents affect only performance, never the results.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], pa.Array], budget: int = 24 * 2**20
    ):
        self._compute = compute
        self._budget = budget
        self._words = pa.array([], pa.large_binary())
        self._results = compute([])
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        codes, distinct_words = dictionary_encode(words)
        # Looking up cached words in the batch needs a much smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(distinct_words.take(misses))
        self._uses[cache_indices] += np.bincount(codes)
        results = self._results.take(cache_indices[codes])
        self._forget_least_used()
        return results

    def _remember(self, words: pa.Array) -> None:
        results = self._compute(words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, results])
        self._uses = np.pad(self._uses, (0, len(words)))

    def _forget_least_used(self) -> None:
        if self._words.nbytes + self._results.nbytes <= self._budget:
            return
        sizes = pc.binary_length(self._words).to_numpy() + _OFFSET_BYTES
        by_uses_per_byte = np.argsort(-self._uses / sizes, kind="stable")
        keep_fraction = (
            _RETAINED_FRACTION
            * self._budget
            / (self._words.nbytes + self._results.nbytes)
        )
        keep_indices = by_uses_per_byte[
            np.cumsum(sizes[by_uses_per_byte]) <= keep_fraction * sizes.sum()
        ]
        self._words, self._results = self._words.take(keep_indices), self._results.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]
