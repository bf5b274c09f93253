"""Suffix sorting by mergesort with logarithmic-time comparisons.

Prefix sums of a polynomial hash give constant-time substring equality checks, so a binary search
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order.
Because hashes can collide, the result is verified against the bytes and the sort is retried with
another base if needed. Each step is vectorized over all pending comparisons.
"""

import numpy as np

from sensorlake.llm.arrays import concat_ranges, offsets_to_row_indices

MERSENNE_PRIME = 2**31 - 1
_MAX_ATTEMPTS = 64


class HashedSuffixes:
    """Hash-based comparison of the strings ``text[start:end]``, each identified by its index."""

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._text = text
        self._starts = starts
        self._lengths = ends - starts
        self._modulus = np.uint64(modulus)
        self._powers = np.ones(len(text) + 1, np.uint32)
        n_filled = 1
        while n_filled < len(self._powers):
            block = self._powers[n_filled : 2 * n_filled]
            factor = np.uint64(pow(base, n_filled, modulus))
            block[:] = self._reduce(self._powers[: len(block)] * factor)
            n_filled *= 2
        self._prefixes = np.zeros(len(text) + 1, np.uint64)
        np.multiply(text, self._powers[:-1], out=self._prefixes[1:], dtype=np.uint64)
        np.cumsum(self._prefixes, out=self._prefixes)

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // self._modulus * self._modulus

    def _hashes_match(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Return whether the ``length``-byte substrings at ``left`` and ``right`` have equal hashes.

        Each sum is weighted by its own start position, so it is scaled by the other's power.
        """

        def scaled_hash(starts: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
            range_sum = self._reduce(
                self._prefixes[starts + length] - self._prefixes[starts]
            )
            return self._reduce(range_sum * self._powers[other_starts])

        return scaled_hash(left, right) == scaled_hash(right, left)

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, based on hashes alone."""
        left = self._starts[first]
        right = self._starts[second]
        max_lcp = np.minimum(self._lengths[first], self._lengths[second])
        # Check the full length first so duplicates skip the binary search.
        low = np.where(self._hashes_match(left, right, max_lcp), max_lcp, 0)
        high = max_lcp - 1
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending] + 1) // 2
            match = self._hashes_match(left[pending], right[pending], middle)
            low[pending[match]] = middle[match]
            high[pending[~match]] = middle[~match] - 1
            pending = pending[low[pending] < high[pending]]
        return low

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each suffix's byte at the given offset, or -1 if the offset is past its end."""
        values = np.full(len(suffixes), -1, np.int16)
        in_bounds = offsets < self._lengths[suffixes]
        values[in_bounds] = self._text[(self._starts[suffixes] + offsets)[in_bounds]]
        return values

    def in_order(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return whether the first suffix of each pair is lexicographically <= the second."""
        lcp = self.common_extension(first, second)
        return self._byte_at(first, lcp) <= self._byte_at(second, lcp)

    def confirm(self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that all pairs are in order and have the given LCP lengths."""
        left, right = (
            self._text[concat_ranges(self._starts[indices], lcp)]
            for indices in (first, second)
        )
        next_left = self._byte_at(first, lcp)
        next_right = self._byte_at(second, lcp)
        is_ordered = (next_left < next_right) | (next_left < 0)
        return np.array_equal(left, right) and bool(is_ordered.all())


def _mergesort(suffixes: HashedSuffixes, index_in_group: np.ndarray) -> np.ndarray:
    """Sort each group by bottom-up mergesort, given each position's index within its group."""
    order = np.arange(len(index_in_group))
    width = 1
    while width <= index_in_group.max(initial=0):
        # Binary-search the left run for the insertion point of each element of the right run.
        in_right_run = (index_in_group & width) > 0
        right_positions = np.flatnonzero(in_right_run)
        right_suffixes = order[right_positions]
        index_in_run = index_in_group[right_positions] % width
        high = right_positions - index_in_run
        low = high - width
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_after = suffixes.in_order(order[middle], right_suffixes[pending])
            low[pending[is_after]] = middle[is_after] + 1
            high[pending[~is_after]] = middle[~is_after]
        merged = np.full(len(order), -1)
        # Keep output positions distinct even if a hash collision puts insertion points out of order.
        merged[np.maximum.accumulate(low) + index_in_run] = right_suffixes
        merged[merged < 0] = order[~in_right_run]
        order, width = merged, 2 * width
    return order


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    group_offsets: np.ndarray,
    modulus: int = MERSENNE_PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the strings ``text[start:end]``.

    ``group_offsets`` delimits groups of strings that are sorted independently. The first entry of
    each group has an LCP of -1. The result is exact regardless of hash collisions.
    """
    index_in_group = (
        np.arange(len(starts)) - group_offsets[offsets_to_row_indices(group_offsets)]
    )
    non_first_indices = np.flatnonzero(index_in_group)
    for base in np.random.default_rng(0).integers(2, modulus, _MAX_ATTEMPTS).tolist():
        suffixes = HashedSuffixes(text, starts, ends, base, modulus)
        suffix_array = _mergesort(suffixes, index_in_group)
        adjacent_pairs = (
            suffix_array[non_first_indices - 1],
            suffix_array[non_first_indices],
        )
        lcp = np.full(len(suffix_array), -1)
        lcp[non_first_indices] = suffixes.common_extension(*adjacent_pairs)
        if suffixes.confirm(*adjacent_pairs, lcp[non_first_indices]):
            return suffix_array, lcp
    raise ArithmeticError(
        f"Hashes modulo {modulus} collided under {_MAX_ATTEMPTS} bases."
    )
