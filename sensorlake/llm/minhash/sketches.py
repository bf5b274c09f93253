"""Shingle sets, MinHash signatures, and LSH banding parameters for a similarity threshold."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorlake.llm.arrays import (
    pack_binary_column,
    dictionary_encode,
    generate_odd_constants,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# Each MinHash value is truncated to this type in the signature.
MINHASH_DTYPE = np.dtype(np.uint16)
SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_digest": pa.binary(), "signature": pa.binary()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. For a pair exactly at the threshold, banding
    and the signature filter each have a false-negative rate of at most ``miss_rate``. The rate is
    much lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes: int = 192
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1."
            )
        if self._banding_miss_rate(1) > self.miss_rate:
            raise ValueError(
                f"{self.hashes} hashes are too few for a similarity this low."
            )

    def _banding_miss_rate(self, width: int) -> float:
        return (1 - (self.percent / 100) ** width) ** (self.hashes // width)

    @cached_property
    def band_width(self) -> int:
        """The most hashes per band that ``miss_rate`` allows, which minimises false positives."""
        widths = range(1, self.hashes + 1)
        return max(
            width
            for width in widths
            if self._banding_miss_rate(width) <= self.miss_rate
        )

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        return self.hashes // self.band_width

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching MinHash values required to compare the full sets."""
        n, p = self.hashes, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > self.miss_rate
        )

    def holds(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard similarity threshold."""
        return 100 * intersection_sizes >= self.percent * (
            summed_sizes - intersection_sizes
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 64-bit hash and the index of the text that contains it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    codes, distinct_words = dictionary_encode(words)
    hashes = map(
        xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return (
        np.fromiter(hashes, np.uint64, len(distinct_words))[codes[is_word]],
        text_indices[is_word],
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and per-text offsets."""
    hashes, text_indices = _hash_words(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that one with too few words still produces a single shingle.
    pad_width = shingle_words - 1
    padded = np.zeros(len(hashes) + pad_width * len(texts), np.uint64)
    padded[np.arange(len(hashes)) + pad_width * text_indices] = hashes
    window_hashes = np.zeros(len(padded) - pad_width, np.uint64)
    for position, weight in enumerate(generate_odd_constants(shingle_words)):
        window_hashes += padded[position : position + len(window_hashes)] * weight

    n_windows = np.maximum(n_words - pad_width, np.sign(n_words))
    shingles = splitmix64(
        window_hashes[
            concat_ranges(lengths_to_offsets(n_words + pad_width)[:-1], n_windows)
        ]
    )
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def shingle_lists(texts: pa.Array, similarity: SimilarityConfig) -> pa.ListArray:
    """Return the result of :func:`compute_shingle_sets` as an Arrow list array."""
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))


def _compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures using universal hashes ``(a * x + b) >> 32`` of 32-bit keys."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    keys = shingles >> 32
    starts = offsets[nonempty_indices]
    hash_buffer = np.empty_like(keys)
    minhashes = np.zeros((len(offsets) - 1, n_hashes), np.uint64)
    for hash_index, (a, b) in enumerate(
        zip(generate_odd_constants(n_hashes, 1), generate_odd_constants(n_hashes, 2))
    ):
        np.add(np.multiply(keys, a, out=hash_buffer), b, out=hash_buffer)
        minhashes[nonempty_indices, hash_index] = np.minimum.reduceat(
            hash_buffer, starts
        )
    return splitmix64(minhashes >> 32).astype(MINHASH_DTYPE)


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    minhashes = _compute_signatures(shingles, offsets, similarity.hashes).ravel()
    signatures = pack_binary_column(
        minhashes, np.arange(len(offsets)) * similarity.hashes
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), digests, signatures], SKETCH_TYPE.names
    )
