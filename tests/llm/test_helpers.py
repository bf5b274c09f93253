"""Tests for the array helpers and the word cache."""

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import (
    pack_binary_column,
    flatten_bytes,
    unpack_binary_column,
    concat_ranges,
    slice_by_size,
)
from sensorlake.llm.memo import WordCache


def test_flatten_bytes_handles_slice_offset_and_nulls():
    data, offsets = flatten_bytes(pa.array(["skip", "ab", None, "", "é"])[1:])
    assert (data.tobytes().decode(), offsets.tolist()) == ("abé", [0, 2, 2, 2, 4])


def test_numbers_round_trip_through_binary_column():
    values, offsets = unpack_binary_column(
        pack_binary_column(np.arange(5), np.array([0, 2, 2, 5]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_ranges_are_concatenated():
    assert concat_ranges(np.array([5, 9, 1]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        1,
        2,
        3,
    ]


def test_slices_exceed_target_size_by_less_than_last_row():
    slices = slice_by_size(pa.array([4, None, 4, 50, 1, 1]), 10)
    assert list(slices) == [slice(0, 4), slice(4, 6)]


def test_word_cache_retains_only_most_frequent_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, budget=30)
    for _ in range(2):
        assert cache(pa.array([b"a", b"bb", b"bb"], pa.large_binary())).to_pylist() == [
            1,
            2,
            2,
        ]
    assert cache_misses == [b"a", b"bb", b"a"]
