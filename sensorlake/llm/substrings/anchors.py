"""Minimizer sampling to select the suffixes needed to find every repeated byte window.

A window's anchor is its minimizer: the substring of a fixed length (at least half the window) with
the smallest hash. It depends only on the window's bytes, so equal windows have equal anchors at
equal offsets, and consecutive windows usually share one. A run is a sequence of consecutive windows
with the same anchor, and its context is the bytes those windows cover.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sensorlake.llm.arrays import (
    pack_binary_column,
    dictionary_encode,
    generate_odd_constants,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# Bitmask type with one bit per window in a run.
WINDOW_MASK_DTYPE = np.dtype(np.uint32)
ALL_WINDOWS_MASK = np.iinfo(WINDOW_MASK_DTYPE).max
MAX_DOC_ID = np.iinfo(np.int64).max
MIN_WINDOW_BYTES = 16
UNIQUE, SHARED, CROWDED = range(3)

_POSITION_MASK = np.uint64(2**24 - 1)
# Hash this many bytes at a time so the working set fits in the CPU cache.
_STRIDE = 2**15


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian 64-bit word starting at each byte position."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _word_multipliers(width: int) -> list[tuple[int, np.uint64]]:
    """Return (offset, hash multiplier) pairs for the 64-bit words covering ``width`` bytes."""
    offsets = [*range(0, width - 8, 8), width - 8]
    return list(zip(offsets, generate_odd_constants(len(offsets))))


def _hash_substrings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each start position."""
    words = _words(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in _word_multipliers(width):
        hashes = splitmix64(hashes + words[starts + offset] * multiplier)
    return hashes


def _find_anchor_positions(
    data: np.ndarray, window: int, anchor_len: int
) -> np.ndarray:
    """Return the start position of each window's anchor, taking the leftmost on hash ties."""
    words = _words(data).copy()
    count = len(data) - anchor_len + 1
    hashes = sum(
        words[offset : offset + count] * multiplier
        for offset, multiplier in _word_multipliers(anchor_len)
    )
    minima = (hashes & ~_POSITION_MASK) | np.arange(count, dtype=np.uint64)
    covered, n_candidates = 1, window - anchor_len + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).astype(np.int32)


def min_id_per_code(codes: np.ndarray, ids: np.ndarray, n_codes: int) -> np.ndarray:
    """Return the minimum id for each dictionary code."""
    min_ids = np.full(n_codes, MAX_DOC_ID)
    np.minimum.at(min_ids, codes, ids)
    return min_ids


def sample_index_per_code(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Return the index of one occurrence of each dictionary code."""
    sample_indices = np.zeros(n_codes, np.int64)
    sample_indices[codes] = np.arange(len(codes))
    return sample_indices


@dataclass(frozen=True)
class Runs:
    """Parallel arrays of each run's start position, window count, anchor offset and hash key."""

    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    key: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Runs":
        return Runs(
            self.start[index], self.windows[index], self.lead[index], self.key[index]
        )

    def __add__(self, other: "Runs") -> "Runs":
        return Runs(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )


@dataclass(frozen=True)
class Contexts:
    """A section's candidate ``runs``, with ``codes`` mapping each run to its context.

    Contexts are deduplicated and sorted by key. Each has a representative run (``sample``), its
    bytes (``text``), and the minimum id of the documents that contain it (``first_id``).
    """

    runs: Runs
    codes: np.ndarray
    sample: Runs
    text: pa.Array
    first_id: np.ndarray


class Section:
    """A slice of concatenated documents that may start or end mid-document.

    Document ``ids[n]`` spans ``offsets[n]`` to ``offsets[n + 1]``, relative to the start of
    ``data``. Windows that extend beyond ``data`` or cross a document boundary are ignored.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, window: int
    ):
        self._data = data
        self._offsets = offsets
        self._ids = ids
        self._window = window
        self._anchor = max(window // 2, window + 1 - 8 * WINDOW_MASK_DTYPE.itemsize)
        self.runs = self._find_runs()

    def _find_runs(self) -> Runs:
        data, window = self._data, self._window
        anchors = np.empty(len(data) - window + 1, np.int32)
        for offset in range(0, len(anchors), _STRIDE):
            chunk = data[offset : offset + _STRIDE + window - 1]
            anchors[offset : offset + _STRIDE] = offset + _find_anchor_positions(
                chunk, window, self._anchor
            )
        doc_ends = self._offsets[1:]
        first_crossing = np.maximum(doc_ends - window + 1, self._offsets[:-1]).clip(
            0, len(anchors)
        )
        anchors[
            concat_ranges(
                first_crossing, doc_ends.clip(0, len(anchors)) - first_crossing
            )
        ] = -1

        boundaries = run_offsets(anchors)
        is_valid = anchors[boundaries[:-1]] >= 0
        starts = boundaries[:-1][is_valid]
        window_counts = np.diff(boundaries)[is_valid].astype(np.uint8)
        anchor_offsets = (anchors[starts] - starts).astype(np.uint8)
        return Runs(
            starts,
            window_counts,
            anchor_offsets,
            _hash_substrings(data, starts + anchor_offsets, self._anchor),
        )

    def _ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[np.searchsorted(self._offsets, positions, "right") - 1]

    def contexts(self, anchor_classes: np.ndarray) -> Contexts:
        """Return the candidate contexts to sort, given the class of each run's anchor.

        A ``CROWDED`` anchor is a hot key that would send too many distinct contexts to one bucket.
        To avoid skew, its runs are split into single windows, each keyed by a hash of all its bytes.
        """
        hot_runs = self.runs[anchor_classes == CROWDED]
        window_starts = concat_ranges(hot_runs.start, hot_runs.windows)
        ones = np.ones(len(window_starts), np.uint8)
        split_runs = Runs(
            window_starts,
            ones,
            ones - 1,
            _hash_substrings(self._data, window_starts, self._window),
        )
        runs = self.runs[anchor_classes == SHARED] + split_runs
        runs = runs[np.argsort(runs.key, kind="stable")]

        codes, text = dictionary_encode(self._bytes_of(runs))
        min_ids = min_id_per_code(codes, self._ids_at(runs.start), len(text))
        return Contexts(
            runs, codes, runs[sample_index_per_code(codes, len(text))], text, min_ids
        )

    def _bytes_of(self, runs: Runs) -> pa.Array:
        lengths = runs.windows.astype(np.int32) + self._window - 1
        max_length = lengths.max(initial=1)
        offsets = lengths_to_offsets(lengths)
        rows = sliding_window_view(np.pad(self._data, (0, max_length)), max_length)
        text = np.empty(offsets[-1], np.uint8)
        for batch_start in range(0, len(lengths), _STRIDE):
            batch = slice(batch_start, batch_start + _STRIDE)
            batch_bytes = rows[runs.start[batch]][
                np.arange(max_length) < lengths[batch, None]
            ]
            text[offsets[batch_start] : offsets[batch_start] + len(batch_bytes)] = (
                batch_bytes
            )
        return pack_binary_column(text, offsets)

    def repeated_bytes(
        self, contexts: Contexts, repeat_masks: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the bytes covered by a repeated window.

        ``repeat_masks`` flags each context's repeated windows in its ``first_id`` document. In
        documents with larger ids, all of the context's windows are repeats.
        """
        runs, codes = contexts.runs, contexts.codes
        is_duplicate = self._ids_at(runs.start) > contexts.first_id[codes]
        run_masks = np.where(is_duplicate, ALL_WINDOWS_MASK, repeat_masks[codes])
        starts = concat_ranges(runs.start, runs.windows)
        index_in_run = starts - np.repeat(runs.start, runs.windows)
        starts = starts[(np.repeat(run_masks, runs.windows) >> index_in_run) & 1 > 0]
        coverage_delta = np.zeros(len(self._data) + 1, np.int32)
        coverage_delta[starts] = 1
        coverage_delta[starts + self._window] -= 1
        return np.cumsum(coverage_delta[:-1], dtype=np.int32) > 0
