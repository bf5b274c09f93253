"""Bucket-side request handlers, and the merge functions relays use to pre-aggregate requests."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import (
    pack_binary_column,
    dictionary_encode,
    lengths_to_offsets,
    run_offsets,
)
from sensorlake.llm.substrings.anchors import (
    ALL_WINDOWS_MASK,
    CROWDED,
    SHARED,
    UNIQUE,
    WINDOW_MASK_DTYPE,
    min_id_per_code,
    sample_index_per_code,
)
from sensorlake.llm.substrings.exchange import MergedEntries
from sensorlake.llm.substrings.packets import (
    LOWER_HALF,
    WHOLE_KEY,
    build_responses,
    entries,
    build_request_schema,
)
from sensorlake.llm.substrings.suffix_sort import sort_suffixes

ANCHOR_PACKET_SCHEMA = build_request_schema("repeats")
CONTEXT_PACKET_SCHEMA = build_request_schema("first_ids", "windows", "leads", "texts")
# Cap on the repeat count a section can report for an anchor. Reaching it always means CROWDED.
MAX_REPEATS = 255


def classify_anchors(packets: pa.Table, hot_key_threshold: int) -> pa.Table:
    """Classify each anchor as ``UNIQUE``, ``SHARED`` or ``CROWDED`` and return response packets.

    An anchor is ``CROWDED`` once its within-section repeats total ``hot_key_threshold``, so a
    ``SHARED`` anchor has fewer than that many contexts beyond one per section.
    """
    codes, _ = dictionary_encode(entries(packets, "tags", LOWER_HALF))
    reported_repeats = entries(packets, "repeats", np.uint8)
    total_repeats = np.bincount(codes, reported_repeats)
    anchor_classes = np.full(len(total_repeats), UNIQUE, np.uint8)
    anchor_classes[np.bincount(codes) + total_repeats > 1] = SHARED
    anchor_classes[total_repeats >= hot_key_threshold] = CROWDED
    anchor_classes[codes[reported_repeats == MAX_REPEATS]] = CROWDED
    return build_responses(packets, anchor_classes[codes])


def merge_anchors(packets: pa.Table) -> MergedEntries:
    """Deduplicate anchors and sum their repeat counts, capped at ``MAX_REPEATS``.

    An anchor that occurs in multiple sections gets a repeat count of at least one.
    """
    keys, codes = np.unique(entries(packets, "tags", WHOLE_KEY), return_inverse=True)
    total_repeats = np.bincount(codes, entries(packets, "repeats", np.uint8))
    repeats = total_repeats.clip(np.bincount(codes) > 1, MAX_REPEATS).astype(np.uint8)
    return MergedEntries(
        keys, {"repeats": repeats}, codes, settled=np.zeros(len(codes), np.uint8)
    )


def merge_contexts(packets: pa.Table, window: int) -> MergedEntries:
    """Deduplicate contexts, keeping the minimum document id for each.

    Entries with a larger document id have all their windows marked as repeated.
    """
    keys = entries(packets, "tags", WHOLE_KEY)
    doc_ids = entries(packets, "first_ids", np.int64)
    window_counts = entries(packets, "windows", np.uint8)
    anchor_offsets = entries(packets, "leads", np.uint8)
    offsets = lengths_to_offsets(window_counts.astype(np.int64) + window - 1)
    codes, texts = dictionary_encode(
        pack_binary_column(entries(packets, "texts", np.uint8), offsets)
    )
    min_ids = min_id_per_code(codes, doc_ids, len(texts))
    sample_indices = sample_index_per_code(codes, len(texts))
    repeat_masks = np.where(doc_ids > min_ids[codes], ALL_WINDOWS_MASK, 0).astype(
        WINDOW_MASK_DTYPE
    )

    # Break ties by text so the request and response passes agree regardless of packet order.
    sort_keys = pa.table({"key": keys[sample_indices], "text": texts})
    key_order = pc.sort_indices(
        sort_keys, [("key", "ascending"), ("text", "ascending")]
    ).to_numpy()
    fields = {
        "first_ids": min_ids[key_order],
        "windows": window_counts[sample_indices[key_order]],
        "leads": anchor_offsets[sample_indices[key_order]],
        "texts": texts.take(key_order),
    }
    return MergedEntries(
        keys[sample_indices[key_order]],
        fields,
        np.argsort(key_order)[codes],
        repeat_masks,
    )


def _prefix_group_ids(
    suffix_array: np.ndarray, lcp: np.ndarray, prefix_len: int
) -> np.ndarray:
    """Assign suffixes the same group id if and only if their first ``prefix_len`` bytes match."""
    group_ids = np.empty_like(suffix_array)
    group_ids[suffix_array] = np.cumsum(lcp < prefix_len)
    return group_ids


def find_repeated_windows(packets: pa.Table, window: int) -> pa.Table:
    """Return a bitmask per context of the windows that also occur in a document with a smaller id.

    Builds one suffix array from the text starting at each anchor and another from the reversed
    text before it. Two windows are equal if they fall in the same interval of both suffix arrays.
    """
    text = entries(packets, "texts", np.uint8)
    tags = entries(packets, "tags", LOWER_HALF)
    window_counts = entries(packets, "windows", np.uint8).astype(np.int64)
    offsets = lengths_to_offsets(window_counts + window - 1)

    tag_order = np.argsort(tags)
    group_offsets = run_offsets(tags[tag_order])
    starts = offsets[tag_order]
    ends = offsets[tag_order + 1]
    window_counts = window_counts[tag_order]
    anchor_offsets = entries(packets, "leads", np.uint8)[tag_order].astype(np.int64)
    doc_ids = entries(packets, "first_ids", np.int64)[tag_order]
    forward_index = sort_suffixes(text, starts + anchor_offsets, ends, group_offsets)
    backward_index = sort_suffixes(
        text[::-1],
        len(text) - starts - anchor_offsets,
        len(text) - starts,
        group_offsets,
    )

    repeat_masks = np.zeros(len(tags), np.int64)
    for left_len in range(anchor_offsets.max() + 1):
        candidates = np.flatnonzero(
            (anchor_offsets - window_counts < left_len) & (left_len <= anchor_offsets)
        )
        left_groups = _prefix_group_ids(*backward_index, left_len)
        right_groups = _prefix_group_ids(*forward_index, window - left_len)
        codes, distinct = dictionary_encode(
            left_groups[candidates] * (len(tags) + 1) + right_groups[candidates]
        )
        min_ids = min_id_per_code(codes, doc_ids[candidates], len(distinct))
        duplicates = candidates[doc_ids[candidates] > min_ids[codes]]
        repeat_masks[tag_order[duplicates]] |= 1 << (
            anchor_offsets[duplicates] - left_len
        )
    return build_responses(packets, repeat_masks.astype(WINDOW_MASK_DTYPE))
