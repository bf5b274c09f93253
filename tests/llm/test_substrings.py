"""Tests for hashed suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import queries
from sensorlake.llm.substrings.anchors import ALL_WINDOWS_MASK
from sensorlake.llm.substrings.buckets import merge_contexts
from sensorlake.llm.substrings.dedup import PartitionSizes, find_repeats, remove_repeats
from sensorlake.llm.substrings.packets import WHOLE_KEY, RoutingConfig, ask
from sensorlake.llm.substrings.suffix_sort import HashedSuffixes, sort_suffixes
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

TINY_WORK_SIZES = PartitionSizes(
    block=9_000, section=2_000, per_anchor_bucket=20_000, per_sort_bucket=9_000, crowd=3
)
MULTI_REGION_WORK_SIZES = replace(
    TINY_WORK_SIZES, region=15_000, block=4_000, section=700, per_anchor_bucket=5_000
)


def brute_force_deduplicate(ids, texts, window):
    first_doc_ids = {}
    encoded = [(text or "").encode() for text in texts]
    for doc_id, data in sorted(zip(ids, encoded)):
        for offset in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in zip(ids, encoded):
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if first_doc_ids[data[offset : offset + window]] < doc_id:
                removed_mask[offset : offset + window] = b"\1" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), spans, deduplicated


def generate_overlapping_texts():
    """Generate texts sharing passages of varying length, plus duplicates, runs and edge cases."""
    rng, source = random.Random(2), generate_text(300)

    def sample_passage():
        offset = rng.randrange(len(source))
        return source[offset : offset + rng.randint(10, 130)] + generate_text(
            rng.randint(0, 3), rng.random()
        )

    texts = [
        "".join(sample_passage() for _ in range(rng.randint(1, 8))) for _ in range(120)
    ]
    low_entropy_texts = ["".join(rng.choices("ab", [12, 1], k=400)) for _ in range(12)]
    texts += [
        *low_entropy_texts,
        *[texts[0]] * 25,
        "a" * 49,
        "a" * 50,
        "a" * 3_000,
        "ab" * 900,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def sort_all_suffixes(data, **options):
    size = len(data)
    bounds = np.arange(size), np.full(size, size), np.array([0, size])
    return sort_suffixes(np.frombuffer(data, np.uint8), *bounds, **options)


@pytest.mark.parametrize(
    "data", [b"a", b"banana", b"\0" * 70, b"ab" * 40, generate_text(90).encode()]
)
def test_sort_returns_suffix_array_and_lcp_array(data):
    suffix_array, lcp = sort_all_suffixes(data)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )
    expected = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert lcp.tolist() == [-1, *expected]


def test_sort_retries_on_hash_collision(monkeypatch):
    confirm_results = []
    original_confirm = HashedSuffixes.confirm

    def confirm_spy(*args):
        confirm_results.append(original_confirm(*args))
        return confirm_results[-1]

    monkeypatch.setattr(HashedSuffixes, "confirm", confirm_spy)
    for seed in range(10):
        data = generate_text(8, seed).encode()
        suffix_array, _ = sort_all_suffixes(data, modulus=1009)
        assert suffix_array.tolist() == sorted(
            range(len(data)), key=lambda offset: data[offset:]
        )
    assert False in confirm_results


@pytest.mark.parametrize(
    "window, sizes",
    [
        (50, PartitionSizes()),
        (50, TINY_WORK_SIZES),
        (17, TINY_WORK_SIZES),
        (90, TINY_WORK_SIZES),
    ]
    + [
        (50, MULTI_REGION_WORK_SIZES),
        (17, MULTI_REGION_WORK_SIZES),
        (50, replace(MULTI_REGION_WORK_SIZES, crowd=2_000)),
    ],
)
def test_find_repeats_matches_brute_force(spark, window, sizes):
    texts = generate_overlapping_texts()
    ids = random.Random(3).sample(range(-500, 500), len(texts))
    repeats_df = find_repeats(documents(spark, texts, ids), window, sizes)
    assert_same_rows(repeats_df, brute_force_deduplicate(ids, texts, window))


def test_merge_contexts_deduplicates_regardless_of_packet_order():
    def make_request_packet(doc_id, text):
        ones = np.ones(1, np.uint8)
        fields = {"first_ids": np.array([doc_id]), "windows": ones, "leads": ones - 1}
        key = np.array([7], WHOLE_KEY)
        return ask(
            doc_id, key, RoutingConfig(1, WHOLE_KEY), **fields, texts=pa.array([text])
        )

    packets = [make_request_packet(doc_id, b"b" * 50) for doc_id in range(5, 500)] + [
        make_request_packet(9, b"a" * 50)
    ]
    for ordered_packets in (packets, packets[::-1]):
        merged = merge_contexts(pa.concat_tables(ordered_packets), 50)
        assert merged.fields["texts"].to_pylist() == [b"a" * 50, b"b" * 50]
        assert merged.fields["first_ids"].tolist() == [9, 5]
        assert np.count_nonzero(merged.settled == ALL_WINDOWS_MASK) == len(packets) - 2


def test_finds_repeats_at_end_of_multi_section_text(spark):
    passage = generate_text(20, 1)
    filler = generate_text(400_000, 2)
    docs_df = documents(
        spark, [passage, f"{filler}#{passage}", "z" * 1_500_000, "z" * 60]
    )
    removed_counts = dict(find_repeats(docs_df).select("doc_id", "n_removed").collect())
    assert removed_counts == {0: 0, 1: len(passage.encode()), 2: 0, 3: 60}


def test_remove_repeats_preserves_utf8_boundaries_nulls_and_other_columns(spark):
    shared = "0123456789" * 6
    rows = [
        (1, f"é{shared}é"),
        (1, f"é{shared}é"),
        (2, f"a©{shared}èz"),
        (None, shared),
        (3, None),
    ]
    ids, texts = zip(*rows)
    deduplicated_df = remove_repeats(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    expected = [*rows[:2], (2, "az"), (None, ""), (3, None)]
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["short"] * 30])
def test_finds_no_repeats_in_texts_shorter_than_window(spark, texts):
    repeats_df = find_repeats(documents(spark, texts))
    assert_same_rows(repeats_df, brute_force_deduplicate(range(len(texts)), texts, 50))


def test_dedup_query_matches_brute_force(spark, small_dir):
    table = read_sample_table(small_dir, "documents").to_pydict()
    expected = [
        (*fields, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *fields, spans, deduplicated in brute_force_deduplicate(
            table["doc_id"], table["text"], 50
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir), expected)
