"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sensorlake.llm import queries
from sensorlake.llm.crosscheck import NEAR_DUPLICATE_GROUPS_SQL
from sensorlake.llm.minhash import dedup
from sensorlake.llm.minhash.dedup import drop_near_duplicates, near_duplicate_groups
from sensorlake.llm.minhash.sketches import MINHASH_DTYPE, SimilarityConfig, sketch
from tests.comparing import assert_same_rows, find_connected_components
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_deduplicate(texts, threshold_percent):
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    component_ids = {
        member: min(group)
        for group in find_connected_components(edges)
        for member in group
    }
    return [
        (i, len(s), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, s in enumerate(shingle_sets)
    ]


def apply_random_edits(base_words, n_edits, rng):
    edited_words = list(base_words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = str(rng.random())
    return edited_words


def generate_near_duplicates():
    """Generate near-threshold variants, a chain of small edits, exact duplicates and edge cases."""
    rng, base_words, chain_words = random.Random(1), words(200), words(150, 1)
    variants = [
        " ".join(apply_random_edits(base_words, rng.randint(1, 4), rng))
        for _ in range(90)
    ]
    edit_chain = [
        " ".join(chain_words := apply_random_edits(chain_words, 2, rng))
        for _ in range(30)
    ]
    short_texts = ["A b", "a\tB ", "a b c", "É x", "é x", "v w x y z", "V W X Y Z"]
    texts = [
        *variants,
        *edit_chain,
        *[generate_text(40, 2)] * 20,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, tile_shingles", [(85, 30_000), (80, 1_000_000)])
def test_groups_match_brute_force(spark, percent, tile_shingles):
    texts = generate_near_duplicates()
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent), tile_shingles
    )
    assert_same_rows(groups_df, brute_force_deduplicate(texts, percent))


def test_tiled_comparison_alone_matches_brute_force(spark, monkeypatch):
    original_bucket_members = dedup._bucket_members

    def override_first_id(*args):
        return original_bucket_members(*args).withColumn("first_id", lit(-1))

    monkeypatch.setattr(dedup, "_bucket_members", override_first_id)
    texts = generate_near_duplicates()
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(85), tile_shingles=40_000
    )
    assert_same_rows(groups_df, brute_force_deduplicate(texts, 85))


def test_documents_that_share_only_boilerplate_are_never_paired(spark, monkeypatch):
    member_counts, original_tiles = [], dedup._tiles

    def spy_on_tiles(members_df, tile_shingles):
        member_counts.append(members_df.count())
        return original_tiles(members_df, tile_shingles)

    monkeypatch.setattr(dedup, "_tiles", spy_on_tiles)
    texts = [f"{generate_text(70)} {generate_text(30, seed)}" for seed in range(1, 400)]
    assert near_duplicate_groups(documents(spark, texts)).filter("NOT kept").isEmpty()
    assert member_counts == [0]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    base = words(104)
    other = words(104, 1)
    long = words(60_000, 2)
    token_lists = [
        base,
        base[:89],
        other,
        other[:88],
        long,
        long[:30_000] + words(30_000, 3),
        long[10:],
    ]
    groups_df = near_duplicate_groups(
        documents(spark, [" ".join(tokens) for tokens in token_lists]),
        SimilarityConfig(85),
    )
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate = generate_text(30)
    unique = generate_text(30, 1)
    ids = [5, 3, 3, None, None, 7, 8]
    texts = [duplicate, duplicate, duplicate, duplicate, duplicate, unique, None]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    expected = [
        (3, duplicate),
        (None, duplicate),
        (None, duplicate),
        (7, unique),
        (8, None),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_signature_agreement_approximates_jaccard_similarity():
    base_words = words(1004)
    config = SimilarityConfig()
    sketches = sketch(
        pa.array([" ".join(base_words), " ".join(base_words[:604])]), config
    )
    left, right = (
        np.frombuffer(row["signature"].as_py(), MINHASH_DTYPE) for row in sketches
    )
    assert np.mean(left == right) == pytest.approx(0.6, abs=0.1)


def test_lsh_banding_is_derived_from_false_negative_rate():
    assert (SimilarityConfig(85).bands, SimilarityConfig(85).band_width) == (32, 6)
    assert (SimilarityConfig(80).bands, SimilarityConfig(80).band_width) == (38, 5)
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(percent=10, hashes=16)


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.minhash_near_dedup(spark, medium_dir)
    assert_matches_sql(result_df, NEAR_DUPLICATE_GROUPS_SQL, medium_dir)
