"""Tests for top-k vector search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import queries
from sensorlake.llm.crosscheck import BEST_INNER_PRODUCTS_SQL
from sensorlake.llm.vectors.annuli import (
    TopKMatches,
    find_nearest_pivots,
    search_partition,
)
from sensorlake.llm.vectors.index import (
    MAX_PIVOTS,
    PivotIndex,
    TaskSizes,
    choose_pivot_count,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, create_df, with_conflicting_columns


def vectors(spark, embeddings, ids=None, component=pa.int64()):
    ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    return create_df(
        spark, vec_id=ids, embedding=pa.array(embeddings, pa.list_(component))
    )


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def generate_clustered_vectors(count):
    """Generate clusters with widely varying norms, where a third of the vectors are identical."""
    rng = np.random.default_rng(5)
    centroids = rng.integers(-60, 60, (9, 6)) * rng.integers(1, 5, (9, 1))
    matrix = centroids[rng.integers(0, 9, count)] + rng.integers(-4, 5, (count, 6))
    matrix[::3], matrix[7] = matrix[1], 0
    return matrix


@pytest.mark.parametrize(
    "sizes", [TaskSizes(), TaskSizes(vectors=60, queries=40, annulus=7)]
)
def test_search_matches_brute_force(spark, sizes):
    matrix = generate_clustered_vectors(600)
    vectors_df = with_conflicting_columns(vectors(spark, matrix.tolist()))
    result_df = PivotIndex.build(vectors_df, n_pivots=8).search(
        vectors_df.filter("vec_id % 7 = 0"), 5, sizes=sizes
    )
    assert_same_rows(result_df, brute_force_top_k(matrix, range(0, 600, 7), 5))


def test_float_vectors_produce_float_scores(spark):
    matrix = np.random.default_rng(6).normal(size=(200, 8))
    vectors_df = vectors(spark, matrix.tolist(), component=pa.float64())
    result_df = PivotIndex.build(vectors_df, n_pivots=4).search(
        vectors_df.filter("vec_id % 20 = 0"), 3
    )
    assert_same_rows(result_df, brute_force_top_k(matrix, range(0, 200, 20), 3))


def test_pivot_count_scales_with_row_count_up_to_max():
    assert [choose_pivot_count(n) for n in (0, 10**4, 10**6, 10**10)] == [
        1,
        51,
        501,
        MAX_PIVOTS,
    ]


def test_finds_nearest_pivots_across_batches():
    pivots = np.arange(MAX_PIVOTS, dtype=float)[:, None]
    expected = np.arange(5_000) % MAX_PIVOTS
    nearest, distances = find_nearest_pivots(pivots[expected] + 0.25, pivots)
    assert nearest.tolist() == expected.tolist()
    assert distances == pytest.approx(0.25)


def test_prunes_annuli_that_cannot_reach_top_k(monkeypatch):
    score_counts = []
    original_offer = TopKMatches.offer

    def offer_spy(self, query_indices, ids, scores, skip_own):
        score_counts.append(scores.size)
        original_offer(self, query_indices, ids, scores, skip_own)

    monkeypatch.setattr(TopKMatches, "offer", offer_spy)
    angles = np.linspace(0, np.pi, 1000)
    unit_vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    pivot = np.array([1.0, 0.0])
    distances = np.linalg.norm(unit_vectors - pivot, axis=1)
    partition = pa.table(
        {"vec_id": range(1000), "vector": unit_vectors.tolist(), "distance": distances}
    )
    query = pa.table(
        {"query_id": [305], "vector": [unit_vectors[305]], "to_reach": [-math.inf]}
    )
    matches = search_partition(partition, query, pivot, k=2, annulus=10, skip_own=True)
    assert sorted(matches["vec_id"].to_pylist()) == [304, 306]
    assert sum(score_counts) <= 30


def test_skips_invalid_rows_and_zero_pads_short_vectors(spark):
    valid = [[1.0, 2.0], [3.0], [3.0], []]
    invalid = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [9.0, 9.0]]
    vectors_df = vectors(
        spark, valid + invalid, [0, 1, 1, 2, 3, 4, 5, 6, None], pa.float64()
    )
    result_df = PivotIndex.build(vectors_df).search(vectors_df.filter("vec_id != 2"), 5)
    first_query_matches = [(0, 1, 1, 3.0), (0, 2, 1, 3.0), (0, 3, 2, 0.0)]
    assert_same_rows(result_df, [*first_query_matches, (1, 1, 0, 3.0), (1, 2, 2, 0.0)])


def test_large_integer_scores_are_exact_or_clamped_on_overflow(spark):
    vectors_df = vectors(
        spark, [[2**40, 1], [2**20, 1], [2**20, 2], [2**40, 0], [-(2**40), 0]]
    )
    result_df = (
        PivotIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0"), 4)
        .select("vec_id", "score")
    )
    assert_same_rows(
        result_df, [(3, 2**63 - 2), (2, 2**60 + 2), (1, 2**60 + 1), (4, 2 - 2**63)]
    )


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = vectors(spark, [[1, 2]])
    empty_df = vectors(spark, [])
    assert PivotIndex.build(empty_df).search(vectors_df, 5).count() == 0
    assert PivotIndex.build(vectors_df).search(empty_df, 5).count() == 0


def test_top_k_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.exact_top_k(spark, medium_dir)
    assert_matches_sql(result_df, BEST_INNER_PRODUCTS_SQL, medium_dir)
