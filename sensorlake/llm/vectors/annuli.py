"""Task-level routines for the vector index: pivot selection, score bounds and annulus search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KMEANS_ITERATIONS = 8
# Bounds are relaxed by this fraction of the squared norms, which far exceeds rounding error.
_BOUND_TOLERANCE = 1e-6
_EXACT_FLOAT_LIMIT = 2**52
_DISTANCES_PER_BATCH = 2**21


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimensions``."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    values = np.asarray(pc.list_flatten(vectors))
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    sq_distances = (
        squared_norms(vectors)[:, None]
        - 2 * (vectors @ pivots.T)
        + squared_norms(pivots)
    )
    return np.sqrt(sq_distances.clip(0))


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the distance to it."""
    nearest = np.empty(len(vectors), np.int64)
    min_distances = np.empty(len(vectors))
    batch_size = _DISTANCES_PER_BATCH // len(pivots)
    for batch_start in range(0, len(vectors), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        distances = pairwise_distances(vectors[batch], pivots)
        nearest[batch], min_distances[batch] = distances.argmin(axis=1), distances.min(
            axis=1
        )
    return nearest, min_distances


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Choose up to ``n_pivots`` pivots by k-means, seeded with distinct vectors from the sample."""
    unique_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    pivots = sample[unique_indices[:n_pivots]].astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS):
        labels, _ = find_nearest_pivots(sample, pivots)
        pivots = np.stack(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return pivots


def score_upper_bounds(
    queries: np.ndarray,
    pivots: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_sq_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product for each query and annulus.

    ``max_sq_norms`` holds the largest squared norm of any vector in each annulus.
    """
    distances = pairwise_distances(queries, pivots)
    query_sq_norms = squared_norms(queries)[:, None]
    min_distances = np.maximum(inner_radii - distances, distances - outer_radii).clip(0)
    distance_bound = (query_sq_norms + max_sq_norms - min_distances**2) / 2
    pivot_bound = queries @ pivots.T + np.sqrt(query_sq_norms) * outer_radii
    tolerance = _BOUND_TOLERANCE * (
        query_sq_norms + max_sq_norms + squared_norms(pivots)
    )
    return np.minimum(distance_bound, pivot_bound) + tolerance


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return all pairwise inner products. Integer results are exact, saturating on int64 overflow."""
    estimates = queries.astype(np.float64) @ vectors.astype(np.float64).T
    if np.result_type(queries, vectors).kind == "f":
        return estimates
    max_magnitude = np.sqrt(
        squared_norms(queries).max(initial=0) * squared_norms(vectors).max()
    )
    if max_magnitude < _EXACT_FLOAT_LIMIT:
        return estimates.astype(np.int64)
    int_products = queries @ vectors.T
    limit = np.iinfo(np.int64).max - 1
    return np.where(
        abs(estimates - int_products) < 2.0**63,
        int_products,
        np.where(estimates > 0, limit, -limit),
    )


class TopKMatches:
    """Each query's running top ``k`` matches, best first, and its score threshold (``to_reach``)."""

    def __init__(
        self, query_ids: np.ndarray, to_reach: np.ndarray, k: int, dtype: np.dtype
    ):
        self._no_score = -np.inf if dtype.kind == "f" else -np.iinfo(dtype).max
        self._query_ids, self._k = query_ids, k
        self._scores = np.full((len(query_ids), k), self._no_score, dtype)
        self._ids = np.zeros((len(query_ids), k), np.int64)
        self.to_reach = to_reach.copy()

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        skip_own: bool,
    ) -> None:
        """Merge candidates into the given queries' top ``k``, excluding self-matches if ``skip_own``."""
        if skip_own:
            scores[self._query_ids[query_indices, None] == ids] = self._no_score
        meets_threshold = scores.max(axis=1) >= self.to_reach[query_indices]
        query_indices = query_indices[meets_threshold]
        scores = scores[meets_threshold]
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self._k]
        self._ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        self._scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.to_reach[query_indices] = np.maximum(
            self.to_reach[query_indices], self._scores[query_indices, -1]
        )

    def table(self) -> pa.Table:
        """Return a table with one row per (query, match) pair."""
        has_match = self._scores > self._no_score
        query_ids = np.repeat(self._query_ids, has_match.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[has_match],
                "score": self._scores[has_match],
            }
        )


def search_partition(
    partition: pa.Table,
    query_table: pa.Table,
    pivot: np.ndarray,
    k: int,
    annulus: int,
    skip_own: bool,
) -> pa.Table:
    """Return each query's top ``k`` matches within one partition of a pivot's vectors."""
    partition = partition.sort_by("distance")
    vectors, queries = (
        as_matrix(table["vector"], len(pivot)) for table in (partition, query_table)
    )
    ids = partition["vec_id"].to_numpy()
    radii = partition["distance"].to_numpy()
    starts = np.arange(0, len(partition), annulus)
    inner_radii = radii[starts]
    outer_radii = np.maximum.reduceat(radii, starts)
    max_sq_norms = np.maximum.reduceat(squared_norms(vectors), starts)
    bounds = score_upper_bounds(
        queries, pivot[None], inner_radii, outer_radii, max_sq_norms
    )
    query_annuli = np.searchsorted(
        outer_radii, pairwise_distances(queries, pivot[None])[:, 0]
    )

    query_ids = query_table["query_id"].to_numpy()
    thresholds = query_table["to_reach"].to_numpy()
    top_k = TopKMatches(query_ids, thresholds, k, np.result_type(vectors, queries))
    outward_scan = [
        (annulus_index, query_annuli <= annulus_index)
        for annulus_index in range(len(starts))
    ]
    inward_scan = [
        (annulus_index, ~query_mask)
        for annulus_index, query_mask in reversed(outward_scan)
    ]
    for annulus_index, query_mask in outward_scan + inward_scan:
        active = np.flatnonzero(
            query_mask & (bounds[:, annulus_index] >= top_k.to_reach)
        )
        annulus_rows = slice(starts[annulus_index], starts[annulus_index] + annulus)
        scores = inner_products(queries[active], vectors[annulus_rows])
        top_k.offer(active, ids[annulus_rows], scores, skip_own)
    return top_k.table()
