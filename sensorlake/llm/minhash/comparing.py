"""Task-local candidate verification: filter on signatures, then compare full shingle sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import (
    dictionary_encode,
    unpack_binary_column,
    lengths_to_offsets,
    concat_ranges,
)
from sensorlake.llm.minhash.sketches import MINHASH_DTYPE, SimilarityConfig

EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})


def _unpack_signatures(
    signatures: pa.Array, similarity: SimilarityConfig
) -> np.ndarray:
    return unpack_binary_column(signatures, MINHASH_DTYPE)[0].reshape(
        -1, similarity.hashes
    )


def signatures_agree(
    left: pa.Array, right: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    """Return whether each signature pair matches in enough positions to remain a candidate."""
    matches = _unpack_signatures(left, similarity) == _unpack_signatures(
        right, similarity
    )
    return pa.array(matches.sum(axis=1) >= similarity.min_agreement)


def sets_are_similar(
    left: pa.Array, right: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    """Return whether each pair of shingle sets meets the Jaccard similarity threshold."""

    def is_similar(*pair: pa.ListScalar) -> bool:
        combined = np.concatenate([shingles.values.to_numpy() for shingles in pair])
        combined.sort(kind="stable")
        return similarity.holds(
            np.count_nonzero(combined[1:] == combined[:-1]), len(combined)
        )

    return pa.array(map(is_similar, left, right), pa.bool_())


class _ShingleSets:
    """A tile's shingle sets, encoded for vectorised one-to-many intersection counts."""

    def __init__(self, column: pa.ChunkedArray):
        self.sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self.sizes)
        self._codes, distinct_shingles = dictionary_encode(
            pc.list_flatten(column).to_numpy()
        )
        self._marked = np.zeros(len(distinct_shingles), bool)

    def shared(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = self._codes[
            self._offsets[query_index] : self._offsets[query_index + 1]
        ]
        self._marked[query_codes] = True
        hits = self._marked[
            self._codes[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._marked[query_codes] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


def find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges between the components of a tile's members, one per component merge.

    A pair is skipped if it is already connected, if it also collides in an earlier band, or if
    both members are in the same part of a two-part tile, since that part has its own tile.
    """
    signatures = _unpack_signatures(tile["signature"], similarity)
    shingle_sets = _ShingleSets(tile["shingles"])
    component = tile["component"].to_numpy().copy()
    part = tile["part"].to_numpy()
    band = tile["band"][0].as_py()
    band_width = similarity.band_width
    is_single_part = tile["low_part"][0] == tile["high_part"][0]

    edges = []
    for i in range(len(tile)):
        is_candidate = (component[:i] != component[i]) & (
            is_single_part | (part[:i] != part[i])
        )
        candidates = np.flatnonzero(is_candidate)
        if len(candidates):
            matches = signatures[candidates] == signatures[i]
            earlier_bands = matches[:, : band * band_width].reshape(
                len(candidates), band, band_width
            )
            has_earlier_collision = earlier_bands.all(axis=2).any(axis=1)
            candidates = candidates[
                ~has_earlier_collision
                & (matches.sum(axis=1) >= similarity.min_agreement)
            ]
        if len(candidates):
            is_similar = similarity.holds(
                shingle_sets.shared(i, candidates),
                shingle_sets.sizes[i] + shingle_sets.sizes[candidates],
            )
            merged_components = np.unique(component[candidates[is_similar]])
            edges += [
                {"doc_id": component[i], "other_id": other_id}
                for other_id in merged_components
            ]
            component[np.isin(component, merged_components)] = component[i]
    return pa.Table.from_pylist(edges, EDGE_SCHEMA)
