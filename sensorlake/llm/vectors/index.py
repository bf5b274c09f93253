"""Exact top-k search by inner product over a pivot-distance index (iDistance, Jagadish et al.).

Each vector is keyed by its nearest pivot and its distance to it. The triangle inequality then
gives an upper bound on the score of any vector in an annulus around a pivot. A query first probes
its nearest pivot to get a score threshold. It then searches only the pivots that could reach that
threshold, expanding annuli outwards and inwards from its own distance until the rest can be pruned.

Each pivot's vectors and queries are split across as many tasks as their counts require.
Pruning efficiency depends on how clustered the vectors are; the result is exact either way.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from sensorlake.functions.columns import prevent_filter_pushdown, alias_columns
from sensorlake.llm.samples import bounded_sample
from sensorlake.llm.tasks import prepare_workers
from sensorlake.llm.vectors.annuli import (
    as_matrix,
    choose_pivots,
    pairwise_distances,
    find_nearest_pivots,
    score_upper_bounds,
    search_partition,
    squared_norms,
)
from sensorlake.sources.scratch import materialise

MAX_PIVOTS = 1024
_SAMPLE_PER_PIVOT = 64
# Maximum number of vector components collected to the driver for pivot selection (32 MiB).
_SAMPLE_COMPONENTS = 2**22


@dataclass(frozen=True)
class TaskSizes:
    """Target number of ``vectors`` and ``queries`` per task, and of vectors per ``annulus``."""

    vectors: int = 16_384
    queries: int = 16_384
    annulus: int = 256


def choose_pivot_count(n_vectors: int) -> int:
    """Return about ``sqrt(n_vectors) / 2``, balancing pivot count against vectors per pivot."""
    return min(math.isqrt(n_vectors) // 2 + 1, MAX_PIVOTS)


def _select_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    """Select the id and 64-bit ``vector`` of each valid row."""
    is_integral = isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
    vector = col("embedding").cast("array<long>" if is_integral else "array<double>")
    typed_df = df.select(
        col("vec_id").cast("long"), prevent_filter_pushdown(vector)
    ).toDF(id_col, "vector")
    # The limit keeps squared components finite. The comparison also rejects nulls and NaNs.
    is_finite = forall(
        "vector", lambda component: F.abs(component.cast("double")) < 1e150
    )
    return typed_df.filter(isnotnull(id_col) & is_finite)


@dataclass(frozen=True)
class PivotIndex:
    """Materialised ``entries`` keyed by pivot and distance, with the ``pivots`` and ``cells``.

    ``cells`` holds per-pivot statistics: vector count, min and max distance, and max squared norm.
    """

    entries: DataFrame
    pivots: np.ndarray
    cells: pa.Table

    @classmethod
    def build(cls, vectors: DataFrame, n_pivots: int | None = None) -> "PivotIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns.

        By default, the pivot count grows with the row count. Pivots are fitted on a sample of at
        most 64 rows per pivot and 32 MiB in total, and affect only pruning efficiency.

        Integer vectors get exact integer scores. A row is dropped if its id or vector is null,
        or if a component is null, not finite or at least 1e150 in magnitude. Shorter vectors are
        zero-padded. Other columns are ignored, and empty input gives an index that matches nothing.
        """
        if n_pivots is not None and not 0 < n_pivots <= MAX_PIVOTS:
            raise ValueError(f"n_pivots must be from 1 to {MAX_PIVOTS}.")
        valid_df = _select_valid_vectors(prepare_workers(vectors), "vec_id")
        count, max_dimensions = valid_df.agg(
            F.count("*"), F.max(size("vector"))
        ).first()
        n_pivots = n_pivots or choose_pivot_count(count)
        dimensions = max_dimensions or 1
        sample_size = min(
            n_pivots * _SAMPLE_PER_PIVOT, _SAMPLE_COMPONENTS // dimensions
        )
        sample_df = bounded_sample(valid_df, "vec_id", sample_size)
        sample = as_matrix(sample_df.toArrow()["vector"], dimensions)
        pivots = (
            choose_pivots(sample, n_pivots)
            if len(sample)
            else np.zeros((1, dimensions))
        )

        @arrow_udf("pivot long, distance double, squared_length double")
        def compute_key(column: pa.Array) -> pa.Array:
            matrix = as_matrix(column, dimensions)
            key = [*find_nearest_pivots(matrix, pivots), squared_norms(matrix)]
            return pa.StructArray.from_arrays(
                key, ["pivot", "distance", "squared_length"]
            )

        keyed_df = valid_df.withColumn("key", compute_key("vector")).select(
            "key.*", *valid_df.columns
        )
        entries = materialise(keyed_df, "vector-index")
        cell_bounds = alias_columns(
            inner=F.min("distance"),
            outer=F.max("distance"),
            longest=F.max("squared_length"),
        )
        cells = entries.groupBy("pivot").agg(F.count("*").alias("size"), *cell_bounds)
        return cls(entries, pivots, cells.toArrow())

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        sizes: TaskSizes = TaskSizes(),
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

        Queries use the same schema as :meth:`build`. ``exclude_self`` skips the query's own id.
        Ties go to the smaller ``vec_id``; a query with fewer than ``k`` candidates gets fewer rows.
        Duplicate index rows are kept; queries are deduplicated by id, keeping the minimum vector.
        """
        by_id = _select_valid_vectors(queries, "query_id").groupBy("query_id")
        queries = materialise(by_id.agg(F.min("vector").alias("vector")), "queries")
        n_blocks = math.ceil(max(queries.count(), 1) / sizes.queries)

        def find_top_k(probes: DataFrame) -> DataFrame:
            matches = self._matches(probes, n_blocks, k, exclude_self, sizes)
            rank_window = Window.partitionBy("query_id").orderBy(
                desc("score"), "vec_id"
            )
            ranked_df = matches.withColumn("rank", row_number().over(rank_window))
            return ranked_df.filter(col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            )

        unbounded = lit(-math.inf)
        initial_probes = self._visits(
            queries.withColumn("to_reach", unbounded), nearest_only=True
        )
        kth_matches = find_top_k(
            initial_probes.withColumn("part", lit(0).cast("long"))
        ).filter(col("rank") == k)
        threshold = coalesce(col("score").cast("double"), unbounded).alias("to_reach")
        bounded_queries = queries.join(kth_matches, "query_id", "left").select(
            *queries.columns, threshold
        )
        all_partitions = explode(sequence(lit(0), self._parts(sizes) - 1))
        return find_top_k(
            self._visits(bounded_queries, nearest_only=False).withColumn(
                "part", all_partitions
            )
        )

    def _parts(self, sizes: TaskSizes) -> Column:
        """Return the number of partitions for each row's ``pivot``."""
        partition_counts = np.ones(len(self.pivots), np.int64)
        pivot_ids, vector_counts = (
            self.cells[name].to_numpy() for name in ("pivot", "size")
        )
        partition_counts[pivot_ids] = np.ceil(vector_counts / sizes.vectors)
        return lit(partition_counts)[col("pivot").cast("int")]

    def _visits(self, queries: DataFrame, nearest_only: bool) -> DataFrame:
        """Pair each query with its nearest ``pivot``, or all that could reach its threshold."""
        pivot_ids = self.cells["pivot"].to_numpy()
        pivots = self.pivots[pivot_ids]
        cell_bounds = [
            self.cells[name].to_numpy() for name in ("inner", "outer", "longest")
        ]

        @arrow_udf("array<long>")
        def find_candidate_pivots(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            matrix = as_matrix(vectors, pivots.shape[1])
            if nearest_only:
                selected = pairwise_distances(matrix, pivots).argsort(axis=1)[:, :1]
            else:
                selected = (
                    score_upper_bounds(matrix, pivots, *cell_bounds)
                    >= thresholds.to_numpy()[:, None]
                )
            return pa.array([pivot_ids[row] for row in selected], pa.list_(pa.int64()))

        return queries.withColumn(
            "pivot", explode(find_candidate_pivots("vector", "to_reach"))
        )

    def _matches(
        self,
        probes: DataFrame,
        n_blocks: int,
        k: int,
        exclude_self: bool,
        sizes: TaskSizes,
    ) -> DataFrame:
        """Cogroup pivot partitions with query blocks and return each group's top matches."""
        pivots = self.pivots
        group_keys = ("pivot", "part", "block")

        def search_group(
            key: tuple, partition: pa.Table, queries: pa.Table
        ) -> pa.Table:
            return search_partition(
                partition,
                queries,
                pivots[key[0].as_py()],
                k,
                sizes.annulus,
                exclude_self,
            )

        entries = self.entries.withColumn(
            "part", pmod(xxhash64("vec_id"), self._parts(sizes))
        )
        entries = entries.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        probes = probes.withColumn("block", pmod(F.hash("query_id"), lit(n_blocks)))
        score_type = (
            entries.select("vector")
            .union(probes.select("vector"))
            .schema[0]
            .dataType.elementType
        )
        cogroups = entries.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
        return cogroups.applyInArrow(
            search_group,
            f"query_id long, vec_id long, score {score_type.simpleString()}",
        )
