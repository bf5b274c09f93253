"""Cluster near-duplicate documents with MinHash LSH, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Signatures are split into bands, and documents that match on a band share a bucket.
3. Each member is compared with its bucket's first member, on signatures and then on full sets. This
   takes linear time and connects most of a near-duplicate cluster, regardless of its size.
4. Buckets whose remaining members still span multiple components are resolved exactly. Members
   sharing too few shingles with all other components combined are pruned, which eliminates buckets
   caused by boilerplate. The rest are compared in bounded-size tiles, skipping pairs within the
   largest component.
5. Connected components are computed with alternating large-star and small-star steps.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.functions.columns import prevent_filter_pushdown, alias_columns
from sensorlake.llm.documents import nest_doc_struct, unnest_doc_struct
from sensorlake.llm.minhash.comparing import (
    EDGE_SCHEMA,
    find_tile_edges,
    sets_are_similar,
    signatures_agree,
)
from sensorlake.llm.minhash.sketches import (
    MINHASH_DTYPE,
    SKETCH_TYPE,
    SimilarityConfig,
    shingle_lists,
    sketch,
)
from sensorlake.llm.tasks import prepare_workers, text_udf
from sensorlake.operators.components import connected_components
from sensorlake.operators.joins import lookup
from sensorlake.sources.scratch import materialise

# Small enough for a slice's shingles to stay in the CPU cache across hash functions.
_SKETCH_SLICE_BYTES = 2**18
# Each tile member counts as at least this many shingles, which also bounds the pairs per tile.
_MIN_WEIGHT = 2_000
_INPUT_SPLITS_PER_FILE = 8


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle uses
    all its words as a single shingle. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. Every edge is verified on the full sets of
    64-bit shingle hashes. ``tile_shingles`` bounds task memory and doesn't affect the result.

    Null, empty or blank texts have no shingles and match nothing. Texts are never truncated. Rows
    sharing an id are treated as one document, with the edges of all its texts. Rows with a null id
    are kept, with a null component. Other columns are ignored; empty input produces empty output.
    """
    docs = prepare_workers(docs).select(col("doc_id").cast("long"), "text")
    sketch_udf = text_udf(
        partial(sketch, similarity=similarity), SKETCH_TYPE, _SKETCH_SLICE_BYTES
    )
    sketched_docs = docs.select("doc_id", sketch_udf("text").alias("sketch"))
    sketches = materialise(sketched_docs.select("doc_id", "sketch.*"), "sketches")

    # Id tables are much smaller than the corpus, so write them to fewer files.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_files = max(len(sketches.inputFiles()) // _INPUT_SPLITS_PER_FILE, parallelism)
    materialise_ids = partial(materialise, files=n_files)

    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = materialise_ids(
        _find_identical_set_edges(valid_sketches), "copies"
    )
    representatives = valid_sketches.join(
        exact_duplicates, ["doc_id", "set_digest"], "anti"
    )
    members = materialise_ids(_bucket_members(representatives, similarity), "buckets")
    profiles = materialise(
        _build_candidate_profiles(docs, members, sketch_udf, similarity), "profiles"
    )

    edges = exact_duplicates.select(*EDGE_SCHEMA.names).union(
        _find_edges_to_first_member(members, profiles, similarity)
    )
    components = connected_components(edges, *EDGE_SCHEMA.names, n_files)
    labelled_members = materialise_ids(
        _with_component(members.where("doc_id != first_id"), components), "labelled"
    )
    unresolved_members = materialise_ids(
        _filter_multi_component_keys(labelled_members, "bucket"), "unsettled"
    )
    candidates = materialise_ids(
        _filter_by_shingle_overlap(unresolved_members, profiles, similarity), "rivals"
    )
    tile_edges = _find_edges_in_tiles(
        _tiles(candidates, tile_shingles), profiles, similarity
    )
    components = connected_components(
        tile_edges.union(components), *EDGE_SCHEMA.names, n_files
    )

    labelled_docs = _with_component(sketches.select("doc_id", "n_shingles"), components)
    is_canonical = col("doc_id").eqNullSafe(col("component"))
    return labelled_docs.select(
        "doc_id",
        "n_shingles",
        *alias_columns(component_id=col("component"), kept=is_canonical),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each of the :func:`near_duplicate_groups`, with all columns.

    Rows sharing an id are deduplicated to the first in text order. Rows with a null id are all kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    docs_with_id = nest_doc_struct(docs.where("doc_id IS NOT NULL"), "doc_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc.text"))
    deduplicated_docs = (
        docs_with_id.join(duplicate_ids, "doc_id", "anti")
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    return unnest_doc_struct(deduplicated_docs).union(docs.where("doc_id IS NULL"))


def _with_min_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` has multiple documents, adding their smallest id as ``first_id``."""
    id_ranges = df.groupBy(key).agg(
        *alias_columns(first_id=F.min("doc_id"), last_id=F.max("doc_id"))
    )
    return lookup(
        df, id_ranges.where("first_id < last_id").drop("last_id"), [key], "inner"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled_df = lookup(df, components.toDF("doc_id", "component"), ["doc_id"])
    return labelled_df.withColumn("component", coalesce("component", "doc_id"))


def _find_identical_set_edges(sketches: DataFrame) -> DataFrame:
    duplicates = _with_min_doc_id(sketches.select("doc_id", "set_digest"), "set_digest")
    return duplicates.where("doc_id != first_id").withColumnRenamed(
        "first_id", "other_id"
    )


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and ``band`` where its ``bucket`` contains another document."""
    band_bytes = similarity.band_width * MINHASH_DTYPE.itemsize
    banded_df = sketches.withColumn("band", explode(lit(list(range(similarity.bands)))))
    band_hashes = substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    bucket = xxhash64("band", band_hashes).alias("bucket")
    return _with_min_doc_id(banded_df.select("doc_id", "band", bucket), "bucket")


def _build_candidate_profiles(
    docs: DataFrame,
    members: DataFrame,
    sketch_udf: Callable[[str], Column],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute the ``signature`` and full set of ``shingles`` for each candidate document."""
    shingles_udf = text_udf(
        partial(shingle_lists, similarity=similarity), pa.list_(pa.int64())
    )
    candidates = docs.join(
        members.select("doc_id").distinct(), "doc_id", "semi"
    ).distinct()
    columns = alias_columns(
        signature=sketch_udf("text")["signature"], shingles=shingles_udf("text")
    )
    return candidates.select("doc_id", *columns)


def _find_edges_to_first_member(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between each bucket's first member and its other members."""

    def filter_pairs(
        pairs: DataFrame, column: str, predicate: Callable[..., pa.Array]
    ) -> DataFrame:
        def apply_predicate(left: pa.Array, right: pa.Array) -> pa.Array:
            return predicate(left, right, similarity)

        for id_col, value_col in {"doc_id": "own", "other_id": "other"}.items():
            pairs = pairs.join(
                profiles.select("doc_id", column).toDF(id_col, value_col), id_col
            )
        is_match = prevent_filter_pushdown(
            arrow_udf(apply_predicate, "boolean")("own", "other")
        ).alias("passes")
        return (
            pairs.select(*EDGE_SCHEMA.names, is_match)
            .where("passes")
            .select(*EDGE_SCHEMA.names)
        )

    pairs = (
        members.where("doc_id != first_id")
        .select("doc_id", "first_id")
        .toDF(*EDGE_SCHEMA.names)
    )
    candidate_pairs = filter_pairs(pairs.distinct(), "signature", signatures_agree)
    return filter_pairs(candidate_pairs, "shingles", sets_are_similar)


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component."""
    key_flags = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    return lookup(df, key_flags.where("spans"), [key], "semi")


def _filter_by_shingle_overlap(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components for a match to be possible."""
    docs = members.select("doc_id", "component").distinct().join(profiles, "doc_id")
    shingle_cols = alias_columns(
        size=size("shingles").cast("long"), shingle=explode("shingles")
    )
    shared_shingles = _filter_multi_component_keys(
        docs.select("doc_id", "component", *shingle_cols), "shingle"
    )
    overlap_counts = shared_shingles.groupBy("doc_id").agg(
        *alias_columns(shared=count("*"), n_shingles=F.min("size"))
    )
    candidates = overlap_counts.where(
        100 * col("shared") >= similarity.percent * col("n_shingles")
    )
    return members.join(candidates.drop("shared"), "doc_id")


def _tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each multi-component bucket into parts, and pair the parts into tiles.

    In an oversized bucket, the largest (main) component gets dedicated parts, which are paired
    only with the remaining (mixed) parts.
    """
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))).alias("weight")
    buckets = members.groupBy("bucket", "component").agg(weight).groupBy("bucket")
    buckets = buckets.agg(
        *alias_columns(total=F.sum("weight"), main=F.max(struct("weight", "component")))
    )
    isolated_weight = when(col("total") > tile_shingles, col("main.weight")).otherwise(
        0
    )
    layouts = buckets.where("main.weight < total").select(
        "bucket",
        col("main.component").alias("main_component"),
        ceil(isolated_weight / tile_shingles).alias("main_parts"),
        ceil((col("total") - isolated_weight) / tile_shingles).alias("mixed_parts"),
    )

    n_main_parts = col("main_parts")
    n_mixed_parts = col("mixed_parts")
    doc_hash = xxhash64("doc_id")
    in_main_part = (n_main_parts > 0) & (col("component") == col("main_component"))
    main_part = n_mixed_parts + pmod(doc_hash, n_main_parts)
    mixed_part = pmod(doc_hash, n_mixed_parts)
    n_paired_parts = n_mixed_parts + when(in_main_part, 0).otherwise(n_main_parts)
    assignments = lookup(members, layouts, ["bucket"], "inner").select(
        *("bucket", "band", "doc_id", "component"),
        when(in_main_part, main_part).otherwise(mixed_part).alias("part"),
        explode(sequence(lit(0), n_paired_parts - 1)).alias("partner"),
    )
    tile_key_cols = {
        "low_part": least("part", "partner"),
        "high_part": greatest("part", "partner"),
    }
    return assignments.withColumns(tile_key_cols).drop("partner")


def _find_edges_in_tiles(
    tiles: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiles_with_profiles = tiles.join(profiles, "doc_id")
    return tiles_with_profiles.groupBy(
        "bucket", "band", "low_part", "high_part"
    ).applyInArrow(
        lambda tile: find_tile_edges(tile, similarity), from_arrow_schema(EDGE_SCHEMA)
    )
