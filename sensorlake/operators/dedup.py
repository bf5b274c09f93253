"""Deduplicate rows by key.

These operators avoid ranking windows. Every task pre-aggregates its own rows, so only a few of a
hot key's duplicates are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, struct, to_json, unhex


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("kept"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_cols = [name if name in keys else f"kept.{name}" for name in df.columns]
    return aggregated_df.select(*output_cols, *aggregates)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null keys form their own group.

    Ties are broken by the remaining columns, so the result is independent of input order.
    ``aggregates`` are computed over all rows of the key and added as columns.
    """
    return _select_row_per_key(F.min, df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. See :func:`keep_first`."""
    return _select_row_per_key(F.max, df, keys, order_by, aggregates)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, regardless of how late duplicates arrive.

    The state store holds each row's SHA-256 digest instead of its values: 32 bytes at any row size.
    """
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digest = unhex(sha2(to_json(struct("*"), json_options), 256))
    hashed_df = deduplicate_within_partitions(df).withColumn("digest", digest)
    return hashed_df.dropDuplicates(["digest"]).drop("digest")


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Batch ``dropDuplicates`` already pre-aggregates, but streaming sends all duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
