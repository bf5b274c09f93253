"""Separate groups that fit in one task from those that need distributed processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sensorlake.operators.joins import measured_lookup


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` and larger groups (None if there are none).

    ``df`` is scanned several times and should be cheap to read.
    """
    sizes = df.groupBy(*keys).agg((count("*") > max_rows).alias("is_large"))
    large_groups = sizes.filter("is_large")
    if large_groups.isEmpty():
        return df, None
    flagged_df = measured_lookup(df, large_groups, keys, match_nulls=True)
    small_df = flagged_df.filter("is_large IS NULL")
    large_df = flagged_df.filter("is_large")
    return small_df.select(*df.columns), large_df.select(*df.columns)
