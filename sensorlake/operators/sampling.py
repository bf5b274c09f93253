"""Deterministic uniform random sampling, independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from sensorlake.operators.ranking import top_n

# These columns uniquely identify a row read from Parquet, even among duplicates.
FILE_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


def deterministic_sample(
    df: DataFrame,
    sample_size: int,
    seed: int,
    identity: Sequence[str] = FILE_POSITION_COLUMNS,
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, numbered by ``position`` in random order.

    Each row's sort key is a hash of its values and ``identity`` columns, so duplicate rows are
    sampled independently. The lowest hashes are selected, and each task emits only its local top N.
    """
    hashed_df = df.withColumn("draw", xxhash64(lit(seed), *identity, *df.columns))
    return top_n(hashed_df, sample_size, "draw", *df.columns).select(
        "position", *df.columns
    )
