"""Deterministic sampling of training rows for small models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**62


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, taking the smallest ``key_col`` hashes.

    A hash threshold pre-filters the input to about twice the sample size, so the amount of data
    collected doesn't grow with the number of tasks.
    """
    key_hash = pmod(xxhash64(lit(seed), key_col), lit(_HASH_RANGE))
    fraction = min((2 * max_rows + 50) / max(df.count(), 1), 1)
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )
