"""Skew-tolerant joins against a lookup table with one row per join key.

:func:`lookup` relies on adaptive query execution (AQE) to handle hot keys at no extra cost. That
doesn't help if the next step groups by the same key, because Spark then keeps the key in one task
to avoid a shuffle. Use :func:`measured_lookup` in that case.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from sensorlake.sources.scratch import materialise

# Size limit for explicit broadcasts, and the estimated per-row overhead.
BROADCAST_LIMIT_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64

# A key is hot if it exceeds this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001
NUM_SALT_BUCKETS = 256


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool,
) -> DataFrame:
    """Join on columns of the same name, using null-safe equality if ``match_nulls`` is set."""
    if not match_nulls:
        return left.join(right, [*keys], how)
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a batch DataFrame to a lookup ``table`` of any size.

    Spark broadcasts the table if it is small at runtime. Otherwise it splits skewed partitions,
    but only if both sides read directly from a shuffle. A table that was just aggregated by the
    join key would not, so it is rebalanced first.
    """
    return join_on(rows, table.hint("rebalance"), keys, how, match_nulls=match_nulls)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Left-join ``table``, salting hot keys with a hash of each row's values.

    Hot keys are found in one shuffle-free pass. Only their ``table`` rows are replicated per salt.
    """
    key_hash = xxhash64(*keys)
    (hot_keys,) = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_FRACTION).first()
    )
    is_hot = key_hash.isin(hot_keys)
    salt = when(is_hot, pmod(xxhash64("*"), lit(salts))).otherwise(0).cast("int")
    salted_df = rows.withColumn("salt", salt)
    max_salt = when(is_hot, salts - 1).otherwise(0)
    # Force a sort-merge join: Spark's size estimate ignores replication, so a broadcast is unsafe.
    replicated_df = table.withColumn("salt", explode(sequence(lit(0), max_salt))).hint(
        "merge"
    )
    joined_df = join_on(
        salted_df, replicated_df, [*keys, "salt"], "left", match_nulls=match_nulls
    )
    return joined_df.drop("salt")


def measured_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Materialise and left-join ``table``: broadcast it if it fits, otherwise salt the hot keys."""
    table = materialise(table, "lookup")
    row_bytes = octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES
    if table.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= broadcast_limit:
        return join_on(rows, broadcast(table), keys, "left", match_nulls=match_nulls)
    return salted_lookup(rows, table, keys, match_nulls=match_nulls)
