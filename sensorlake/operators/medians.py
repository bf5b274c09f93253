"""Exact medians for groups of any size.

Spark's ``percentile`` is exact but holds all distinct values of a group in the memory of one task.
:func:`compress_tails` caps that cardinality first. A median does not change when values on either
side move closer to it, so all values are clipped to a narrow range around it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    percentile,
    percentile_approx,
    posexplode,
    size,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.functions.numbers import clip
from sensorlake.operators.groups import split_by_group_size
from sensorlake.operators.joins import measured_lookup
from sensorlake.sources.scratch import materialise

MAX_GROUP_VALUES = 250_000
_NUM_BUCKETS = 32


def weighted_median() -> Column:
    """Return the exact median of ``value`` with frequency ``weight``, averaging the middle two."""
    return percentile("value", 0.5, col("weight"))


def compress_tails(
    df: DataFrame, keys: Sequence[str], max_values: int = MAX_GROUP_VALUES
) -> DataFrame:
    """Reduce rows of ``keys``, ``value`` and ``weight`` to at most ``max_values`` per key.

    Preserves each group's median, total weight and weight of null values. Each pass reduces the
    number of values by a factor of about 30 and processes only oversized groups.
    ``df`` is scanned several times and should be cheap to read.
    """
    if max_values < 2 * _NUM_BUCKETS:
        raise ValueError(f"max_values must be at least {2 * _NUM_BUCKETS}")
    small_df, large_df = split_by_group_size(
        df.select(*keys, "value", "weight"), keys, max_values
    )
    if large_df is None:
        return small_df
    return small_df.union(
        compress_tails(
            materialise(_compress_tails_once(large_df, keys), "median"),
            keys,
            max_values,
        )
    )


def running_medians(
    df: DataFrame, key: str, n_steps: int, max_values: int = MAX_GROUP_VALUES
) -> DataFrame:
    """Return each key's cumulative ``median`` up to and including each ``step``, starting at 0.

    ``df`` has the key, a ``step`` below ``n_steps``, a non-null ``value`` and its ``weight``. It is
    scanned several times. A key with at most ``max_values`` values needs one sort for all steps.
    """
    cumulative_weights = [
        f"sum(if(step <= {step}, weight, 0)) AS weight_{step}"
        for step in range(n_steps)
    ]
    weighted_df = df.groupBy(key, "value").agg(*map(expr, cumulative_weights))
    small_df, large_df = split_by_group_size(weighted_df, [key], max_values)
    medians = _medians_by_sorting(small_df, key, n_steps)
    if large_df is None:
        return medians
    weights = posexplode(array(*weighted_df.columns[2:])).alias("step", "weight")
    per_step_df = large_df.select(key, "value", weights).filter("weight > 0")
    compressed_df = compress_tails(
        materialise(per_step_df, "median"), [key, "step"], max_values
    )
    return medians.union(compressed_df.groupBy(key, "step").agg(weighted_median()))


def _medians_by_sorting(df: DataFrame, key: str, n_steps: int) -> DataFrame:
    """Compute medians by sorting values and finding where cumulative weight reaches 50%."""
    group_window = f"PARTITION BY {key}"
    running_window = f"{group_window} ORDER BY value ROWS UNBOUNDED PRECEDING"
    weight_diffs = (
        f"2 * sum(weight_{step}) OVER ({running_window}) - sum(weight_{step}) OVER ({group_window}) AS lead_{step}"
        for step in range(n_steps)
    )
    medians = (
        f"min(if(lead_{step} >= 0, value, NULL)) / 2 + min(if(lead_{step} > 0, value, NULL)) / 2"
        for step in range(n_steps)
    )
    return (
        df.selectExpr(key, "value", *weight_diffs)
        .groupBy(key)
        .agg(expr(f"array({', '.join(medians)}) AS medians"))
        .select(key, posexplode("medians").alias("step", "median"))
        .filter("median IS NOT NULL")
    )


def _compress_tails_once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each group into quantile buckets and clip values to the buckets holding the median."""
    value = col("value")
    quantiles = [bucket / _NUM_BUCKETS for bucket in range(1, _NUM_BUCKETS)]
    boundaries = df.groupBy(*keys).agg(
        percentile_approx(value, quantiles, 1_000).alias("cuts")
    )
    # A value equal to a boundary gets its own bucket so that ties can't prevent convergence.
    n_boundaries_below = size(F.filter("cuts", lambda boundary: boundary < value))
    bucket = 2 * n_boundaries_below + array_contains("cuts", value).cast("int")
    buckets = (
        measured_lookup(
            df.filter(value.isNotNull()), boundaries, keys, match_nulls=True
        )
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(
            *alias_columns(weight=F.sum("weight"), low=F.min(value), high=F.max(value))
        )
    )
    group_window = Window.partitionBy(*keys)
    total = F.sum("weight").over(group_window)
    running_total = F.sum("weight").over(group_window.orderBy("bucket"))
    holds_median = (2 * running_total >= total) & (
        2 * (running_total - col("weight")) <= total
    )
    median_bounds = (
        buckets.withColumn("holds_median", holds_median)
        .filter("holds_median")
        .groupBy(*keys)
        .agg(*alias_columns(low=F.min("low"), high=F.max("high")))
    )
    return (
        measured_lookup(df, median_bounds, keys, match_nulls=True)
        .groupBy(*keys, clip(value, col("low"), col("high")).alias("value"))
        .agg(F.sum("weight").alias("weight"))
    )
