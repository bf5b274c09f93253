"""Sigma clipping: the mean and standard deviation per key after iteratively removing outliers.

Values are pre-aggregated into counts, so the cost depends on the number of distinct values. Keys
with few distinct values are clipped in an array column, with no shuffle between passes. Other keys
use one distributed aggregation per pass, which gives the same result and scales to any group size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from sensorlake.functions.columns import prevent_filter_pushdown, alias_columns
from sensorlake.operators.groups import split_by_group_size
from sensorlake.operators.joins import measured_lookup
from sensorlake.operators.reshape import union_all
from sensorlake.sources.scratch import materialise

MAX_VALUES_IN_ROW = 20_000
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SigmaClipConfig:
    """Each pass removes values more than ``deviations`` standard deviations from the mean."""

    deviations: float = 3.0
    max_passes: int = 10

    def keeps(self, value: Column, mean: Column, stddev: Column) -> Column:
        """Return whether a value is within the clipping threshold."""
        return F.abs(value - mean) <= self.deviations * stddev + _TOLERANCE


def sigma_clip(
    df: DataFrame,
    key: str,
    value_col: str,
    config: SigmaClipConfig,
    max_values_in_row: int = MAX_VALUES_IN_ROW,
) -> DataFrame:
    """Return sigma-clipped statistics for each non-null key that has non-null values.

    ``total`` and ``kept`` count the values before and after clipping, and ``passes`` counts the
    passes that removed outliers. ``mean`` and ``spread`` (population standard deviation) are
    computed over the retained values.
    """
    non_null_df = df.dropna(subset=[key, value_col])
    value_counts = materialise(
        non_null_df.groupBy(key, col(value_col).alias("value")).agg(
            F.count("*").alias("weight")
        ),
        "value-counts",
    )
    small_df, large_df = split_by_group_size(value_counts, [key], max_values_in_row)
    if large_df is None:
        return _clip_in_arrays(value_counts, key, config)
    return _clip_in_arrays(small_df, key, config).unionByName(
        _clip_iteratively(large_df, key, config)
    )


def _with_moments(
    values: Column, result_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return ``result_fn(count, mean, stddev)`` for an array of weighted values (Welford's method)."""

    def merge(acc: Column, item: Column) -> Column:
        count = acc["count"] + item["weight"]
        delta = item["value"] - acc["mean"]
        mean_shift = delta * (item["weight"] / count)
        sum_squares = acc["squares"] + acc["count"] * delta * mean_shift
        return struct(
            *alias_columns(
                count=count, mean=acc["mean"] + mean_shift, squares=sum_squares
            )
        )

    def finish(acc: Column) -> Column:
        return result_fn(acc["count"], acc["mean"], sqrt(acc["squares"] / acc["count"]))

    initial = struct(
        *alias_columns(count=lit(0).cast("long"), mean=lit(0.0), squares=lit(0.0))
    )
    return aggregate(values, initial, merge, finish)


def _clip_in_arrays(
    value_counts: DataFrame, key: str, config: SigmaClipConfig
) -> DataFrame:
    def run_pass(state: Column, passes: Column) -> Column:
        """Compute statistics for the values remaining after ``passes`` passes and remove outliers."""

        def build_next_state(count: Column, mean: Column, stddev: Column) -> Column:
            inliers = F.filter(
                state["next"], lambda item: config.keeps(item["value"], mean, stddev)
            )
            return struct(
                *alias_columns(next=inliers, size=size(state["next"]), passes=passes),
                *alias_columns(kept=count, mean=mean, spread=stddev),
            )

        converged = size(state["next"]) == state["size"]
        return when(converged, state).otherwise(
            _with_moments(state["next"], build_next_state)
        )

    initial_state = struct(
        *alias_columns(next=col("values"), size=lit(0), passes=lit(0)),
        *alias_columns(kept=lit(0).cast("long"), mean=lit(0.0), spread=lit(0.0)),
    )
    result = aggregate(
        sequence(lit(0), lit(config.max_passes)), initial_state, run_pass
    )
    values = sort_array(collect_list(struct("value", "weight")))
    return (
        value_counts.groupBy(key)
        .agg(*alias_columns(total=F.sum("weight"), values=values))
        .select(key, "total", prevent_filter_pushdown(result).alias("result"))
        .select(
            key, "total", "result.kept", "result.passes", "result.mean", "result.spread"
        )
    )


def _clip_iteratively(
    value_counts: DataFrame, key: str, config: SigmaClipConfig
) -> DataFrame:
    value, weight, mean, stddev = map(col, ("value", "weight", "mean", "spread"))
    totals = value_counts.groupBy(key).agg(F.sum(weight).alias("total"))
    results = []
    for passes in range(config.max_passes + 1):
        means = value_counts.groupBy(key).agg(
            (F.sum(value * weight) / F.sum(weight)).alias("mean")
        )
        variance = F.sum(weight * (value - mean) ** 2) / F.sum(weight)
        stddev_expr = when(F.min(value) < F.max(value), sqrt(variance)).otherwise(0.0)
        stats_df = materialise(
            measured_lookup(value_counts, means, [key])
            .groupBy(key)
            .agg(
                *alias_columns(
                    kept=F.sum(weight), passes=lit(passes), mean=F.min(mean)
                ),
                *alias_columns(
                    spread=stddev_expr, lowest=F.min(value), highest=F.max(value)
                ),
            ),
            "clipping",
        )
        all_within_bounds = config.keeps(col("lowest"), mean, stddev) & config.keeps(
            col("highest"), mean, stddev
        )
        is_final = all_within_bounds | (passes == config.max_passes)
        results.append(stats_df.filter(is_final).drop("lowest", "highest"))
        unconverged_df = stats_df.filter(~is_final)
        if unconverged_df.isEmpty():
            break
        joined_df = measured_lookup(
            value_counts, unconverged_df.select(key, mean, stddev), [key]
        )
        inliers_df = joined_df.filter(config.keeps(value, mean, stddev))
        value_counts = materialise(
            inliers_df.select(key, value, weight), "value-counts"
        )
    return totals.join(union_all(results), key)
