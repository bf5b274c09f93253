"""Lag and lead lookups that avoid processing all of a key's rows in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    last,
    max_by,
    min_by,
    row_number,
    when,
)

from sensorlake.functions.times import SECONDS_PER_DAY, time_bucket


def last_non_null_before(value: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value in the preceding rows. Order descending to look ahead."""
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    earlier: Mapping[str, Column] | None = None,
    later: Mapping[str, Column] | None = None,
    position: str | None = None,
    slice_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Add values from the preceding and following rows of the same key, in time order.

    ``earlier`` and ``later`` map new column names to expressions; each new column holds the
    nearest non-null value of its expression in that direction. ``position`` names a column for the
    1-based row number within each key. Keys and times must be non-null and unique in combination.

    Windows are partitioned by key and time slice. Values from other slices come from a summary
    with one row per slice, so ``rows`` is read twice.
    """
    directions = [(earlier or {}, asc, max_by), (later or {}, desc, min_by)]
    slice_window = Window.partitionBy(*keys, "slice")
    key_window = Window.partitionBy(*keys)
    slice_aggs = []
    carryover_cols = {}
    output_cols = {}
    for exprs, sort_order, boundary_agg in directions:
        for name, expr in exprs.items():
            slice_aggs.append(
                boundary_agg(expr, when(expr.isNotNull(), col(time))).alias(name)
            )
            carryover_cols[name] = last_non_null_before(
                name, key_window.orderBy(sort_order("slice"))
            )
            in_slice_value = last_non_null_before(
                expr, slice_window.orderBy(sort_order(time))
            )
            output_cols[name] = coalesce(in_slice_value, name)
    if position:
        slice_aggs.append(count("*").alias(position))
        carryover_cols[position] = F.sum(position).over(
            key_window.orderBy("slice")
        ) - col(position)
        output_cols[position] = col(position) + row_number().over(
            slice_window.orderBy(time)
        )

    sliced_df = rows.withColumn("slice", time_bucket(time, slice_seconds))
    summary_df = (
        sliced_df.groupBy(*keys, "slice").agg(*slice_aggs).withColumns(carryover_cols)
    )
    return (
        sliced_df.join(summary_df, [*keys, "slice"])
        .withColumns(output_cols)
        .drop("slice")
    )
