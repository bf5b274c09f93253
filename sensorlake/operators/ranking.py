"""Row numbering for reports, as a 1-based ``position``. The sort order should have no ties."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.sources.scratch import materialise


def numbered_few(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Number rows in a single task. For small, bounded inputs, such as one row per category."""
    return rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n(rows: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows, numbered. Each task emits only its local top N, so this scales."""
    return numbered_few(rows.orderBy(*order_by).limit(n), *order_by)


def numbered(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Number rows at any scale, using a range-partitioned sort and per-partition offsets."""
    id_cols = alias_columns(
        sort_range=spark_partition_id(), row_id=monotonically_increasing_id()
    )
    sorted_df = materialise(rows.orderBy(*order_by).select("*", *id_cols), "sorted")
    sizes = sorted_df.groupBy("sort_range").agg(
        *alias_columns(size=count("*"), last_id=F.max("row_id"))
    )
    last_position = F.sum("size").over(Window.orderBy("sort_range"))
    offsets = sizes.select(
        "sort_range", (last_position - col("last_id")).alias("shift")
    )
    position = (col("row_id") + col("shift")).cast("int").alias("position")
    # The offsets are safe to broadcast: there is only one row per sort partition.
    return sorted_df.join(broadcast(offsets), "sort_range").select(
        position, *rows.columns
    )
