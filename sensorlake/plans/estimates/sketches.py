"""Distinct device counts, quantiles and heavy hitters, estimated with mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.schemas import READING_COLUMNS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def unique_devices(events: DataFrame) -> DataFrame:
    """Estimate distinct reporting devices per day and trailing week, by site and overall.

    One HyperLogLog sketch is built per site and day. Weekly and overall counts union those
    sketches, so each device is counted once. Duplicate events do not affect the result.
    """
    device_hash = when(isnotnull("device_id"), xxhash64("device_id"))
    scopes = array(
        struct(*alias_columns(scope=lit("site"), site_id=col("site_id"))),
        struct(*alias_columns(scope=lit("all"), site_id=lit(None))),
    )
    is_same_day = col("date") == col("event_date")
    same_day_sketch = when(is_same_day, col("sketch"))
    return (
        events.groupBy("event_date", "site_id")
        .agg(hll_sketch_agg(device_hash, _HLL_PRECISION).alias("sketch"))
        .select("event_date", "sketch", inline(scopes))
        .withColumn(
            "date", explode(array(*(date_add("event_date", n) for n in range(7))))
        )
        .groupBy("scope", "date", "site_id")
        .agg(
            *alias_columns(
                devices_day=hll_sketch_estimate(hll_union_agg(same_day_sketch, True)),
                devices_7d=hll_sketch_estimate(hll_union_agg("sketch", True)),
                has_events=bool_or(is_same_day),
            )
        )
        .filter("has_events")
        .drop("has_events")
    )


def site_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each measure's p05, p50 and p95 per site, within a relative ``rank_error``."""
    probabilities = list(_QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            *alias_columns(measure=lit(measure), value_count=count(measure)),
            percentile_approx(measure, probabilities, accuracy).alias("quantiles"),
        )
        for measure in READING_COLUMNS
    ]
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        events.filter(isnotnull("site_id"))
        .groupBy("site_id")
        .agg(array(*summaries).alias("summaries"))
        .select("site_id", inline("summaries"))
        .filter("value_count > 0")
        .select("site_id", "measure", "value_count", *quantiles)
    )


def find_heavy_hitter_devices(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find devices that send more than ``min_share`` of all rows, with estimated row counts.

    The estimation error is at most a quarter of that threshold. There are no false negatives above
    the threshold and no false positives below half of it. Only sketches are shuffled, and they are
    merged in two stages so that no single task receives a sketch from every partition.
    """
    tolerance = min_share / 4
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    return (
        df.filter(isnotnull("device_id"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(device_id, {num_counters})").alias("sketch"),
            count("*").alias("total_rows"),
        )
        # Group by a constant: on empty input, a global aggregate would fail to combine zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {num_counters})")), "total_rows"
        )
        .toDF("device_id", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") > (min_share - tolerance) * col("total_rows"))
    )
