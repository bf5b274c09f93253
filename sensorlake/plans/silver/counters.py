"""Counts of rows read, removed and repaired by a silver load, as ``metric`` and ``value`` rows.

Counts are computed from the tables, because counters inside a shuffle stage double-count when the
stage is retried. Only the few events with an invalid timestamp are shuffled.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sensorlake.operators.reshape import union_all
from sensorlake.plans.silver.events import (
    drop_duplicate_events,
    has_invalid_timestamp,
    replace_nans_with_null,
)

log = logging.getLogger(__name__)


def _count_flags(*flag_dfs: DataFrame, duplicates_removed: str) -> DataFrame:
    """Count the true values in each column across all DataFrames in a single aggregation."""
    flags = union_all(flag_dfs)
    counts = flags.selectExpr(
        *(f"count_if({name}) AS {name}" for name in flags.columns)
    )
    counts = counts.withColumn("duplicates_removed", expr(duplicates_removed))
    return counts.unpivot([], None, "metric", "value")


def registry_counters(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows read, written and removed by a site or device load."""
    return _count_flags(
        raw.selectExpr("true AS rows_in"),
        stored.selectExpr("true AS rows_out"),
        duplicates_removed="rows_in - rows_out",
    )


def event_counters(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows read, written, removed and repaired by an event load."""
    invalid_ts_events = drop_duplicate_events(
        replace_nans_with_null(raw.filter(has_invalid_timestamp()))
    )
    return _count_flags(
        raw.selectExpr("true AS rows_in"),
        invalid_ts_events.selectExpr("true AS bad_timestamps_dropped"),
        stored.selectExpr(
            "true AS rows_out",
            "battery_pct_is_null AS battery_imputed",
            "signal_strength_is_invalid AS signals_nulled",
        ),
        duplicates_removed="rows_in - bad_timestamps_dropped - rows_out",
    )


def log_counters(counters: DataFrame) -> None:
    """Log each counter's ``entity``, ``metric`` and ``value``."""
    for counter in counters.collect():
        log.info("%s: %s = %d", counter.entity, counter.metric, counter.value)
