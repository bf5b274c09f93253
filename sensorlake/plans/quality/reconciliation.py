"""Reconcile a stored silver table against the raw event feed."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, greatest, lit

from sensorlake.functions.columns import alias_columns, row_hash
from sensorlake.plans.silver.battery import fill_battery, measure_cardinality
from sensorlake.plans.silver.events import (
    flag_inactive,
    repair_readings,
    parse_event_timestamps,
    undo_battery_fill,
)
from sensorlake.rules import DEFAULT_LIMITS, ReadingLimits
from sensorlake.schemas import EVENT_COLUMNS, SILVER_EVENTS


class FillPolicy(StrEnum):
    """The expected imputation of missing battery readings in a table.

    A full build uses the site ``median`` and a stream uses ``none``. A table with multiple writers
    contains medians from different days, so it is checked with ``any``.
    """

    MEDIAN = "median"
    NONE = "none"
    ANY = "any"


def reconcile(
    raw_events: DataFrame,
    devices: DataFrame,
    silver_events: DataFrame,
    fill_policy: FillPolicy = FillPolicy.MEDIAN,
    limits: ReadingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count the raw, duplicate, silver and mismatched rows per event date.

    Rows are compared by a hash of all 14 silver columns. ``missing_rows`` are expected but not
    stored, and ``surplus_rows`` are stored but not expected, so a modified row counts as both.
    """
    distinct = (
        parse_event_timestamps(raw_events)
        .groupBy(*EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    expected = repair_readings(distinct, limits)
    if fill_policy == FillPolicy.MEDIAN:
        expected = fill_battery(expected, measure_cardinality(raw_events))
    elif fill_policy == FillPolicy.ANY:
        silver_events = undo_battery_fill(silver_events)

    key_cols = ("event_date", row_hash(*SILVER_EVENTS.names).alias("content"))
    source = flag_inactive(expected, devices).select(
        *key_cols, "copies", lit(1).alias("owed")
    )
    target = silver_events.select(
        *key_cols, *alias_columns(copies=lit(0), owed=lit(-1))
    )
    diff = col("owed")
    by_hash = source.union(target).groupBy("event_date", "content")
    by_hash = by_hash.agg(
        *alias_columns(
            copies=F.sum("copies"), events=count_if(diff > 0), owed=F.sum(diff)
        )
    )
    counts = alias_columns(
        raw_rows=F.sum("copies"),
        repeated_rows=F.sum("copies") - F.sum("events"),
        silver_rows=F.sum("events") - F.sum(diff),
        missing_rows=F.sum(greatest(diff, lit(0))),
        surplus_rows=F.sum(greatest(-diff, lit(0))),
        reconciled=bool_and(diff == 0),
    )
    return by_hash.groupBy("event_date").agg(*counts)
