"""Cleaning steps for sensor events.

An *event* is a distinct raw row with a valid timestamp. Raw rows are *duplicates* if they match on
the nine event columns, regardless of arrival time. Deduplication runs before any repair, so two
rows that differ only in formatting are separate events.

The steps up to :func:`repair_readings` support both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, struct, when

from sensorlake.functions.columns import prevent_filter_pushdown
from sensorlake.functions.numbers import clip, nan_to_null, is_in_range
from sensorlake.functions.text import category
from sensorlake.functions.times import parse_time
from sensorlake.operators.joins import lookup
from sensorlake.plans.silver.battery import fill_battery, measure_cardinality
from sensorlake.plans.silver.registries import inactive_devices
from sensorlake.rules import ALERT_TYPES, DEFAULT_LIMITS, ReadingLimits
from sensorlake.schemas import (
    ORIGINAL_VALUES,
    EVENT_COLUMNS,
    READING_COLUMNS,
    REPAIRABLE,
    SILVER_EVENTS,
)


def replace_nans_with_null(raw_events: DataFrame) -> DataFrame:
    """Replace NaN with null in every reading column."""
    return raw_events.withColumns({name: nan_to_null(name) for name in READING_COLUMNS})


def has_invalid_timestamp() -> Column:
    """Check whether a raw ``event_ts`` is null, an invalid date or time, or in the wrong format."""
    return parse_time(col("event_ts")).isNull()


def parse_event_timestamps(raw_events: DataFrame) -> DataFrame:
    """Parse ``event_ts`` and drop rows where it is invalid. Does not deduplicate."""
    event_ts = prevent_filter_pushdown(parse_time(col("event_ts")))
    return (
        replace_nans_with_null(raw_events)
        .withColumn("event_ts", event_ts)
        .filter("event_ts IS NOT NULL")
    )


def drop_duplicate_events(events: DataFrame) -> DataFrame:
    """Select only the event columns and drop duplicate rows."""
    return events.select(*EVENT_COLUMNS).dropDuplicates()


def distinct_events(raw_events: DataFrame) -> DataFrame:
    """Return deduplicated events without repairing their readings.

    A valid timestamp has only one string representation, so parsing first affects only shuffle size.
    """
    return drop_duplicate_events(parse_event_timestamps(raw_events))


def first_arrivals(raw_events: DataFrame) -> DataFrame:
    """Return deduplicated, unrepaired events, each with its earliest ``received_at``."""
    grouped = parse_event_timestamps(raw_events).groupBy(*EVENT_COLUMNS)
    return grouped.agg(F.min("received_at").alias("received_at"))


def repair_readings(
    events: DataFrame, limits: ReadingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Apply the row-level cleaning rules and add the event date, hour and quality flags.

    Missing battery readings are flagged here but not imputed.
    """
    signal = col("signal_strength")
    signal_is_valid = is_in_range(signal, limits.signal_strength)
    return events.withColumns(
        {
            "temperature_c": clip(col("temperature_c"), *limits.temperature_c),
            "signal_strength": when(signal_is_valid, signal),
            "alert_type": category("alert_type", ALERT_TYPES),
            "battery_pct_is_null": col("battery_pct").isNull(),
            "signal_strength_is_invalid": ~signal_is_valid,
            "event_date": col("event_ts").cast("date"),
            "event_hour": hour("event_ts"),
        }
    )


def repair_keeping_originals(
    events: DataFrame, limits: ReadingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Apply :func:`repair_readings`, preserving the original values of modified events.

    Duplicates match on unrepaired values, so later loads need these to deduplicate against stored
    events. The column is null for unmodified rows, so it is cheap, and unlike a hash it is exact.
    """
    values = struct(*REPAIRABLE.names)
    repaired = repair_readings(events.withColumn(ORIGINAL_VALUES, values), limits)
    return repaired.withColumn(
        ORIGINAL_VALUES, when(col(ORIGINAL_VALUES) != values, col(ORIGINAL_VALUES))
    )


def undo_repairs(stored_events: DataFrame) -> DataFrame:
    """Restore stored events to their original, unrepaired values."""
    originals = coalesce(ORIGINAL_VALUES, struct(*REPAIRABLE.names))
    return undo_battery_fill(
        stored_events.withColumns({name: originals[name] for name in REPAIRABLE.names})
    )


def undo_battery_fill(events: DataFrame) -> DataFrame:
    """Reset imputed battery readings in silver events to null."""
    measured_battery = when(~col("battery_pct_is_null"), col("battery_pct"))
    return events.withColumn("battery_pct", measured_battery)


def flag_inactive(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``device_is_inactive``. It is false for a device that the registry doesn't know."""
    flags = inactive_devices(devices).select(
        "device_id", lit(True).alias("device_is_inactive")
    )
    return lookup(events, flags, ["device_id"]).fillna({"device_is_inactive": False})


def clean_events(
    raw_events: DataFrame, devices: DataFrame, limits: ReadingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the silver event rows from the raw events and cleaned devices."""
    events = repair_keeping_originals(distinct_events(raw_events), limits)
    imputed = fill_battery(events, measure_cardinality(raw_events))
    return flag_inactive(imputed, devices).select(*SILVER_EVENTS.names, ORIGINAL_VALUES)
