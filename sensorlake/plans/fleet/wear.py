"""Device wear metrics: battery drain, temperature baselines and firmware reliability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sensorlake.functions.alerts import is_critical
from sensorlake.functions.columns import alias_columns
from sensorlake.functions.numbers import is_in_range
from sensorlake.functions.times import days_between
from sensorlake.operators.joins import lookup
from sensorlake.operators.outliers import SigmaClipConfig, sigma_clip
from sensorlake.rules import BATTERY_CHANGE_POINTS, DEFAULT_LIMITS


def is_battery_change(level_before: Column, level_after: Column) -> Column:
    """Check whether the charge increase between two readings indicates a battery replacement."""
    return level_after - level_before > BATTERY_CHANGE_POINTS


def _daily_battery_summary(events: DataFrame) -> DataFrame:
    """Return the first and last readings and intraday battery replacements per device and date."""
    readings = (
        events.filter(isnotnull("device_id"))
        .filter(is_in_range(col("battery_pct"), DEFAULT_LIMITS.battery_pct))
        .groupBy("device_id", "event_date", "event_ts")
        .agg(F.min("battery_pct").alias("level"))
    )
    day_window = Window.partitionBy("device_id", "event_date").orderBy("event_ts")
    is_change = is_battery_change(lag("level").over(day_window), col("level"))
    reading = struct("event_ts", "level")
    return (
        readings.withColumn("changed", is_change)
        .groupBy("device_id", "event_date")
        .agg(
            *alias_columns(
                opening=F.min(reading),
                closing=F.max(reading),
                changes=count_if("changed"),
            ),
            F.max(when(col("changed"), reading)).alias("last_change"),
        )
    )


def battery_outlook(events: DataFrame) -> DataFrame:
    """Estimate the drain rate and remaining days of each device's current battery.

    Readings are compared within each day and then between successive days, so no task sorts the
    full history of a high-volume device. Duplicate events do not affect the result.
    """
    device_window = Window.partitionBy("device_id").orderBy("event_date")
    is_overnight_change = is_battery_change(
        lag("closing.level").over(device_window), col("opening.level")
    )
    last_change = coalesce("last_change", when(col("overnight"), col("opening")))
    level_drop = col("first.level") - col("last.level")
    elapsed_days = days_between("first.event_ts", "last.event_ts")
    drain_rate = col("drain_per_day")
    return (
        _daily_battery_summary(events)
        .withColumn("overnight", is_overnight_change)
        .groupBy("device_id")
        .agg(
            (F.sum("changes") + count_if("overnight")).alias("battery_changes"),
            *alias_columns(
                first=coalesce(F.max(last_change), F.min("opening")),
                last=F.max("closing"),
            ),
        )
        .select(
            "device_id",
            "battery_changes",
            *alias_columns(
                cycle_start=col("first.event_ts"),
                last_ts=col("last.event_ts"),
                last_level=col("last.level"),
                drain_per_day=try_divide(level_drop, elapsed_days),
            ),
        )
        .withColumn("days_left", when(drain_rate > 0, col("last_level") / drain_rate))
    )


def temperature_baselines(events: DataFrame) -> DataFrame:
    """Compute each device's baseline temperature and spread, sigma-clipping glitches and heat spikes."""
    return sigma_clip(events, "device_id", "temperature_c", SigmaClipConfig()).toDF(
        "device_id", "value_count", "kept_count", "rounds", "baseline_c", "spread_c"
    )


def critical_rates_by_firmware(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each firmware version's critical alert rate and its ratio to the device type's rate."""
    device_counts = events.groupBy("device_id").agg(
        *alias_columns(event_count=count("*"), critical_alerts=count_if(is_critical()))
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("event_count", "critical_alerts")
    ]
    rate = try_divide("critical_alerts", "event_count")
    firmware_rates = (
        devices.filter(isnotnull("device_id"))
        .join(device_counts, "device_id", "left")
        .groupBy("device_type", "firmware_version")
        .agg(count("*").alias("device_count"), *totals)
        .withColumn("critical_rate", rate)
    )
    type_rates = (
        firmware_rates.groupBy("device_type")
        .agg(*totals)
        .select("device_type", rate.alias("usual"))
    )
    return lookup(firmware_rates, type_rates, ["device_type"]).select(
        *firmware_rates.columns,
        try_divide("critical_rate", "usual").alias("rate_vs_type"),
    )
