"""Resample each device's irregular readings to an hourly time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lag,
    sequence,
    struct,
    when,
)

from sensorlake.functions.numbers import round_half_away_sql, is_in_range
from sensorlake.functions.times import SECONDS_PER_HOUR, epoch_seconds
from sensorlake.operators.timelines import last_non_null_before
from sensorlake.rules import DEFAULT_LIMITS, SILENCE_SECONDS
from sensorlake.schemas import READING_COLUMNS


def hourly_series(
    events: DataFrame, max_gap_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Resample each device's temperature, battery and signal hourly, omitting all-null hours.

    Each value is the reading exactly on the hour, or else a linear interpolation between the
    adjacent readings if they are at most ``max_gap_seconds`` apart. Values with the same timestamp
    are averaged. Only each hour's first and last readings are needed, so the per-device sort is
    bounded by the time range rather than the event volume. All measures stay in one row, and the
    hourly rows, which may far outnumber the readings, are generated after the last shuffle.
    """
    battery = col("battery_pct")
    readings = (
        events.filter(isnotnull("device_id"))
        .withColumn(
            "battery_pct",
            when(is_in_range(battery, DEFAULT_LIMITS.battery_pct), battery),
        )
        .groupBy("device_id", epoch_seconds("event_ts").alias("time"))
        .agg(*(avg(name).alias(name) for name in READING_COLUMNS))
    )
    hourly_grid = _hours_with_neighbours(
        _hourly_boundary_readings(readings), max_gap_seconds
    )
    resampled = hourly_grid.withColumns(
        {name: _interpolate_value(name, max_gap_seconds) for name in READING_COLUMNS}
    )
    return resampled.filter(coalesce(*READING_COLUMNS).isNotNull()).selectExpr(
        "device_id",
        "TIMESTAMP_NTZ '1970-01-01' + mark * INTERVAL 1 HOUR AS hour",
        *(f"{round_half_away_sql(name, 2)} AS {name}" for name in READING_COLUMNS),
    )


def _hour_bucket(time: Column) -> Column:
    return floor(time / SECONDS_PER_HOUR)


def _hourly_boundary_readings(readings: DataFrame) -> DataFrame:
    """Keep the rows with the first or last non-null value of any measure per device and hour.

    ``readings`` has one row per device and second, so a window partition has at most 3,600 rows.
    """
    time = col("time")
    hour_window = Window.partitionBy("device_id", "slot")
    reading_times = [when(isnotnull(name), time) for name in READING_COLUMNS]
    bounds = [
        agg_fn(ts).over(hour_window)
        for ts in reading_times
        for agg_fn in (F.min, F.max)
    ]
    flagged = readings.withColumn("slot", _hour_bucket(time)).withColumn(
        "is_outermost", time.isin(bounds)
    )
    return flagged.filter("is_outermost").select(*readings.columns)


def _hours_with_neighbours(readings: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Generate one row per hour boundary (``mark``) with each measure's previous and next reading.

    Each hour is generated from the device's first row at or after it, which avoids duplicates.
    """
    time = col("time")
    device_window = Window.partitionBy("device_id").orderBy("time")
    timestamped = {}
    neighbours = {"previous": lag(time).over(device_window)}
    for name in READING_COLUMNS:
        timestamped[name] = when(
            isnotnull(name), struct(time, col(name).alias("value"))
        )
        neighbours[f"{name}_before"] = last_non_null_before(name, device_window)
        next_reading = expr(f"lead({name}) IGNORE NULLS").over(device_window)
        neighbours[f"{name}_after"] = coalesce(name, next_reading)

    prev_time = col("previous")
    bucket = _hour_bucket(time)
    can_interpolate = (time - prev_time <= max_gap_seconds) & (
        _hour_bucket(prev_time) < bucket
    )
    gap_hours = when(can_interpolate, sequence(_hour_bucket(prev_time) + 1, bucket))
    hours = gap_hours.when(time == bucket * SECONDS_PER_HOUR, array(bucket))
    return (
        readings.withColumns(timestamped)
        .withColumns(neighbours)
        .withColumn("mark", explode(hours))
    )


def _interpolate_value(measure: str, max_gap_seconds: int) -> Column:
    before = col(f"{measure}_before")
    after = col(f"{measure}_after")
    gap = after["time"] - before["time"]
    time_to_next = after["time"] - col("mark") * SECONDS_PER_HOUR
    interpolated = (
        after["value"] - (after["value"] - before["value"]) * time_to_next / gap
    )
    return when(time_to_next == 0, after["value"]).when(
        gap <= max_gap_seconds, interpolated
    )
