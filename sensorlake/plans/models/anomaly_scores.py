"""Unsupervised multivariate anomaly scoring of sensor readings.

Each reading is converted to a z-score against its device's baseline for that hour of the day. The
z-scores are combined into a Mahalanobis distance, so correlated readings are not double-counted
and a rare combination scores high even if each reading is normal on its own.
"""

from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from sensorlake.functions.numbers import clip
from sensorlake.operators.joins import join_on
from sensorlake.rules import DEFAULT_LIMITS, UNKNOWN
from sensorlake.schemas import READING_COLUMNS
from sensorlake.sources.scratch import materialise

_Z_SCORES = ("temperature_z", "battery_z", "signal_z")
_TYPE_HOUR = ["device_type", "event_hour"]

# Number of readings at which the device variance and the fleet prior have equal weight.
_FLEET_SPREAD_PRIOR_WEIGHT = 5
# Roughly the sensor resolution; prevents a zero standard deviation for constant readings.
_MIN_SPREAD = 0.1
# Clip z-scores to this bound when estimating correlations, to limit the effect of outliers.
_TYPICAL_Z = 3.0


def _per_reading_columns(**templates: str) -> list[Column]:
    """Build a ``<reading>_<stat>`` column per reading and SQL template; ``{0}`` is the reading."""
    return [
        expr(f"{template.format(reading)} AS {reading}_{stat}")
        for reading in READING_COLUMNS
        for stat, template in templates.items()
    ]


def _mask_out_of_range(reading: str) -> Column:
    """Null out values at or beyond the limits, so sensor glitches don't bias the baseline."""
    value, (low, high) = col(reading), getattr(DEFAULT_LIMITS, reading)
    return when((value > low) & (value < high), value).alias(reading)


def _device_hourly_stats(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each reading's count, mean and variance per device and hour, and its device mean."""
    moments = _per_reading_columns(
        n="count({0})", mean="avg({0})", variance="var_pop({0})"
    )
    device_mean = """try_divide(sum({0}_n * {0}_mean) OVER (PARTITION BY device_id),
                          sum({0}_n) OVER (PARTITION BY device_id))"""
    return (
        events.select(
            "device_id", "event_hour", *map(_mask_out_of_range, READING_COLUMNS)
        )
        .groupBy("device_id", "event_hour")
        .agg(*moments)
        .select("*", *_per_reading_columns(level=device_mean))
        .join(devices.select("device_id", "device_type"), "device_id", "left")
        .fillna({"device_type": UNKNOWN})
    )


def _hourly_seasonality(hourly_stats: DataFrame) -> DataFrame:
    """Compute the mean and variance of offsets from the device mean, per device type and hour."""
    offset = "try_divide(sum({0}_n * ({0}_mean - {0}_level)), sum({0}_n))"
    sum_squares = "sum({0}_n * ({0}_variance + pow({0}_mean - {0}_level, 2)))"
    variance = f"try_divide({sum_squares}, sum({{0}}_n)) - pow({offset}, 2)"
    agg_exprs = _per_reading_columns(offset=offset, fleet_variance=variance)
    return hourly_stats.groupBy(*_TYPE_HOUR).agg(*agg_exprs).fillna(0.0)


def _device_baselines(hourly_stats: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Compute each reading's mean and seasonally adjusted standard deviation per device."""
    sum_squares = (
        "sum({0}_n * ({0}_variance + pow({0}_mean - {0}_level - {0}_offset, 2)))"
    )
    variance = (
        f"({sum_squares} + {_FLEET_SPREAD_PRIOR_WEIGHT} * avg({{0}}_fleet_variance))"
        f" / (sum({{0}}_n) + {_FLEET_SPREAD_PRIOR_WEIGHT})"
    )
    stddev = f"sqrt(greatest({variance}, pow({_MIN_SPREAD}, 2)))"
    return (
        hourly_stats.join(seasonality, _TYPE_HOUR)
        .groupBy("device_id", "device_type")
        .agg(*_per_reading_columns(level="min({0}_level)", spread=stddev))
    )


def _correlations(scored: DataFrame) -> np.ndarray:
    """Estimate the z-score correlation matrix, with slight shrinkage to keep it invertible."""
    clipped = [
        zeroifnull(clip(col(name), -_TYPICAL_Z, _TYPICAL_Z)) for name in _Z_SCORES
    ]
    sums = scored.agg(
        *(zeroifnull(F.sum(a * b)) for a, b in product(clipped, clipped))
    ).first()
    products = np.array(sums, dtype=float).reshape(3, 3) + np.eye(3)
    scale = np.sqrt(products.diagonal())
    return 0.99 * products / np.outer(scale, scale) + 0.01 * np.eye(3)


def _squared_mahalanobis_distance(correlations: np.ndarray) -> Column:
    """Return the squared Mahalanobis distance over an event's non-null z-scores."""
    distances = []
    for size in (3, 2, 1):
        for indices in combinations(range(3), size):
            precision = np.linalg.inv(correlations[np.ix_(indices, indices)])
            z_scores = [col(_Z_SCORES[index]) for index in indices]
            terms = zip(precision.flat, product(z_scores, z_scores))
            distances.append(sum(float(weight) * a * b for weight, (a, b) in terms))
    return coalesce(*distances)


def score_readings(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per event with its z-scores, ``anomaly_score`` and most anomalous reading.

    The score is the distance normalised for the number of non-null readings: about 1 for a typical
    event, rarely above 3, and 0 if all readings are null. Events with a null device id share one
    baseline.
    """
    base_cols = ["event_id", "event_ts", "device_id", "site_id", *READING_COLUMNS]
    events = materialise(events.select(*base_cols, "event_hour"), "readings")
    hourly_stats = materialise(_device_hourly_stats(events, devices), "device-hours")
    # Safe to broadcast: one row per allowed device type and hour, 120 at most.
    seasonality = broadcast(materialise(_hourly_seasonality(hourly_stats), "rhythms"))
    baselines = materialise(_device_baselines(hourly_stats, seasonality), "profiles")
    scored = (
        join_on(events, baselines, ["device_id"], "inner", match_nulls=True)
        .join(seasonality, _TYPE_HOUR)
        .select(
            *base_cols,
            *_per_reading_columns(z="({0} - {0}_level - {0}_offset) / {0}_spread"),
        )
        .toDF(*base_cols, *_Z_SCORES)
    )

    num_readings = sum(isnotnull(name).cast("int") for name in _Z_SCORES)
    score = sqrt(
        try_divide(_squared_mahalanobis_distance(_correlations(scored)), num_readings)
    )
    max_abs_z = greatest(*map(F.abs, _Z_SCORES))
    top_readings = [
        when(F.abs(z) == max_abs_z, name) for name, z in zip(READING_COLUMNS, _Z_SCORES)
    ]
    return scored.withColumns(
        {"anomaly_score": zeroifnull(score), "most_unusual": coalesce(*top_readings)}
    )
