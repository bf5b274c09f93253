"""Impute missing battery readings from each device's drain curve.

Charge falls steadily and jumps when the battery is changed. The model learns each device's drain
rate and the fleet-wide level at which batteries are changed, then interpolates or extrapolates from
the nearest measured readings. Only devices with no measurements fall back to the site median.

Drain is negligible over a few minutes, so readings are first averaged into short time buckets. This
bounds the rows a task sorts per device by the time range, regardless of reporting frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    ifnull,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.functions.numbers import clip, is_out_of_range
from sensorlake.functions.times import SECONDS_PER_DAY, time_bucket
from sensorlake.operators.joins import lookup
from sensorlake.operators.timelines import last_non_null_before
from sensorlake.plans.fleet.wear import is_battery_change
from sensorlake.plans.models.evaluation import EvaluationResult, record_evaluation
from sensorlake.rules import DEFAULT_LIMITS
from sensorlake.sources.scratch import materialise

# Days of observation after which a device's drain rate outweighs the fleet prior.
_FLEET_RATE_PRIOR_DAYS = 0.5
_BUCKET_SECONDS = 300
_DEVICE_BUCKET = ["device_id", "slot"]
_ID_COLUMNS = ["event_id", "event_ts", "device_id"]
# Limits the relative rank error of the fallback medians to 0.001.
_MEDIAN_ACCURACY = 1_000


def _was_battery_changed() -> Column:
    return is_battery_change(col("level_before"), col("level"))


def _observed_drain() -> dict[str, Column]:
    """Sum the charge ``drained`` and ``days`` between known levels, excluding battery changes."""
    deltas = {"drained": col("level_before") - col("level"), "days": col("days_since")}
    same_battery = ~_was_battery_changed()
    return {
        name: F.sum(when(same_battery, delta).otherwise(0.0))
        for name, delta in deltas.items()
    }


def _build_battery_timeline(events: DataFrame) -> DataFrame:
    """Compute the ``level``, adjacent known levels and device drain per device and time bucket."""
    window = Window.partitionBy("device_id")
    bucket = col("slot")
    reading = when(isnotnull("level"), struct("slot", "level"))
    order = {"before": bucket.asc(), "after": bucket.desc()}
    bucket_days = _BUCKET_SECONDS / SECONDS_PER_DAY
    return (
        events.groupBy(*_DEVICE_BUCKET)
        .agg(
            *alias_columns(level=avg("known_pct"), wanted=bool_or(isnull("known_pct")))
        )
        .withColumns(
            {
                name: last_non_null_before(reading, window.orderBy(order[name]))
                for name in order
            }
        )
        .select(
            *_DEVICE_BUCKET,
            "level",
            "wanted",
            *alias_columns(
                level_before=col("before.level"),
                level_after=col("after.level"),
                days_since=(bucket - col("before.slot")) * bucket_days,
                days_until=(col("after.slot") - bucket) * bucket_days,
            ),
        )
        .withColumns(
            {name: total.over(window) for name, total in _observed_drain().items()}
        )
    )


def _drain_curve(rate: Column, change_level: float) -> Column:
    """Interpolate or extrapolate the battery level from the adjacent known readings."""
    before = col("level_before")
    after = col("level_after")
    days_since = col("days_since")
    days_until = col("days_until")
    interpolated = (before * days_until + after * days_since) / (
        days_since + days_until
    )
    forward_estimate = before - rate * days_since
    backward_estimate = after + rate * days_until
    return (
        when(~is_battery_change(before, after), interpolated)
        .when(
            forward_estimate < change_level,
            ifnull(backward_estimate, lit(change_level)),
        )
        .otherwise(coalesce(forward_estimate, backward_estimate))
    )


def _estimate_from_drain_curve(timeline: DataFrame) -> DataFrame:
    """Fit the drain curve and return ``curve_pct`` for each device and bucket to be imputed."""
    # The last reading before a battery change overestimates the change level; use a low percentile.
    level_p10 = percentile_approx(
        when(_was_battery_changed(), col("level_before")), 0.1
    )
    fleet = timeline.agg(
        *alias_columns(**_observed_drain(), change_level=zeroifnull(level_p10))
    ).first()
    prior_drain = (
        _FLEET_RATE_PRIOR_DAYS * fleet.drained / fleet.days if fleet.days else 0.0
    )
    rate = (col("drained") + prior_drain) / (col("days") + _FLEET_RATE_PRIOR_DAYS)
    estimate = coalesce("level", _drain_curve(rate, fleet.change_level))
    return timeline.filter("wanted").select(
        *_DEVICE_BUCKET, estimate.alias("curve_pct")
    )


def estimate_battery(events: DataFrame, held_out: Column) -> EvaluationResult:
    """Estimate the battery level of events whose reading is missing or ``held_out``.

    The scores are the mean absolute errors of the model and a site-median baseline on the held-out
    events.
    """
    battery = col("battery_pct")
    valid = events.filter(
        isnotnull("device_id") & ~is_out_of_range(battery, DEFAULT_LIMITS.battery_pct)
    )
    valid = valid.select(
        *_ID_COLUMNS,
        "site_id",
        time_bucket("event_ts", _BUCKET_SECONDS).alias("slot"),
        *alias_columns(actual_pct=battery, known_pct=when(~held_out, battery)),
    )
    valid = materialise(valid, "battery-events")

    curve = _estimate_from_drain_curve(
        materialise(_build_battery_timeline(valid), "battery-timeline")
    )
    known_median = percentile_approx("known_pct", 0.5, _MEDIAN_ACCURACY)
    site_medians = valid.groupBy("site_id").agg(known_median.alias("site_median"))
    to_impute = valid.filter(isnull("known_pct")).join(curve, _DEVICE_BUCKET, "left")
    estimate = clip(coalesce("curve_pct", "baseline_pct"), *DEFAULT_LIMITS.battery_pct)
    estimates = materialise(
        lookup(to_impute, site_medians, ["site_id"])
        .withColumn(
            "baseline_pct", coalesce("site_median", valid.agg(known_median).scalar())
        )
        .withColumn("estimate_pct", estimate),
        "battery-estimates",
    )
    errors = estimates.agg(
        avg(F.abs(col("estimate_pct") - col("actual_pct"))).alias("model_error"),
        avg(F.abs(col("baseline_pct") - col("actual_pct"))).alias("baseline_error"),
    )
    predictions = estimates.select(*_ID_COLUMNS, "actual_pct", "estimate_pct")
    return record_evaluation("Battery fill", predictions, **errors.first().asDict())
