"""Forecast daily event counts per site one week ahead.

The forecast is the site's daily mean times a weekday seasonality factor. The site's factor is
shrunk towards the fleet-wide factor according to its event count (a gamma-Poisson estimate), which
prevents overfitting on low-volume sites.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.plans.models.evaluation import EvaluationResult, record_evaluation
from sensorlake.sources.scratch import materialise

_DAYS_PER_WEEK = 7
# Event count for a weekday at which the site's seasonality and the fleet prior have equal weight.
_FLEET_SEASONALITY_PRIOR_WEIGHT = 500.0


def forecast_last_week(events: DataFrame) -> EvaluationResult:
    """Forecast the last seven days from all earlier data, for each site with training events.

    The scores are the total absolute errors of the model and a per-site daily mean baseline.
    """
    daily_counts = materialise(
        events.groupBy("site_id", "event_date").count(), "site-days"
    )
    min_date, max_date = daily_counts.agg(
        F.min("event_date"), F.max("event_date")
    ).first()
    min_date, max_date = min_date or date.max, max_date or date.max
    test_dates = [
        max_date - timedelta(days=offset) for offset in reversed(range(_DAYS_PER_WEEK))
    ]
    training_days = max((test_dates[0] - min_date).days, 0)
    weekdays = Counter(
        (min_date.weekday() + day) % _DAYS_PER_WEEK for day in range(training_days)
    )

    def count_events(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    is_training = col("event_date") < test_dates[0]
    weekday_events = [
        count_events(is_training & (weekday("event_date") == n))
        for n in range(_DAYS_PER_WEEK)
    ]
    fleet_counts = daily_counts.agg(*weekday_events).first()
    daily_mean = try_divide(count_events(is_training), lit(training_days))

    def forecast_day(day: date) -> Column:
        num_days = weekdays[day.weekday()]
        fleet_events = fleet_counts[day.weekday()]
        prior_mean = daily_mean * (
            fleet_events / num_days * training_days / sum(fleet_counts)
            if num_days
            else 1.0
        )
        site_factor = (
            weekday_events[day.weekday()] + _FLEET_SEASONALITY_PRIOR_WEIGHT
        ) / (prior_mean * num_days + _FLEET_SEASONALITY_PRIOR_WEIGHT)
        return struct(
            *alias_columns(
                date=lit(day), actual_events=count_events(col("event_date") == day)
            ),
            *alias_columns(
                forecast_events=prior_mean * site_factor, baseline_events=daily_mean
            ),
        )

    forecasts = (
        daily_counts.filter(isnotnull("site_id"))
        .groupBy("site_id")
        .agg(array(*map(forecast_day, test_dates)).alias("week"))
        .select("site_id", inline("week"))
        .filter("baseline_events > 0")
    )
    errors = forecasts.agg(
        F.sum(F.abs(col("forecast_events") - col("actual_events"))).alias(
            "model_error"
        ),
        F.sum(F.abs(col("baseline_events") - col("actual_events"))).alias(
            "baseline_error"
        ),
    )
    return record_evaluation(
        "Event forecast", forecasts.drop("baseline_events"), **errors.first().asDict()
    )
