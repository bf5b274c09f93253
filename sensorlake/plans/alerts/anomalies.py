"""Anomaly levels for daily alert counts against a baseline, using the gold view's thresholds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    try_divide,
    unix_date,
)

from sensorlake.functions.alerts import alert_spike_sql, anomaly_level_sql, is_critical
from sensorlake.functions.columns import alias_columns


def daily_alert_counts(events: DataFrame, key: str) -> DataFrame:
    """Count ``events``, ``alerts`` and ``critical`` alerts per key and ``date``. Supports streaming."""
    return events.groupBy(key, col("event_date").alias("date")).agg(
        *alias_columns(
            events=count("*"),
            alerts=count_if("alert_flag"),
            critical=count_if(is_critical()),
        )
    )


def _with_anomaly_level(
    daily_df: DataFrame, key: str, start_offset: int, end_offset: int
) -> DataFrame:
    """Classify each day against its key's baseline window, given as inclusive offsets in days."""
    baseline_window = (
        Window.partitionBy(key)
        .orderBy(unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )
    level_sql = anomaly_level_sql(
        "alerts",
        "critical",
        alert_sum="alert_sum",
        critical_sum="critical_sum",
        days="days",
    )
    # Counting the key column gives a null key zero baseline days, so it is always NORMAL.
    baseline_cols = {
        "days": count(key).over(baseline_window),
        "alert_sum": F.sum("alerts").over(baseline_window),
        "critical_sum": F.sum("critical").over(baseline_window),
    }
    return daily_df.withColumns(baseline_cols).withColumns(
        {
            "usual_alerts": try_divide("alert_sum", "days"),
            "usual_critical": try_divide("critical_sum", "days"),
            "anomaly_level": expr(level_sql),
        }
    )


def latest_day_anomaly_levels(
    daily_df: DataFrame, key: str, latest_date: Column
) -> DataFrame:
    """Classify the latest date's :func:`daily_alert_counts` rows, using all days as the baseline."""
    unbounded_range = Window.unboundedPreceding, Window.unboundedFollowing
    return _with_anomaly_level(daily_df, key, *unbounded_range).filter(
        col("date") == latest_date
    )


def device_grades(events: DataFrame, latest_date: Column) -> DataFrame:
    """Classify each device that reported on the latest date against its own daily averages."""
    daily_df = daily_alert_counts(events.filter(isnotnull("device_id")), "device_id")
    classified_df = latest_day_anomaly_levels(daily_df, "device_id", latest_date)
    return classified_df.select(
        "device_id",
        *alias_columns(
            events_last_day=col("events"),
            alerts_last_day=col("alerts"),
            critical_last_day=col("critical"),
            avg_daily_alerts=col("usual_alerts"),
            avg_daily_critical=col("usual_critical"),
            alert_spike_pct=expr(
                alert_spike_sql("alerts", alert_sum="alert_sum", days="days")
            ),
        ),
        "anomaly_level",
    )


def site_grade_history(events: DataFrame) -> DataFrame:
    """Classify each site and date against the previous seven calendar days, with no look-ahead."""
    daily_df = daily_alert_counts(events.filter(isnotnull("site_id")), "site_id")
    return _with_anomaly_level(daily_df, "site_id", -7, -1).select(
        "date",
        "site_id",
        *alias_columns(
            total_alerts=col("alerts"),
            critical_alerts=col("critical"),
            baseline_days=col("days").cast("int"),
            avg_alerts_7d=col("usual_alerts"),
            avg_critical_7d=col("usual_critical"),
        ),
        "anomaly_level",
    )
