"""Alert reports that run against a directory of raw or silver tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorlake.functions.alerts import is_critical, is_offline_alert
from sensorlake.plans.alerts import anomalies, availability, grouping
from sensorlake.plans.silver.frames import open_telemetry


def _counts_towards_anomaly_level() -> Column:
    """Return whether an event counts towards an anomaly level."""
    return col("alert_flag") | is_critical()


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated alerts of the same device and type, at most 30 minutes apart, into episodes."""
    return grouping.episodes(open_telemetry(spark, data_dir).events())


def offline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device outage, from the first offline alert until the next normal report."""
    return grouping.outages(
        open_telemetry(spark, data_dir).counting_only(is_offline_alert())
    )


def site_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device downtime and availability per site and day."""
    telemetry = open_telemetry(spark, data_dir)
    events = telemetry.counting_only(is_offline_alert())
    latest_event_ts = telemetry.copies().agg(F.max("event_ts")).scalar()
    return availability.daily_availability(events, telemetry.devices(), latest_event_ts)


def site_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group critical alerts that occur close together on a device or at a site into incidents."""
    return grouping.group_into_incidents(open_telemetry(spark, data_dir).events())


def device_abnormal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device's alert counts on the latest day against its own daily average."""
    telemetry = open_telemetry(spark, data_dir)
    latest_date = telemetry.copies().agg(F.max("event_date")).scalar()
    events = telemetry.counting_only(
        _counts_towards_anomaly_level() | (col("event_date") == latest_date)
    )
    return anomalies.device_grades(events, latest_date)


def site_anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly level per site and day, using the previous seven days as the baseline."""
    events = open_telemetry(spark, data_dir).counting_only(
        _counts_towards_anomaly_level()
    )
    return anomalies.site_grade_history(events)
