"""Run the models on a directory of raw or silver tables and log their holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.plans.models.alert_likelihood import score_recent_events
from sensorlake.plans.models.anomaly_scores import score_readings
from sensorlake.plans.models.battery_fill import estimate_battery
from sensorlake.plans.models.forecast import forecast_last_week
from sensorlake.plans.models.segments import segment_devices
from sensorlake.plans.silver.frames import open_telemetry


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments by alert rate, temperature, battery and signal."""
    return segment_devices(open_telemetry(spark, data_dir).events())


def alert_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict alert probabilities for the last three days of events, training on earlier ones."""
    telemetry = open_telemetry(spark, data_dir)
    return score_recent_events(telemetry.events(), telemetry.devices()).predictions


def battery_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing battery readings, holding out events whose id ends in 0 for evaluation."""
    events = open_telemetry(spark, data_dir).events()
    return estimate_battery(events, held_out=col("event_id").endswith("0")).predictions


def site_event_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily event counts for the last week, with forecasts from prior weeks."""
    return forecast_last_week(open_telemetry(spark, data_dir).events()).predictions


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's multivariate anomaly score, relative to its device and hour of day."""
    telemetry = open_telemetry(spark, data_dir)
    return score_readings(telemetry.events(), telemetry.devices())
