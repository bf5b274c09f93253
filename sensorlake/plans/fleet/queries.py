"""Entry points for the fleet reports, reading raw or silver tables."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.fleet import series, status, wear
from sensorlake.plans.silver.frames import open_telemetry


def device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known site and readings for each device."""
    return status.latest_state(open_telemetry(spark, data_dir).copies())


def device_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's reporting gaps longer than 24 hours."""
    return status.reporting_gaps(open_telemetry(spark, data_dir).copies())


def site_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registered and reporting device counts for each site."""
    telemetry = open_telemetry(spark, data_dir)
    return status.fleet_coverage(
        telemetry.copies(), telemetry.devices(), telemetry.sites()
    )


def battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drain rate and remaining days of each device's current battery."""
    return wear.battery_outlook(open_telemetry(spark, data_dir).copies())


def device_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline temperature and spread by iterative sigma clipping."""
    return wear.temperature_baselines(open_telemetry(spark, data_dir).events())


def firmware_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare critical alert rates across firmware versions within each device type."""
    telemetry = open_telemetry(spark, data_dir)
    return wear.critical_rates_by_firmware(telemetry.events(), telemetry.devices())


def device_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings hourly, interpolating across gaps of up to a day."""
    return series.hourly_series(open_telemetry(spark, data_dir).events())
