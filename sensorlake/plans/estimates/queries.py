"""Entry points for the approximate aggregations, reading raw or silver tables."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.estimates import sketches
from sensorlake.plans.silver.frames import open_telemetry
from sensorlake.sources.raw import read_raw


def approx_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting devices per day and trailing week, by site and overall."""
    return sketches.unique_devices(open_telemetry(spark, data_dir).copies())


def approx_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each site's readings."""
    return sketches.site_quantiles(open_telemetry(spark, data_dir).events())


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the raw feed. Duplicates and invalid timestamps count, as they add load."""
    return sketches.find_heavy_hitter_devices(
        read_raw(spark, data_dir, "sensor_events")
    )
