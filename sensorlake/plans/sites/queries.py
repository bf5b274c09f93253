"""Site report queries that run against a directory of raw or silver tables."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.silver.frames import open_telemetry
from sensorlake.plans.sites import activity


def region_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, alerts and reporting devices by region and site category, with subtotals."""
    telemetry = open_telemetry(spark, data_dir)
    return activity.region_category_totals(telemetry.events(), telemetry.sites())


def site_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, alerts and temperature per site for each of the 24 hours of the day."""
    return activity.hour_profiles(open_telemetry(spark, data_dir).events())
