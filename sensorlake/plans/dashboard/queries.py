"""Entry points for the dashboard datasets and report job, reading raw or silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sensorlake.plans.dashboard import datasets
from sensorlake.plans.dashboard.datasets import to_unit_aggregates
from sensorlake.plans.dashboard.report import refresh_report
from sensorlake.plans.silver.battery import BATTERY_TOTALS_SQL
from sensorlake.plans.silver.frames import Telemetry, open_silver, open_telemetry
from sensorlake.sources.scratch import materialise, scratch_location


def _battery_aggregates(telemetry: Telemetry, *keys: str) -> DataFrame:
    def aggregate_battery(events: DataFrame) -> DataFrame:
        return events.groupBy("site_id", *keys).agg(
            expr(BATTERY_TOTALS_SQL).alias("battery")
        )

    return telemetry.with_fills(aggregate_battery, "battery").select(
        "site_id", *keys, "battery.*"
    )


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: events, alerts, alert rate and reporting devices."""
    return datasets.kpi_cards(
        to_unit_aggregates(open_telemetry(spark, data_dir).events())
    )


def dashboard_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five devices by alert count, with type, site and chart label."""
    telemetry = open_telemetry(spark, data_dir)
    top_devices = datasets.top_devices(
        to_unit_aggregates(telemetry.events()), telemetry.devices()
    )
    return top_devices.orderBy("position")


def dashboard_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per day and site, with the site name, ordered by date."""
    telemetry = open_telemetry(spark, data_dir)
    trend = datasets.daily_trend(
        to_unit_aggregates(telemetry.events()), telemetry.sites()
    )
    return trend.orderBy("event_date", "site_id")


def dashboard_top_sites_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily event counts for the five busiest sites on a common date axis."""
    telemetry = open_telemetry(spark, data_dir)
    trend = datasets.daily_trend(
        to_unit_aggregates(telemetry.events()), telemetry.sites()
    )
    return datasets.top_sites_trend(materialise(trend, "daily-trend"))


def dashboard_alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per alert type, largest first."""
    return datasets.alert_breakdown(
        to_unit_aggregates(open_telemetry(spark, data_dir).events())
    )


def dashboard_battery_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean battery level per device type, lowest first."""
    telemetry = open_telemetry(spark, data_dir)
    return datasets.battery_by_type(
        _battery_aggregates(telemetry, "device_id"), telemetry.devices()
    )


def dashboard_battery_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean battery level per site, lowest first."""
    telemetry = open_telemetry(spark, data_dir)
    battery_levels = datasets.battery_by_site(
        _battery_aggregates(telemetry), telemetry.sites()
    )
    return battery_levels.orderBy("position")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, run the report job on them and return its chart series."""
    # The report reads every date, so a layer built just for it can skip the date-partition shuffle.
    silver = open_silver(spark, data_dir, event_partitions=())
    return refresh_report(spark, silver.location, scratch_location(spark, "report"))
