"""Entry points for querying and publishing the gold views, reading raw or silver tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from sensorlake.functions.numbers import round_half_away_sql
from sensorlake.plans.gold import catalog, extract, previews, views
from sensorlake.plans.silver.battery import BATTERY_TOTALS_SQL
from sensorlake.plans.silver.frames import open_silver, open_telemetry
from sensorlake.schemas import SILVER_DEVICES, SILVER_SITES
from sensorlake.sources.scratch import scratch_location
from sensorlake.sources.tables import empty_dataframe


def _query_view(
    view: views.GoldView, spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    """Query a view over events and ``sites`` or ``devices``, imputing battery levels per group."""
    telemetry = open_telemetry(spark, data_dir)
    avg_col = "avg_battery_pct"
    dim_inputs = {
        dimension: telemetry.sites() if dimension == "sites" else telemetry.devices()
    }
    totals_view = replace(
        view, query=view.query.replace(views.BATTERY_MEAN_SQL, BATTERY_TOTALS_SQL)
    )
    df = telemetry.with_fills(
        lambda events: totals_view.over(events=events, **dim_inputs), avg_col
    )
    df = df.withColumn(avg_col, try_divide(f"{avg_col}.level_sum", f"{avg_col}.levels"))
    return df.withColumn(avg_col, expr(round_half_away_sql(avg_col, 2)))


def gold_site_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and alert counts and mean readings per hour and site, latest and busiest first."""
    view = views.SITE_HOURLY_HEALTH
    return view.offer(_query_view(view, spark, data_dir, "sites"))


def gold_device_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, alerts by type and mean readings per device and site, most alerts first."""
    view = views.DEVICE_ALERT_SUMMARY
    return view.offer(_query_view(view, spark, data_dir, "devices"))


def gold_site_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event, device and alert counts and mean readings per site, latest and busiest first."""
    view = views.SITE_DAILY_KPIS
    return view.offer(_query_view(view, spark, data_dir, "sites"))


def gold_abnormal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each site's latest day against its own daily mean, largest spike first."""
    daily_kpis = _query_view(views.SITE_DAILY_KPIS, spark, data_dir, "sites")
    return views.ABNORMAL_ACTIVITY.offer(views.abnormal_activity(daily_kpis))


def gold_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, publish them with the gold views and count each object's rows."""
    silver = open_silver(spark, data_dir)
    database = catalog.scratch_database()
    catalog.publish(silver, database)
    return catalog.build_inventory(silver, database)


def gold_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and alert counts for the first ten rows of each of the three large views."""
    # The counts need neither imputed readings nor dimension columns.
    devices = empty_dataframe(spark, SILVER_DEVICES)
    sites = empty_dataframe(spark, SILVER_SITES)
    return previews.build_previews(
        open_telemetry(spark, data_dir).events(), devices, sites
    )


def bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four views as tables for a BI tool and compute its five visuals from them."""
    # The views read every date, so a layer built just for them can skip the date-partition shuffle.
    silver = open_silver(spark, data_dir, event_partitions=())
    return extract.build_chart_data(
        extract.write_extract(silver, scratch_location(spark, "extract"))
    )
