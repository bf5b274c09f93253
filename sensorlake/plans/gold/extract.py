"""Export the gold views as materialised tables for a BI tool."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, isnotnull, zeroifnull

from sensorlake.operators.reshape import union_with_label
from sensorlake.plans.gold.views import (
    ABNORMAL_ACTIVITY,
    DEVICE_ALERT_SUMMARY,
    SITE_DAILY_KPIS,
    SITE_HOURLY_HEALTH,
    GoldView,
)
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.session import run_concurrently
from sensorlake.sources.tables import Table


def write_extract(silver: SilverLayer, location: str) -> dict[str, DataFrame]:
    """Overwrite the extract with one table per view and return the tables keyed by view name."""
    events = silver.events.read()
    devices = silver.devices.read()
    sites = silver.sites.read()

    def export_view(view: GoldView, **inputs: DataFrame) -> tuple[str, DataFrame]:
        df = view.over(**inputs)
        table = Table(silver.spark, f"{location}/{view.name}", df.schema)
        table.overwrite(df)
        return view.name, table.read()

    jobs = [
        partial(export_view, SITE_HOURLY_HEALTH, events=events, sites=sites),
        partial(export_view, DEVICE_ALERT_SUMMARY, events=events, devices=devices),
        partial(export_view, SITE_DAILY_KPIS, events=events, sites=sites),
    ]
    exported = dict(run_concurrently(silver.spark, jobs))
    return exported | dict(
        [export_view(ABNORMAL_ACTIVITY, daily=exported[SITE_DAILY_KPIS.name])]
    )


def build_chart_data(extract: Mapping[str, DataFrame], top_count: int = 5) -> DataFrame:
    """Compute the data for the BI tool's five visuals from the extract, matching the tool's logic.

    The tool reads only the views, so its battery metric is an unweighted mean of device row means.
    """
    daily_kpis = extract[SITE_DAILY_KPIS.name]
    device_summary = extract[DEVICE_ALERT_SUMMARY.name]
    total_events = F.sum("total_events")
    total_alerts = F.sum("total_alerts")
    alerts_by_device = (
        device_summary.filter(isnotnull("device_id"))
        .groupBy(col("device_id").alias("label"))
        .agg(total_alerts.alias("value"))
    )
    by_site_day = daily_kpis.groupBy(col("site_name").alias("label"), "date")
    by_type = device_summary.groupBy(col("device_type").alias("label"))
    chart_data = {
        "total_events": daily_kpis.agg(zeroifnull(total_events).alias("value")),
        "total_alerts": daily_kpis.agg(zeroifnull(total_alerts).alias("value")),
        "daily_events": by_site_day.agg(total_events.alias("value")),
        "top_devices": alerts_by_device.orderBy(desc("value"), "label").limit(
            top_count
        ),
        "battery_by_type": by_type.agg(avg("avg_battery_pct").alias("value")),
    }
    return union_with_label("visual", chart_data).select(
        "visual", "label", "date", col("value").cast("double")
    )
