"""Previews of the large gold views, for spot-checking a load."""

from pyspark.sql import DataFrame

from sensorlake.operators.ranking import top_n
from sensorlake.operators.reshape import union_with_label
from sensorlake.plans.gold.views import (
    DEVICE_ALERT_SUMMARY,
    SITE_DAILY_KPIS,
    SITE_HOURLY_HEALTH,
    GoldView,
)

_COLUMN_ALIASES = {
    "hour": "period",
    "date": "period",
    "total_events": "event_count",
    "total_alerts": "alert_count",
}


def preview_view(view: GoldView, df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows in the view's display order, without a full sort."""
    return top_n(df, limit, *view.reading_order())


def build_previews(
    events: DataFrame, devices: DataFrame, sites: DataFrame, limit: int = 10
) -> DataFrame:
    """Union the counts from the hourly, daily and device view previews under a common schema."""
    previews = {}
    for view in (SITE_HOURLY_HEALTH, SITE_DAILY_KPIS, DEVICE_ALERT_SUMMARY):
        df = view.over(events=events, devices=devices, sites=sites)
        previews[view.name] = preview_view(view, df, limit).withColumnsRenamed(
            _COLUMN_ALIASES
        )
    return union_with_label("view_name", previews).select(
        "view_name",
        "position",
        "period",
        "device_id",
        "site_id",
        "event_count",
        "alert_count",
    )
