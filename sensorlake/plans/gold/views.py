"""Definitions of the four gold views.

A catalog stores a view as SQL text, so each view is defined once in SQL and the DataFrame
functions run the same query. Events are aggregated before joining to a registry, so the joins see
one row per group and a high-volume site or device cannot cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from sensorlake.functions.alerts import (
    IS_CRITICAL_SQL,
    alert_spike_sql,
    anomaly_level_sql,
)
from sensorlake.functions.numbers import round_half_away_sql, rounded_mean_sql
from sensorlake.rules import ALERT_TYPES

# Built from the date and hour columns because date_trunc depends on the session time zone.
HOUR_SQL = "timestampadd(HOUR, event_hour, CAST(event_date AS TIMESTAMP_NTZ))"
BATTERY_MEAN_SQL = rounded_mean_sql("battery_pct")

HOURLY_MEASURES = (
    "count(*) AS event_count",
    "count_if(alert_flag) AS alert_count",
    f"{rounded_mean_sql('temperature_c')} AS avg_temperature_c",
    f"{BATTERY_MEAN_SQL} AS avg_battery_pct",
    f"{rounded_mean_sql('signal_strength')} AS avg_signal_strength_dbm",
)

DEVICE_COUNTS = (
    "count(*) AS total_events",
    "count_if(alert_flag) AS total_alerts",
    *(
        f"count_if(alert_type = '{alert_type}') AS {alert_type}_alerts"
        for alert_type in ALERT_TYPES
    ),
)

DAILY_COUNTS = (
    "count(*) AS total_events",
    "count(DISTINCT device_id) AS unique_devices_reporting",
    "count_if(alert_flag) AS total_alerts",
    f"count_if({IS_CRITICAL_SQL}) AS critical_alerts",
)


@dataclass(frozen=True)
class GoldView:
    """A view's name and SQL query, with ``{placeholders}`` for its inputs."""

    name: str
    query: str
    descending: tuple[str, ...]
    ids: tuple[str, ...]
    event_column: str

    def over(self, **inputs: DataFrame) -> DataFrame:
        """Run the view's query on the given inputs and return the unsorted result."""
        spark = next(iter(inputs.values())).sparkSession
        return spark.sql(self.query, **inputs)

    def reading_order(self) -> list[Column]:
        """Return the display sort order. IDs break ties, which also reduces skew in the sort."""
        return [*map(desc, self.descending), *map(asc_nulls_last, self.ids)]

    def offer(self, df: DataFrame) -> DataFrame:
        """Register ``df`` as a temp view under this view's name and return it in display order.

        The temp view stays unsorted, since only the final consumer should pay for a sort.
        """
        df.createOrReplaceTempView(self.name)
        return df.orderBy(*self.reading_order())


SITE_HOURLY_HEALTH = GoldView(
    name="vw_site_hourly_health",
    query=f"""
        WITH site_hours AS (
            SELECT {HOUR_SQL} AS hour, site_id, {", ".join(HOURLY_MEASURES)}
            FROM {{events}}
            GROUP BY event_date, event_hour, site_id
        )
        SELECT hour, site_id, site_name, city, region, site_category,
               site_hours.* EXCEPT (hour, site_id)
        FROM site_hours LEFT JOIN {{sites}} USING (site_id)""",
    descending=("hour", "event_count"),
    ids=("site_id",),
    event_column="event_count",
)

DEVICE_ALERT_SUMMARY = GoldView(
    name="vw_device_alert_summary",
    query=f"""
        WITH device_sites AS (
            SELECT device_id, site_id, {", ".join(DEVICE_COUNTS)},
                   {rounded_mean_sql("temperature_c")} AS avg_temperature_c,
                   {BATTERY_MEAN_SQL} AS avg_battery_pct
            FROM {{events}}
            GROUP BY device_id, site_id
        ), registry AS (
            SELECT device_id, device_type, firmware_version, status AS device_status
            FROM {{devices}}
        )
        SELECT device_id, site_id, device_type, firmware_version, device_status,
               device_sites.* EXCEPT (device_id, site_id)
        FROM device_sites LEFT JOIN registry USING (device_id)""",
    descending=("total_alerts",),
    ids=("device_id", "site_id"),
    event_column="total_events",
)

SITE_DAILY_KPIS = GoldView(
    name="vw_site_daily_kpis",
    query=f"""
        WITH site_days AS (
            SELECT event_date AS date, site_id, {", ".join(DAILY_COUNTS)},
                   {rounded_mean_sql("signal_strength")} AS avg_signal_strength_dbm,
                   {rounded_mean_sql("temperature_c")} AS avg_temperature_c,
                   {BATTERY_MEAN_SQL} AS avg_battery_pct
            FROM {{events}}
            GROUP BY event_date, site_id
        )
        SELECT date, site_id, site_name, region, site_category, site_days.* EXCEPT (date, site_id)
        FROM site_days LEFT JOIN {{sites}} USING (site_id)""",
    descending=("date", "total_events"),
    ids=("site_id",),
    event_column="total_events",
)

_SPIKE = alert_spike_sql("latest.total_alerts", alert_sum="alert_sum", days="days")
_LEVEL = anomaly_level_sql(
    "latest.total_alerts",
    "latest.critical_alerts",
    alert_sum="alert_sum",
    critical_sum="critical_sum",
    days="days",
)

# Events with a null site_id don't represent a single site, so they get no baseline (days is null).
ABNORMAL_ACTIVITY = GoldView(
    name="vw_abnormal_activity_24h",
    query=f"""
        WITH site_history AS (
            SELECT site_id,
                   max(date) AS last_date,
                   max_by(
                       struct(site_name, total_events, total_alerts, critical_alerts,
                              avg_battery_pct),
                       date
                   ) AS latest,
                   nullif(count(site_id), 0) AS days,
                   sum(total_events) AS event_sum,
                   sum(total_alerts) AS alert_sum,
                   sum(critical_alerts) AS critical_sum
            FROM {{daily}}
            GROUP BY site_id
        )
        SELECT site_id,
               latest.site_name AS site_name,
               latest.total_events AS events_last_24h,
               latest.total_alerts AS alerts_last_24h,
               latest.critical_alerts AS critical_alerts_last_24h,
               {round_half_away_sql("event_sum / days", 1)} AS avg_daily_events_7d,
               {round_half_away_sql("alert_sum / days", 1)} AS avg_daily_alerts_7d,
               {round_half_away_sql(_SPIKE, 1)} AS alert_spike_pct,
               latest.avg_battery_pct AS avg_battery_last_24h,
               {_LEVEL} AS anomaly_level
        FROM site_history
        WHERE last_date = (SELECT max(last_date) FROM site_history)""",
    descending=("alert_spike_pct",),
    ids=("site_id",),
    event_column="events_last_24h",
)

# Listed in dependency order: the last view reads the daily view.
GOLD_VIEWS = (
    SITE_HOURLY_HEALTH,
    DEVICE_ALERT_SUMMARY,
    SITE_DAILY_KPIS,
    ABNORMAL_ACTIVITY,
)


def site_hourly_health(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Return event counts, alert counts and mean readings per hour and site."""
    return SITE_HOURLY_HEALTH.over(events=events, sites=sites)


def device_alert_summary(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return event counts, alert counts by type and mean readings per device and reporting site."""
    return DEVICE_ALERT_SUMMARY.over(events=events, devices=devices)


def site_daily_kpis(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Return event, device, alert and critical alert counts and mean readings per day and site."""
    return SITE_DAILY_KPIS.over(events=events, sites=sites)


def abnormal_activity(daily_kpis: DataFrame) -> DataFrame:
    """Assign an anomaly level to each site that reported on the latest date in the daily view.

    The ``last_24h`` columns cover that calendar date. The ``7d`` baselines are means over all
    days on which the site reported, including the latest.
    """
    return ABNORMAL_ACTIVITY.over(daily=daily_kpis)
