"""Grouping of related alerts, so that each problem is counted once.

Alerts are identified by their cleaned type here, regardless of their alert flag.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    isnotnull,
    monotonically_increasing_id,
    struct,
    when,
)

from sensorlake.functions.alerts import is_critical, is_offline_alert
from sensorlake.functions.columns import alias_columns
from sensorlake.functions.times import seconds_between
from sensorlake.operators.components import connected_components
from sensorlake.operators.joins import lookup
from sensorlake.operators.sessions import (
    label_sessions,
    sessionize,
    aggregate_bucket_spans,
)
from sensorlake.operators.timelines import last_non_null_before
from sensorlake.sources.scratch import materialise


def episodes(events: DataFrame, gap: int = 1_800) -> DataFrame:
    """Sessionize alerts by device and type, with at most ``gap`` seconds between consecutive alerts."""
    keys = ["device_id", "alert_type"]
    return (
        sessionize(events.dropna(subset=keys), keys, "event_ts", gap)
        .withColumnRenamed("events", "alert_count")
        .withColumn("duration_seconds", seconds_between("started_at", "ended_at"))
    )


def outages(events: DataFrame) -> DataFrame:
    """Return one row per outage, from a device's first offline alert until it next reports normally.

    Offline alerts belong to the same outage if they share a recovery time: the next timestamp with
    no offline alert. This is resolved within each day first. Only a day's unresolved outage and its
    first normal timestamp are processed across days.
    """
    counts_by_timestamp = (
        events.filter(isnotnull("device_id"))
        .groupBy("device_id", "event_date", "event_ts")
        .agg(count_if(is_offline_alert()).alias("offline_alerts"))
    )
    ts = col("event_ts")
    is_offline = col("offline_alerts") > 0
    day_window = Window.partitionBy("device_id", "event_date")
    outage_aggs = alias_columns(
        offline_at=F.min("offline_at"), offline_alerts=F.sum("offline_alerts")
    )
    daily_segments = (
        counts_by_timestamp.withColumn("offline_at", when(is_offline, ts))
        .withColumn(
            "recovered_at",
            F.min(when(~is_offline, ts)).over(day_window.orderBy(ts.desc())),
        )
        .withColumn("first_normal", F.min("recovered_at").over(day_window))
        .filter(is_offline | (ts == col("first_normal")))
        .groupBy("device_id", "event_date", "first_normal", "recovered_at")
        .agg(*outage_aggs)
    )
    # Intraday segments are final and stay partitioned by date; the rest share one partition per device.
    partition_key = when(col("recovered_at") > col("first_normal"), col("event_date"))
    reverse_window = Window.partitionBy("device_id", "lane").orderBy(
        desc("event_date"), desc_nulls_first("recovered_at")
    )
    recovered_at = coalesce(
        "recovered_at", last_non_null_before("recovered_at", reverse_window)
    )
    return (
        daily_segments.withColumn("lane", partition_key)
        .withColumn("recovered_at", recovered_at)
        .filter(is_offline)
        .groupBy("device_id", "lane", "recovered_at")
        .agg(*outage_aggs)
        .select("device_id", "offline_at", "offline_alerts", "recovered_at")
        .withColumn("outage_seconds", seconds_between("offline_at", "recovered_at"))
    )


def group_into_incidents(
    events: DataFrame, device_gap: int = 3_600, site_gap: int = 300
) -> DataFrame:
    """Group critical alerts into incidents using connected components.

    Two alerts are connected if they share a device and occur within ``device_gap`` seconds, or
    share a site and type and occur within ``site_gap``. Pairwise edges are never enumerated: each
    rule groups the alerts into sessions, and sessions that share an alert are merged.
    """
    alerts = events.filter(is_critical() & isnotnull("device_id"))
    keys = ["device_id", "site_id", "alert_type"]
    bucket_seconds = math.gcd(device_gap, site_gap)
    spans = aggregate_bucket_spans(alerts, keys, "event_ts", bucket_seconds)
    spans = materialise(
        spans.withColumn("span", monotonically_increasing_id()), "alert-spans"
    )

    # Sessions are labelled with a span ID, so device and site sessions are nodes of the same graph.
    spans = label_sessions(spans, ["device_id"], device_gap, "span", "node")
    spans = label_sessions(
        spans, ["site_id", "alert_type"], site_gap, "span", "site_node"
    )
    spans = materialise(spans, "alert-sessions")
    return (
        lookup(spans, connected_components(spans, "node", "site_node"), ["node"])
        .groupBy(coalesce("component", "node").alias("incident"))
        .agg(
            *alias_columns(
                first_device_id=F.min(struct("started_at", "device_id"))["device_id"],
                started_at=F.min("started_at"),
                ended_at=F.max("ended_at"),
                alert_count=F.sum("events"),
                device_count=count_distinct("device_id"),
                site_count=count_distinct("site_id"),
            )
        )
        .drop("incident")
    )
