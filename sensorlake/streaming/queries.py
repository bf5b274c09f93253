"""Entry points for the streaming jobs, which read from a directory of raw tables.

Each function returns the job's stored result once it ends. Without a ``target`` it processes all
available data in a new scratch location; with one, it resumes there and may run continuously.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.bronze.landing import file_manifest
from sensorlake.plans.silver.frames import open_telemetry, silver_with_registries
from sensorlake.sources.raw import stream_raw
from sensorlake.sources.scratch import scratch_location
from sensorlake.streaming import boards, feeds, storms, totals, windows
from sensorlake.streaming.runner import StreamTarget

log = logging.getLogger(__name__)

OptionalTarget = StreamTarget | None


def _resolve_target(spark: SparkSession, target: OptionalTarget) -> StreamTarget:
    return target or StreamTarget(scratch_location(spark, "stream"))


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Ingest incoming CSV lines exactly once and return a manifest of the landed files."""
    lines = stream_raw(spark, data_dir, "csv_lines")
    landed_lines = feeds.start_landing(lines, _resolve_target(spark, target)).wait()
    return file_manifest(
        landed_lines, first_line_id=F.min("line_id"), last_line_id=F.max("line_id")
    )


def stream_silver_events(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Stream cleaned events into the silver table, deduplicating across micro-batches."""
    target = _resolve_target(spark, target)
    silver = silver_with_registries(spark, data_dir, target.location)
    job = feeds.start_silver_events(
        stream_raw(spark, data_dir, "sensor_events"), silver, target
    )
    events = job.wait()
    log.info("Dropped %d rows for a bad event_ts", job.read_set_aside().count())
    return events


def stream_critical_alert_feed(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Emit each critical alert once, enriched with site and device details for operators."""
    events = stream_raw(spark, data_dir, "sensor_events")
    telemetry = open_telemetry(spark, data_dir)
    devices = telemetry.devices()
    sites = telemetry.sites()
    return feeds.start_critical_alerts(
        events, devices, sites, _resolve_target(spark, target)
    ).wait()


def stream_site_hourly_health(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Maintain hourly health metrics per site, updating past hours when late events arrive."""
    events = stream_raw(spark, data_dir, "sensor_events")
    return totals.start_hourly_health(events, _resolve_target(spark, target)).wait()


def stream_site_alert_windows(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Count events and alerts per site in 24-hour windows sliding hourly; quarantine late rows."""
    events = stream_raw(spark, data_dir, "sensor_events")
    return windows.start_sliding_day_counts(
        events, _resolve_target(spark, target)
    ).wait()


def stream_device_alert_totals(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Maintain running event and alert totals per device, and rank the top five by alerts."""
    events = stream_raw(spark, data_dir, "sensor_events")
    return totals.start_device_totals(events, _resolve_target(spark, target)).wait()


def stream_abnormal_activity(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Maintain anomaly levels per site, recomputed as events arrive and the day advances."""
    events = stream_raw(spark, data_dir, "sensor_events")
    return boards.start_anomaly_board(events, _resolve_target(spark, target)).wait()


def stream_silent_devices(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Track active devices that have sent no events for more than 24 hours."""
    events = stream_raw(spark, data_dir, "sensor_events")
    devices = open_telemetry(spark, data_dir).devices()
    return boards.start_silence_monitor(
        events, devices, _resolve_target(spark, target)
    ).wait()


def stream_device_upsert(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Upsert registry updates as they arrive. A late update never overwrites a newer one."""
    updates = stream_raw(spark, data_dir, "device_updates")
    devices = open_telemetry(spark, data_dir).devices()
    current_devices = boards.start_device_upsert(
        updates, devices, _resolve_target(spark, target)
    ).wait()
    return current_devices.drop("device_type", "install_date", "action")


def stream_site_alert_storms(
    spark: SparkSession, data_dir: str, target: OptionalTarget = None
) -> DataFrame:
    """Track critical alert storms per site, merging two when a late alert bridges their gap."""
    events = stream_raw(spark, data_dir, "sensor_events")
    return storms.start_storms(events, _resolve_target(spark, target)).wait()
