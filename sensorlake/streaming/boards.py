"""Streaming jobs that maintain current state: site anomalies, silent devices and the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col

from sensorlake.functions.columns import alias_columns, row_hash
from sensorlake.plans.alerts.anomalies import (
    daily_alert_counts,
    latest_day_anomaly_levels,
)
from sensorlake.plans.fleet.status import last_seen, silent_devices
from sensorlake.plans.registry.upsert import CurrentDevices
from sensorlake.plans.silver.events import parse_event_timestamps
from sensorlake.plans.silver.registries import standardise_devices
from sensorlake.sources.snapshots import LoggedTable, SnapshotTable, latest_by
from sensorlake.sources.tables import empty_dataframe
from sensorlake.streaming.feeds import event_stream
from sensorlake.streaming.runner import StreamJob, StreamTarget


def _checksum(df: DataFrame) -> int | None:
    return df.agg(bit_xor(row_hash(*df.columns))).first()[0]


def _site_anomaly_levels(daily_counts: DataFrame) -> DataFrame:
    levels_df = latest_day_anomaly_levels(
        daily_counts, "site_id", daily_counts.agg(F.max("date")).scalar()
    )
    count_cols = alias_columns(
        alerts_last_24h=col("alerts"), critical_alerts_last_24h=col("critical")
    )
    return levels_df.select("site_id", "date", *count_cols, "anomaly_level")


def start_anomaly_board(raw_events: DataFrame, target: StreamTarget) -> StreamJob:
    """Maintain the anomaly level of every site that has events on the stream's latest date.

    Any event can advance that date and change every row, so each micro-batch rewrites the table.
    """
    spark = raw_events.sparkSession
    daily_counts = daily_alert_counts(event_stream(raw_events), "site_id")
    output_schema = _site_anomaly_levels(
        empty_dataframe(spark, daily_counts.schema)
    ).schema
    table = SnapshotTable(spark, f"{target.location}/anomaly_board", output_schema)
    query = target.on_changes(
        daily_counts,
        table.location,
        lambda batch_df: table.publish(_site_anomaly_levels(batch_df)),
        "complete",
    )
    return StreamJob([query], table.read)


def start_silence_monitor(
    raw_events: DataFrame, devices: DataFrame, target: StreamTarget
) -> StreamJob:
    """Track active devices that are silent. Duplicates have no effect, so deduplication is skipped.

    Any event can extend every silence duration, so the result is computed on read from the monitored
    devices and their last-seen timestamps. A micro-batch writes timestamps only for its own devices.
    """
    spark = raw_events.sparkSession
    last_seen_df = last_seen(parse_event_timestamps(raw_events))
    location = f"{target.location}/silent_devices"
    devices_table = SnapshotTable(spark, f"{location}/watched", devices.schema)
    last_seen_table = LoggedTable(
        spark, f"{location}/last_seen", last_seen_df.schema, latest_by("device_id")
    )
    if not devices_table.version() or _checksum(devices_table.read()) != _checksum(
        devices
    ):
        devices_table.publish(devices)
    query = target.on_changes(last_seen_df, location, last_seen_table.apply)
    return StreamJob(
        [query], lambda: silent_devices(last_seen_table.read(), devices_table.read())
    )


def start_device_upsert(
    raw_updates: DataFrame, devices: DataFrame, target: StreamTarget
) -> StreamJob:
    """Upsert registry updates into the current device table, initialised from ``devices``."""
    location = f"{target.location}/current_devices"
    current_devices = CurrentDevices(raw_updates.sparkSession, location)
    current_devices.start_from(devices)
    query = target.on_changes(
        standardise_devices(raw_updates), location, current_devices.upsert
    )
    return StreamJob([query], current_devices.read)
