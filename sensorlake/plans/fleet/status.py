"""Device reporting status and latest state. Duplicate events do not affect these results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    ifnull,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from sensorlake.functions.columns import prevent_filter_pushdown, alias_columns
from sensorlake.functions.times import epoch_seconds, seconds_between
from sensorlake.operators.sessions import aggregate_bucket_spans
from sensorlake.rules import ACTIVE, SILENCE_SECONDS
from sensorlake.schemas import READING_COLUMNS


def latest_state(events: DataFrame) -> DataFrame:
    """Return each device's last known site and readings, and its last event and alert timestamps.

    Each column takes its latest non-null value by event time, with ties broken by lowest value.
    """

    def latest_non_null(column: str) -> Column:
        return F.min(when(isnotnull(column), struct("age", column)))[column].alias(
            column
        )

    return (
        events.filter(isnotnull("device_id"))
        .withColumn("age", prevent_filter_pushdown(-epoch_seconds("event_ts")))
        .groupBy("device_id")
        .agg(
            F.max("event_ts").alias("last_event_ts"),
            *map(latest_non_null, ("site_id", *READING_COLUMNS)),
            F.max(when(col("alert_flag"), col("event_ts"))).alias("last_alert_ts"),
        )
    )


def reporting_gaps(
    events: DataFrame, threshold_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Find each device's reporting gaps longer than ``threshold_seconds``, including ongoing ones.

    No such gap fits inside a time bucket of that length, so only the first and last timestamps of
    each bucket are sorted.
    """
    device_events = events.filter(isnotnull("device_id"))
    spans = aggregate_bucket_spans(
        device_events, ["device_id"], "event_ts", threshold_seconds
    )
    resumed_at = lead("started_at").over(
        Window.partitionBy("device_id").orderBy("started_at")
    )
    max_event_ts = events.agg(F.max("event_ts")).scalar()
    return (
        spans.select(
            "device_id",
            *alias_columns(gap_start=col("ended_at"), resumed_at=resumed_at),
        )
        .withColumn("gap_end", coalesce("resumed_at", max_event_ts))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .withColumn("still_silent", isnull("resumed_at"))
        .filter(col("gap_seconds") > threshold_seconds)
        .drop("resumed_at")
    )


def last_seen(events: DataFrame) -> DataFrame:
    """Return ``last_event_ts`` per device ID, including the null ID. Also supports streaming."""
    return events.groupBy("device_id").agg(F.max("event_ts").alias("last_event_ts"))


def silent_devices(
    last_seen_df: DataFrame,
    devices: DataFrame,
    threshold_seconds: int = SILENCE_SECONDS,
) -> DataFrame:
    """Find active devices that never reported or stopped reporting, given :func:`last_seen` output.

    Inactivity is measured against the latest event across all devices, not wall-clock time.
    """
    max_event_ts = last_seen_df.agg(F.max("last_event_ts")).scalar()
    active_devices = devices.filter(isnotnull("device_id") & (col("status") == ACTIVE))
    return (
        active_devices.select("device_id", "site_id")
        .join(last_seen_df, "device_id", "left")
        .withColumn("silent_seconds", seconds_between("last_event_ts", max_event_ts))
        .filter(isnull("last_event_ts") | (col("silent_seconds") > threshold_seconds))
    )


def fleet_coverage(
    events: DataFrame, devices: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compare each site's registered devices with those that reported on the latest date."""
    latest_date = events.agg(F.max("event_date")).scalar()
    is_reporting = ifnull(col("last_event_ts").cast("date") == latest_date, lit(False))
    is_active = col("status") == ACTIVE
    device_counts = (
        devices.dropna(subset=["device_id", "site_id"])
        .join(last_seen(events), "device_id", "left")
        .withColumn("reported", is_reporting)
        .groupBy("site_id")
        .agg(
            *alias_columns(
                registered_devices=count("*"),
                active_devices=count_if(is_active),
                reporting_devices=count_if("reported"),
                silent_active_devices=count_if(is_active & ~col("reported")),
                never_reported=count_if(isnull("last_event_ts")),
            )
        )
    )
    site_names = sites.filter(isnotnull("site_id")).select("site_id", "site_name")
    return site_names.join(device_counts, "site_id", "full").fillna(0)
