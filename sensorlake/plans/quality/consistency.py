"""Registry consistency checks and repair metrics for cleaned events.

The registry checks match few events and select them with a semi or anti join. If the registry is
small enough to broadcast, Spark pushes that join down to the scan, before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit

from sensorlake.functions.columns import alias_columns
from sensorlake.functions.numbers import is_out_of_range, is_in_range
from sensorlake.operators.joins import lookup
from sensorlake.plans.silver.events import flag_inactive
from sensorlake.plans.silver.registries import inactive_devices
from sensorlake.rules import DEFAULT_LIMITS, ReadingLimits


def inactive_activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Summarise the events sent by devices whose registry status is not active."""
    activity = events.groupBy("device_id").agg(
        *alias_columns(
            event_count=count("*"),
            alert_count=count_if("alert_flag"),
            first_event_ts=F.min("event_ts"),
            last_event_ts=F.max("event_ts"),
        )
    )
    inactive = inactive_devices(devices).select("device_id", "site_id", "status")
    return inactive.join(activity.join(inactive, "device_id", "semi"), "device_id")


def registry_mismatches(
    events: DataFrame, devices: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the (device, site) pairs in the events that don't match the registries."""
    pairs = events.groupBy("device_id", "site_id").agg(count("*").alias("event_count"))
    valid_pairs = devices.join(sites, "site_id", "semi")
    pairs = pairs.join(valid_pairs, ["device_id", "site_id"], "anti")
    known_devices = devices.select(
        "device_id",
        *alias_columns(registry_site_id=col("site_id"), unknown_device=lit(False)),
    )
    known_sites = sites.select("site_id", lit(False).alias("unknown_site"))
    flag_defaults = {"unknown_device": True, "unknown_site": True, "wrong_site": False}
    return (
        lookup(pairs.join(known_devices, "device_id", "left"), known_sites, ["site_id"])
        .withColumn("wrong_site", col("site_id") != col("registry_site_id"))
        .fillna(flag_defaults)
        .filter(greatest(*flag_defaults))
        .select(
            "device_id", "site_id", "registry_site_id", *flag_defaults, "event_count"
        )
    )


def daily_repairs(
    unrepaired_events: DataFrame,
    devices: DataFrame,
    limits: ReadingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute event counts by repair type and the fraction of clean events, per date and site.

    Expects deduplicated events before repair, because clipped temperatures are not flagged.
    """
    checks = {
        "battery_imputed": isnull("battery_pct"),
        "signal_invalid": ~is_in_range(col("signal_strength"), limits.signal_strength),
        "temperature_clipped": is_out_of_range(
            col("temperature_c"), limits.temperature_c
        ),
        "inactive_device_events": col("device_is_inactive"),
    }
    return (
        flag_inactive(unrepaired_events, devices)
        .groupBy(col("event_ts").cast("date").alias("event_date"), "site_id")
        .agg(
            count("*").alias("event_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
            count_if(~greatest(*checks.values())).alias("clean_events"),
        )
        .withColumn("clean_share", col("clean_events") / col("event_count"))
    )
