"""Entry points that clean a directory of raw tables and write to a new scratch location."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.reshape import union_with_label
from sensorlake.plans.bronze.landing import land
from sensorlake.plans.silver.battery import battery_fill_values, measure_cardinality
from sensorlake.plans.silver.counters import log_counters, registry_counters
from sensorlake.plans.silver.events import clean_events, distinct_events
from sensorlake.plans.silver.from_files import build_silver_from_files
from sensorlake.plans.silver.layer import (
    SilverLayer,
    build_silver,
    read_without_audit_columns,
    store,
)
from sensorlake.plans.silver.registries import clean_devices, clean_sites
from sensorlake.sources.raw import read_raw
from sensorlake.sources.scratch import scratch_location


def _create_scratch_layer(spark: SparkSession) -> SilverLayer:
    return SilverLayer(spark, scratch_location(spark, "silver"))


def silver_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one standardised row per site, keeping its first record in the source file."""
    raw = read_raw(spark, data_dir, "site_master")
    sites = store(_create_scratch_layer(spark).sites, clean_sites(raw))
    log_counters(
        union_with_label("entity", {"site_master": registry_counters(raw, sites)})
    )
    return sites


def silver_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one standardised row per device, keeping its last record in the source file."""
    raw = read_raw(spark, data_dir, "devices")
    devices = store(_create_scratch_layer(spark).devices, clean_devices(raw))
    log_counters(
        union_with_label("entity", {"devices": registry_counters(raw, devices)})
    )
    return devices


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated events with repaired readings and quality flags."""
    devices = clean_devices(read_raw(spark, data_dir, "devices"))
    events = clean_events(read_raw(spark, data_dir, "sensor_events"), devices)
    return store(_create_scratch_layer(spark).events, events)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three silver tables and return the counts of rows read, removed and repaired."""
    return build_silver(spark, data_dir, scratch_location(spark, "silver"))


def csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV delivery, build the silver tables from it and return the stored events."""
    bronze_location = scratch_location(spark, "bronze")
    silver = _create_scratch_layer(spark)
    land(read_raw(spark, data_dir, "csv_lines"), bronze_location)
    build_silver_from_files(spark, f"{bronze_location}/raw", silver.location)
    return read_without_audit_columns(silver.events)


def site_battery_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's battery fill value and its source (site or global median)."""
    raw = read_raw(spark, data_dir, "sensor_events")
    return battery_fill_values(distinct_events(raw), measure_cardinality(raw))
