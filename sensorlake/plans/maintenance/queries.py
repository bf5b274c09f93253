"""Run the maintenance jobs on a directory of raw tables, writing to a fresh scratch location.

Jobs that modify an existing table run on a copy of the directory's ``stored_events``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from sensorlake.plans.gold.catalog import scratch_database
from sensorlake.plans.maintenance.compaction import compact, summarise_by_date
from sensorlake.plans.maintenance.incremental_gold import IncrementalDailyCounts
from sensorlake.plans.maintenance.incremental_silver import IncrementalSilver
from sensorlake.plans.maintenance.partitioning import (
    partition_inventory,
    write_hourly_partitions,
)
from sensorlake.plans.maintenance.restatement import restate_status
from sensorlake.plans.maintenance.retention import TieredEvents
from sensorlake.plans.maintenance.upkeep import run_maintenance
from sensorlake.plans.registry.upsert import current_devices
from sensorlake.plans.silver.events import clean_events
from sensorlake.plans.silver.frames import silver_with_registries
from sensorlake.plans.silver.layer import BY_DATE
from sensorlake.plans.silver.registries import clean_devices
from sensorlake.schemas import SILVER_EVENTS
from sensorlake.sources.raw import read_raw
from sensorlake.sources.scratch import materialise, scratch_location
from sensorlake.sources.tables import Table


def _load_history_then_last_day(
    spark: SparkSession,
    data_dir: str,
    loader_cls: type[IncrementalSilver | IncrementalDailyCounts],
) -> DataFrame:
    events = read_raw(spark, data_dir, "sensor_events")
    loader = loader_cls(
        silver_with_registries(spark, data_dir, scratch_location(spark, "silver"))
    )
    day_before_last = events.agg(F.max("received_at").cast("date") - 1).first()[0]
    loader.load(events, through=day_before_last)
    loader.load(events)
    return loader.read()


def _scratch_event_table(spark: SparkSession) -> Table:
    return Table(
        spark, scratch_location(spark, "stored-events"), SILVER_EVENTS, BY_DATE
    )


def _copy_stored_events(spark: SparkSession, data_dir: str) -> Table:
    table = _scratch_event_table(spark)
    table.overwrite(read_raw(spark, data_dir, "stored_events"))
    return table


def _copy_stored_files(spark: SparkSession, data_dir: str) -> Table:
    """Copy the stored events with their streaming file layout: one file per date and batch."""
    events = read_raw(spark, data_dir, "stored_events")
    table = _scratch_event_table(spark)
    task_id = (
        row_number().over(Window.partitionBy("event_date").orderBy("batch_no")) - 1
    )
    file_tasks = (
        events.select("event_date", "batch_no").distinct().withColumn("task", task_id)
    )
    file_tasks = materialise(file_tasks, "files")
    num_tasks = (file_tasks.agg(F.max("task")).first()[0] or 0) + 1
    repartitioned = events.join(file_tasks, ["event_date", "batch_no"]).repartitionById(
        num_tasks, "task"
    )
    replace(table, presorted=True).overwrite(repartitioned)
    return table


def silver_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery backlog, then the latest delivery, and return the event table."""
    return _load_history_then_last_day(spark, data_dir, IncrementalSilver)


def gold_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery backlog, then the latest delivery, and return the daily site counts."""
    return _load_history_then_last_day(spark, data_dir, IncrementalDailyCounts)


def silver_events_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the silver events by date and hour and return statistics for each partition."""
    devices = clean_devices(read_raw(spark, data_dir, "devices"))
    events = clean_events(read_raw(spark, data_dir, "sensor_events"), devices)
    stored = write_hourly_partitions(
        events, scratch_location(spark, "silver"), scratch_database()
    )
    return partition_inventory(stored)


def warehouse_upkeep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily view snapshots after a build, daily loads, stream and backfill of one table."""
    snapshots = run_maintenance(
        spark, data_dir, scratch_location(spark, "lake"), scratch_database()
    )
    # Each writer imputes missing battery readings differently, so the means aren't comparable.
    return snapshots.drop("region", "site_category", "avg_battery_pct")


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored events and return file, row and alert counts for each date."""
    table = _copy_stored_files(spark, data_dir)
    files_before = compact(table)
    return files_before.join(summarise_by_date(table), "event_date")


def silver_status_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored events' inactive flags from current device status and count the changes."""
    registry_inputs = (
        read_raw(spark, data_dir, name) for name in ("devices", "device_updates")
    )
    return restate_status(
        _copy_stored_events(spark, data_dir), current_devices(*registry_inputs)
    )


def silver_retention(
    spark: SparkSession, data_dir: str, keep_days: int = 7
) -> DataFrame:
    """Archive all but the last ``keep_days`` days and return daily site metrics for both tiers."""
    tiers = TieredEvents(
        _copy_stored_events(spark, data_dir), scratch_location(spark, "archive")
    )
    tiers.expire(keep_days)
    return tiers.site_days()
