"""Entry points that run the registry jobs on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.registry.firmware import firmware_changes
from sensorlake.plans.registry.history import (
    DEVICE_HISTORY,
    events_by_status,
    validity_periods,
)
from sensorlake.plans.registry.upsert import CurrentDevices
from sensorlake.plans.silver.frames import open_telemetry
from sensorlake.plans.silver.registries import standardise_devices
from sensorlake.sources.raw import read_raw
from sensorlake.sources.scratch import scratch_location
from sensorlake.sources.tables import Table


def _read_device_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardise_devices(read_raw(spark, data_dir, "device_updates"))


def device_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver devices, upsert the updates and return the resulting table."""
    registry = CurrentDevices(spark, scratch_location(spark, "devices"))
    registry.start_from(open_telemetry(spark, data_dir).devices())
    registry.upsert(_read_device_updates(spark, data_dir))
    return registry.read().drop("update_no")


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each device's SCD Type 2 history of site, firmware and status."""
    devices = open_telemetry(spark, data_dir).devices()
    history = Table(spark, scratch_location(spark, "device-history"), DEVICE_HISTORY)
    history.overwrite(validity_periods(devices, _read_device_updates(spark, data_dir)))
    return history.read()


def events_by_status_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's events by its status at event time."""
    telemetry = open_telemetry(spark, data_dir)
    return events_by_status(
        telemetry.events(), telemetry.devices(), _read_device_updates(spark, data_dir)
    )


def firmware_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare critical alert rates before and after each firmware version transition."""
    telemetry = open_telemetry(spark, data_dir)
    return firmware_changes(
        telemetry.events(), telemetry.devices(), _read_device_updates(spark, data_dir)
    )
