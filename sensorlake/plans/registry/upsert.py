"""Maintain the current record for each device by upserting updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when

from sensorlake.operators.dedup import keep_last
from sensorlake.operators.reshape import union_all
from sensorlake.plans.silver.registries import clean_devices, standardise_devices
from sensorlake.schemas import BIGINT, SILVER_DEVICES, STRING, TIMESTAMP_NTZ, schema
from sensorlake.sources.snapshots import LoggedTable

CURRENT_DEVICES = schema(
    SILVER_DEVICES, update_no=BIGINT, updated_at=TIMESTAMP_NTZ, action=STRING
)


def _to_baseline_rows(devices: DataFrame) -> DataFrame:
    return devices.filter(isnotnull("device_id")).withColumn("action", lit("kept"))


def _get_latest_records(candidates: DataFrame) -> DataFrame:
    """Return the latest record per device from its baseline row and updates, in any input order.

    Each row carries its update's timestamp and number, so a late or duplicate update never
    overwrites a newer one. ``action`` describes the row relative to the baseline registry:
    ``kept``, ``updated`` or ``inserted``.
    """
    latest = keep_last(
        candidates.filter(isnotnull("device_id")),
        ["device_id"],
        ["updated_at", "update_no"],
        was_registered=bool_or(col("action") != "inserted"),
    )
    action = (
        when(isnull("updated_at"), "kept")
        .when(col("was_registered"), "updated")
        .otherwise("inserted")
    )
    return latest.withColumn("action", action).select(*CURRENT_DEVICES.names)


def current_devices(raw_devices: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Return one cleaned row per device with all updates applied."""
    baseline = _to_baseline_rows(clean_devices(raw_devices))
    return _get_latest_records(union_all([baseline, standardise_devices(raw_updates)]))


class CurrentDevices:
    """The persisted device table. Each upsert is atomic and writes only the incoming updates."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = LoggedTable(spark, location, CURRENT_DEVICES, _get_latest_records)

    def read(self) -> DataFrame:
        """Return the current record for each device."""
        return self._table.read()

    def start_from(self, devices: DataFrame) -> None:
        """Seed the table with the silver devices, unless it is already initialised."""
        if not self._table.version():
            self._table.publish(union_all([self.read(), _to_baseline_rows(devices)]))

    def upsert(self, updates: DataFrame) -> None:
        """Merge updates into the table. Idempotent: replaying the same updates changes no rows."""
        self._table.apply(updates.withColumn("action", lit(None)))
