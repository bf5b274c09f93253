"""The stored silver tables and the job that builds them.

There is one event table. A full build overwrites it; daily loads, streams and backfills add to it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.operators.reshape import union_with_label
from sensorlake.plans.silver.counters import (
    event_counters,
    log_counters,
    registry_counters,
)
from sensorlake.plans.silver.events import clean_events, flag_inactive
from sensorlake.plans.silver.registries import clean_devices, clean_sites
from sensorlake.rules import DEFAULT_LIMITS, ReadingLimits
from sensorlake.schemas import (
    BIGINT,
    EVENT_AUDIT_FIELDS,
    LOAD_TIME,
    LOADED_AT,
    LOADED_BY,
    STRING,
    schema,
)
from sensorlake.session import run_concurrently
from sensorlake.sources.filesystem import exists
from sensorlake.sources.raw import read_raw_entities
from sensorlake.sources.tables import Table

BY_DATE = ("event_date",)


@dataclass(frozen=True)
class SilverLayer:
    """The silver tables under one location."""

    spark: SparkSession
    location: str
    event_partitions: tuple[str, ...] = BY_DATE

    def is_built(self) -> bool:
        """Check whether all three tables have a ``_SUCCESS`` marker from a completed write."""
        return all(
            exists(self.spark, f"{table.location}/_SUCCESS")
            for table in self.tables.values()
        )

    @property
    def sites(self) -> Table:
        """The site table, with one row per site."""
        return self.tables["silver_sites"]

    @property
    def devices(self) -> Table:
        """The device table, with one row per device."""
        return self.tables["silver_devices"]

    @property
    def events(self) -> Table:
        """The event table, with one row per event."""
        return self.tables["silver_sensor_events"]

    @property
    def tables(self) -> dict[str, Table]:
        """The three data tables, keyed by name."""
        table_specs: dict[str, tuple[StructType, tuple[str, ...]]] = {
            "silver_sites": (schema(schemas.SILVER_SITES, LOAD_TIME), ()),
            "silver_devices": (schema(schemas.SILVER_DEVICES, LOAD_TIME), ()),
            "silver_sensor_events": (schemas.STORED_EVENTS, self.event_partitions),
        }
        return {
            name: Table(self.spark, f"{self.location}/{name}", *spec)
            for name, spec in table_specs.items()
        }

    @property
    def counters(self) -> Table:
        """The table that counts the rows read, removed and repaired by the last load."""
        counters_schema = schema(entity=STRING, metric=STRING, value=BIGINT)
        return Table(self.spark, f"{self.location}/load_counters", counters_schema)

    def open_for_events(self) -> Table:
        """Return the event table, ready for incremental loads. Missing tables are created empty.

        Raises on a schema mismatch, and completes any interrupted write before returning.
        """
        self.events.require_schema()
        for table in self.tables.values():
            if not table.exists():
                table.clear()
        self.events.recover()
        return self.events

    def as_stored(self, events: DataFrame, loaded_by: str) -> DataFrame:
        """Add audit columns and the inactive flag, from this layer's devices, to repaired events."""
        return _with_audit_columns(
            flag_inactive(events, self.devices.read()), loaded_by
        )


def _with_audit_columns(df: DataFrame, loaded_by: str) -> DataFrame:
    missing_columns = {
        name: lit(None) for name in EVENT_AUDIT_FIELDS.names if name not in df.columns
    }
    return df.withColumns(
        missing_columns | {LOADED_AT: current_timestamp(), LOADED_BY: lit(loaded_by)}
    )


def read_without_audit_columns(table: Table) -> DataFrame:
    """Read a silver table and drop its audit columns."""
    return table.read().drop(*EVENT_AUDIT_FIELDS.names)


def store(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a silver table, adding audit columns, and return the stored rows without them."""
    table.overwrite(_with_audit_columns(df, "build"))
    return read_without_audit_columns(table)


def write_silver(
    raw: Mapping[str, DataFrame],
    silver: SilverLayer,
    limits: ReadingLimits = DEFAULT_LIMITS,
) -> None:
    """Clean each entity's raw rows and overwrite the three silver tables."""

    def write_sites() -> None:
        store(silver.sites, clean_sites(raw["site_master"]))

    def write_devices_then_events() -> None:
        devices = store(silver.devices, clean_devices(raw["devices"]))
        store(silver.events, clean_events(raw["sensor_events"], devices, limits))

    run_concurrently(silver.spark, [write_sites, write_devices_then_events])


def record_counters(raw: Mapping[str, DataFrame], silver: SilverLayer) -> DataFrame:
    """Write, log and return the counts of rows read, removed and repaired when loading ``raw``."""
    counters_by_entity = {
        "site_master": registry_counters(raw["site_master"], silver.sites.read()),
        "devices": registry_counters(raw["devices"], silver.devices.read()),
        "sensor_events": event_counters(raw["sensor_events"], silver.events.read()),
    }
    silver.counters.overwrite(union_with_label("entity", counters_by_entity))
    counters = silver.counters.read()
    log_counters(counters)
    return counters


def build_silver(
    spark: SparkSession,
    data_dir: str,
    silver_location: str,
    limits: ReadingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build the silver layer from the typed raw tables in ``data_dir``; return the load counters."""
    raw = read_raw_entities(spark, data_dir)
    silver = SilverLayer(spark, silver_location)
    write_silver(raw, silver, limits)
    return record_counters(raw, silver)
