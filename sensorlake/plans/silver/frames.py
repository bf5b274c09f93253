"""Cleaned input DataFrames for reports.

Deduplication shuffles every event, which dominates the cost of any report on raw tables. A report
that reads a stored silver layer skips that shuffle and scans only the columns it needs. Both
sources give the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from sensorlake.plans.silver import events, registries
from sensorlake.plans.silver.battery import fill_totals, measure_cardinality
from sensorlake.plans.silver.layer import (
    BY_DATE,
    SilverLayer,
    read_without_audit_columns,
    store,
    write_silver,
)
from sensorlake.sources.filesystem import exists
from sensorlake.sources.raw import read_raw, read_raw_entities
from sensorlake.sources.scratch import scratch_location


@dataclass(frozen=True)
class RawTelemetry:
    """Reader for the raw tables in ``data_dir`` that applies only the cleaning a report needs."""

    spark: SparkSession
    data_dir: str

    def sites(self) -> DataFrame:
        """Return the silver sites."""
        return registries.clean_sites(self._raw("site_master"))

    def devices(self) -> DataFrame:
        """Return the silver devices."""
        return registries.clean_devices(self._raw("devices"))

    def copies(self) -> DataFrame:
        """Return repaired events with duplicates. Avoids a shuffle when duplicates don't matter."""
        return events.repair_readings(
            events.parse_event_timestamps(self._raw("sensor_events"))
        )

    def events(self) -> DataFrame:
        """Return deduplicated, repaired events. Missing battery readings are not imputed."""
        return events.repair_readings(
            events.distinct_events(self._raw("sensor_events"))
        )

    def counting_only(self, condition: Column) -> DataFrame:
        """Return all repaired events, shuffling to deduplicate only those matching ``condition``."""
        condition = condition.eqNullSafe(True)
        unmatched = self.copies().filter(~condition).drop("received_at")
        return self.events().filter(condition).unionByName(unmatched)

    def with_fills(
        self, summarise: Callable[[DataFrame], DataFrame], totals_column: str
    ) -> DataFrame:
        """Summarise the events, then add imputed battery readings to ``totals_column``."""
        hints = measure_cardinality(self._raw("sensor_events"))
        unimputed = self.events()
        return fill_totals(summarise(unimputed), totals_column, unimputed, hints)

    def _raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)


@dataclass(frozen=True)
class StoredTelemetry:
    """Reader for a stored silver layer, with the same interface as :class:`RawTelemetry`."""

    silver: SilverLayer

    def sites(self) -> DataFrame:
        """Return the silver sites."""
        return read_without_audit_columns(self.silver.sites)

    def devices(self) -> DataFrame:
        """Return the silver devices."""
        return read_without_audit_columns(self.silver.devices)

    def copies(self) -> DataFrame:
        """Return :meth:`events`, since stored events are already deduplicated."""
        return self.events()

    def events(self) -> DataFrame:
        """Return the silver events with imputed battery readings reset to null."""
        return events.undo_battery_fill(read_without_audit_columns(self.silver.events))

    def counting_only(self, condition: Column) -> DataFrame:
        """Return :meth:`events`, ignoring ``condition``."""
        return self.events()

    def with_fills(
        self, summarise: Callable[[DataFrame], DataFrame], totals_column: str
    ) -> DataFrame:
        """Summarise the silver events, which already include imputed battery readings."""
        return summarise(read_without_audit_columns(self.silver.events))


Telemetry = RawTelemetry | StoredTelemetry


def open_telemetry(spark: SparkSession, data_dir: str) -> Telemetry:
    """Return a reader for the silver layer in ``data_dir``, falling back to its raw tables."""
    silver = SilverLayer(spark, data_dir)
    return (
        StoredTelemetry(silver) if silver.is_built() else RawTelemetry(spark, data_dir)
    )


def open_silver(
    spark: SparkSession, data_dir: str, event_partitions: tuple[str, ...] = BY_DATE
) -> SilverLayer:
    """Return the silver layer in ``data_dir``, or build one from its raw tables in scratch space."""
    silver = SilverLayer(spark, data_dir)
    if not silver.is_built():
        silver = SilverLayer(spark, scratch_location(spark, "silver"), event_partitions)
        write_silver(read_raw_entities(spark, data_dir), silver)
    return silver


def silver_with_registries(
    spark: SparkSession, data_dir: str, location: str
) -> SilverLayer:
    """Open the layer at ``location``, seeding missing site and device tables from ``data_dir``."""
    silver = SilverLayer(spark, location)
    raw = RawTelemetry(spark, data_dir)
    silver.events.require_schema()
    sources = {
        "site_master": (silver.sites, raw.sites),
        "devices": (silver.devices, raw.devices),
    }
    for name, (table, read_cleaned) in sources.items():
        if not table.exists() and exists(spark, f"{data_dir}/{name}.parquet"):
            store(table, read_cleaned())
    return silver
