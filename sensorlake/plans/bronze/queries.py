"""Bronze jobs that read a directory of raw tables and write to a new scratch location."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.bronze import landing, parsing
from sensorlake.plans.bronze.event_table import (
    BronzeEvents,
    export_events,
    count_rows_by_site,
)
from sensorlake.sources.raw import read_raw
from sensorlake.sources.scratch import scratch_location


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered files unchanged, one raw table per entity, and return their manifest."""
    return landing.land(
        read_raw(spark, data_dir, "csv_lines"), scratch_location(spark, "bronze")
    )


def csv_read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the delivered site files, with string fields."""
    return parsing.read_entity(read_raw(spark, data_dir, "csv_lines"), "site_master")


def csv_read_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the delivered device files, with string fields."""
    return parsing.read_entity(read_raw(spark, data_dir, "csv_lines"), "devices")


def csv_read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the delivered event files, typed but not cleaned."""
    return parsing.read_entity(read_raw(spark, data_dir, "csv_lines"), "sensor_events")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every malformed line in the delivery with its rejection reason."""
    lines = read_raw(spark, data_dir, "csv_lines")
    return parsing.quarantine(lines, scratch_location(spark, "quarantine"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns for each delivered file."""
    return parsing.header_drift(read_raw(spark, data_dir, "csv_lines"))


def csv_export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw events as CSV files with headers and read them back."""
    events = read_raw(spark, data_dir, "sensor_events")
    return export_events(events, scratch_location(spark, "export"))


def bronze_append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw events, append the CSV delivery and return row counts per site."""
    bronze = BronzeEvents(spark, scratch_location(spark, "bronze-events"))
    bronze.append(read_raw(spark, data_dir, "sensor_events"))
    bronze.append_delivery(read_raw(spark, data_dir, "csv_lines"))
    return count_rows_by_site(bronze.read())
