"""Partition the silver events by date and hour, so a single-day query scans only that day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from sensorlake.functions.columns import alias_columns
from sensorlake.plans.gold.catalog import create_database
from sensorlake.plans.silver.layer import SilverLayer, store

_DATE_AND_HOUR = ("event_date", "event_hour")


def write_hourly_partitions(
    events: DataFrame, silver_location: str, database: str
) -> DataFrame:
    """Overwrite the silver event table with hourly partitions, then register and return it."""
    spark = events.sparkSession
    table_name = f"{database}.silver_sensor_events"
    table = SilverLayer(spark, silver_location, _DATE_AND_HOUR).events
    store(table, events)
    create_database(spark, database, silver_location)
    table.register(table_name)
    return spark.table(table_name)


def partition_inventory(stored_events: DataFrame) -> DataFrame:
    """Return summary counts and the event time range for each hourly partition."""
    return stored_events.groupBy(*_DATE_AND_HOUR).agg(
        *alias_columns(
            row_count=count("*"),
            site_count=count_distinct("site_id"),
            inactive_rows=count_if("device_is_inactive"),
            first_event_ts=F.min("event_ts"),
            last_event_ts=F.max("event_ts"),
        )
    )
