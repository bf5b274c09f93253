"""Publish the silver tables and gold views to the catalog for SQL users."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.reshape import union_with_label
from sensorlake.plans.gold.views import GOLD_VIEWS, SITE_DAILY_KPIS
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.sources.registrations import location_clause

DEFAULT_DATABASE = "telemetry"

_VIEW_INPUTS = {
    "sites": "silver_sites",
    "devices": "silver_devices",
    "events": "silver_sensor_events",
    "daily": SITE_DAILY_KPIS.name,
}


def scratch_database() -> str:
    """Generate a unique database name for trial runs."""
    return f"{DEFAULT_DATABASE}_{uuid4().hex}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist.

    Dropping a database deletes its directory, so it gets a dedicated, empty one under ``location``.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"Not a plain database name: {database!r}")
    location_sql = location_clause(spark, f"{location}/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_sql}")


def publish(silver: SilverLayer, database: str = DEFAULT_DATABASE) -> None:
    """Register the silver tables and create the gold views over them. Idempotent.

    Once published, the views reflect changes that any job makes to the silver tables.
    """
    create_database(silver.spark, database, silver.location)
    for name, table in silver.tables.items():
        table.register(f"{database}.{name}")
    inputs = {
        placeholder: f"{database}.{name}" for placeholder, name in _VIEW_INPUTS.items()
    }
    for view in GOLD_VIEWS:
        query = view.query.format(**inputs)
        silver.spark.sql(f"CREATE OR REPLACE VIEW {database}.{view.name} AS {query}")


def is_published(spark: SparkSession, database: str = DEFAULT_DATABASE) -> bool:
    """Check whether all gold views exist in this session's catalog."""
    return all(
        spark.catalog.tableExists(f"{database}.{view.name}") for view in GOLD_VIEWS
    )


def build_inventory(silver: SilverLayer, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Query each published object by name for its row count and, for views, its event total."""
    spark, row_count = silver.spark, count("*")
    table_stats = {
        name: spark.table(f"{database}.{name}").agg(
            *alias_columns(object_type=lit("table"), row_count=row_count)
        )
        for name in silver.tables
    }
    view_stats = {
        view.name: spark.table(f"{database}.{view.name}").agg(
            *alias_columns(object_type=lit("view"), row_count=row_count),
            zeroifnull(F.sum(view.event_column)).alias("event_total"),
        )
        for view in GOLD_VIEWS
    }
    return union_with_label("object_name", table_stats | view_stats)
