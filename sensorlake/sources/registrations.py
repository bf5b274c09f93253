"""Keep external tables in the catalog in sync with their data directories.

The catalog caches a table's partitions and file listing. Each registration is therefore recorded in
a marker file next to the data directory, so writers know which tables to refresh after a change.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sensorlake.sources.filesystem import list_names, qualify_path, write_note


def location_clause(spark: SparkSession, location: str) -> str:
    """Build a fully qualified LOCATION clause. SQL resolves relative paths under the warehouse."""
    escaped = qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def register(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Register a Parquet directory as the external table ``name``, if not already registered."""
    if not spark.catalog.tableExists(name):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()})"
            f" USING parquet OPTIONS (compression 'snappy') {partition_clause}"
            f" {location_clause(spark, location)}"
        )
    elif not _is_registered_at(spark, name, location):
        raise ValueError(f"{name} already exists and does not read {location}")
    write_note(spark, f"{_registrations_path(location)}/{name}", "registered")
    _refresh_table(spark, name, bool(partition_by))


def refresh_registrations(
    spark: SparkSession, location: str, is_partitioned: bool
) -> None:
    """Refresh every table in the current catalog that is registered at ``location``."""
    for name in list_names(spark, _registrations_path(location)):
        if spark.catalog.tableExists(name) and _is_registered_at(spark, name, location):
            _refresh_table(spark, name, is_partitioned)


def _registrations_path(location: str) -> str:
    return f"{location.rstrip('/')}.registrations"


def _is_registered_at(spark: SparkSession, name: str, location: str) -> bool:
    row = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .first()
    )
    return bool(row) and qualify_path(spark, row.data_type) == qualify_path(
        spark, location
    )


def _refresh_table(spark: SparkSession, name: str, is_partitioned: bool) -> None:
    if is_partitioned:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
