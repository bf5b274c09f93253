"""Ingestion of deliveries into one raw landing table per entity.

Lines are stored unchanged, each with its file name and line ID. This lets many tasks write and
read a large file without losing line order, and combines small files into one Parquet file. Each
delivery's new files form a partition, numbered by ``landing``.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    octet_length,
    zeroifnull,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.joins import lookup
from sensorlake.operators.reshape import union_with_label
from sensorlake.schemas import BIGINT, ENTITIES, INT, STRING, schema
from sensorlake.session import run_concurrently
from sensorlake.sources.csv_files import read_csv_lines
from sensorlake.sources.filesystem import has_glob_match
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import Table, distinct_values

log = logging.getLogger(__name__)

LANDED_LINES = schema(line_id=BIGINT, file_name=STRING, line=STRING, landing=INT)


class MissingEntityError(ValueError):
    """Raised when a delivery has no file for one or more entities."""


def get_landing_tables(spark: SparkSession, raw_location: str) -> dict[str, Table]:
    """Return the landing table for each entity."""
    return {
        entity: Table(
            spark,
            f"{raw_location}/{entity}",
            LANDED_LINES,
            ("landing",),
            presorted=True,
        )
        for entity in ENTITIES
    }


def filter_entity_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Return the lines from one entity's files."""
    return lines.filter(col("entity") == entity)


def as_first_landing(lines: DataFrame) -> DataFrame:
    """Assign the lines to the first ``landing`` partition, for an initial load."""
    return lines.withColumn("landing", lit(1))


def require_entities(lines: DataFrame) -> dict[str, int]:
    """Return the file count per entity. Raises :class:`MissingEntityError` if any has no files."""
    entity_lines = lines.filter(col("entity").isin(*ENTITIES))
    file_counts = dict(
        entity_lines.groupBy("entity").agg(count_distinct("file_name")).collect()
    )
    if missing := [entity for entity in ENTITIES if entity not in file_counts]:
        raise MissingEntityError(f"The delivery has no file for: {', '.join(missing)}")
    return file_counts


def read_landed_lines(spark: SparkSession, raw_location: str) -> DataFrame:
    """Read all lines from the landing tables under ``raw_location``."""
    tables = get_landing_tables(spark, raw_location)
    return union_with_label(
        "entity", {entity: table.read_or_empty() for entity, table in tables.items()}
    )


def read_raw_folders(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines under ``location`` from either landing tables or plain CSV files."""
    if has_glob_match(spark, f"{location}/{{{','.join(ENTITIES)}}}/landing=*"):
        return read_landed_lines(spark, location)
    return as_first_landing(read_csv_lines(spark, location))


def file_manifest(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each file's line count, UTF-8 byte count (with line feeds) and any extra aggregates."""
    return lines.groupBy("entity", "file_name").agg(
        *alias_columns(
            line_count=count("*"),
            byte_count=F.sum(octet_length("line") + 1),
            **extra_aggs,
        )
    )


def _land_files(lines: DataFrame, folder: Table) -> DataFrame:
    """Upsert one entity's files into its landing table and return their stored lines."""
    if not folder.exists():
        folder.insert(as_first_landing(lines))
        return folder.read()
    folder.recover()
    # Replace a redelivered file in its existing partition to avoid duplicates.
    existing_files = (
        folder.read().groupBy("file_name").agg(F.max("landing").alias("landing"))
    )
    existing_files = materialise(existing_files, "landed-files")
    next_landing = existing_files.agg(zeroifnull(F.max("landing")) + 1).first()[0]
    incoming_files = (
        lines.select("file_name").distinct().join(existing_files, "file_name", "left")
    )
    incoming_files = materialise(
        incoming_files.fillna({"landing": next_landing}), "delivered-files"
    )
    folder.upsert(lookup(lines, incoming_files, ["file_name"]), ["file_name"])
    affected_df = folder.read().filter(
        col("landing").isin(distinct_values(incoming_files, "landing"))
    )
    return lookup(affected_df, incoming_files, ["file_name"], "semi")


def land(lines: DataFrame, base_location: str) -> DataFrame:
    """Write a delivery under ``<base_location>/raw/<entity>`` and return its file manifest.

    A file replaces an existing one of the same name; other existing files are retained. Nothing
    is written if the delivery is missing an entity, and files of unknown entities are ignored.
    """
    spark = lines.sparkSession
    file_counts = require_entities(lines)
    tables = get_landing_tables(spark, f"{base_location}/raw")
    jobs = (
        partial(_land_files, filter_entity_lines(lines, entity), tables[entity])
        for entity in tables
    )
    landed_lines = dict(zip(tables, run_concurrently(spark, jobs), strict=True))
    for entity, table in tables.items():
        log.info(
            "Landed all %d files of %s in %s",
            file_counts[entity],
            entity,
            table.location,
        )
    return file_manifest(
        union_with_label("entity", landed_lines),
        first_line=min_by("line", "line_id"),
        last_line=max_by("line", "line_id"),
    )
