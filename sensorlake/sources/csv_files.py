"""CSV file ingestion and export."""

import fnmatch
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nanvl,
    replace,
    row_number,
    when,
)
from pyspark.sql.types import StructField, StructType

from sensorlake.operators.reshape import union_all
from sensorlake.schemas import BOOLEAN, DELIVERED_LINES, DOUBLE, ENTITIES
from sensorlake.sources.filesystem import has_glob_match, list_names, escape_glob
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import conform_to_schema, empty_dataframe

# Spark keeps a row's number within its task in the low 33 bits of monotonically_increasing_id.
_ROWS_PER_TASK = 2**33

_RFC_4180 = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def url_decode(col_name: str) -> Column:
    """Percent-decode a column of URI path segments, treating ``+`` as a literal, not a space."""
    return F.url_decode(replace(col_name, lit("+"), lit("%2B")))


def find_entity_paths(spark: SparkSession, folder: str, entity: str) -> list[str]:
    """Return an entity's input paths: ``<entity>*.csv`` files and the ``<entity>`` directory."""
    names = fnmatch.filter(list_names(spark, folder), f"{entity}*.csv")
    if has_glob_match(spark, f"{folder}/{entity}/*.csv"):
        names.append(entity)
    return [escape_glob(f"{folder}/{name}") for name in names]


def _read_lines_by_split(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths, pathGlobFilter="*.csv").select(
        url_decode("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
        (monotonically_increasing_id() % _ROWS_PER_TASK).alias("row_in_task"),
    )


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the input CSV files in a directory, with IDs in file and line order.

    An entity's files are ``<entity>*.csv`` or ``<entity>/*.csv`` and are ordered by name. Large
    files are read in parallel: only the list of file splits is ranked, and each line ID combines
    the rank of its split with the line's row number within the task.
    """
    entity_dfs = [
        _read_lines_by_split(spark, paths).withColumn("entity", lit(entity))
        for entity in ENTITIES
        if (paths := find_entity_paths(spark, folder, entity))
    ]
    if not entity_dfs:
        return empty_dataframe(spark, DELIVERED_LINES)
    lines = union_all(entity_dfs)
    split_keys = ["entity", "file_name", "split_start"]
    split_rank = row_number().over(Window.orderBy(*split_keys)).cast("long")
    splits = (
        lines.select(*split_keys)
        .distinct()
        .withColumn("first_id", split_rank * _ROWS_PER_TASK)
    )
    joined_df = lines.join(materialise(splits, "splits"), split_keys)
    line_id = col("first_id") + col("row_in_task")
    return conform_to_schema(joined_df.withColumn("line_id", line_id), DELIVERED_LINES)


def _format_for_export(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == BOOLEAN:
        value = when(value, "True").when(~value, "False")
    elif field.dataType == DOUBLE:
        value = nanvl(value, lit(None))
    return value.alias(field.name)


def write_csv(
    df: DataFrame,
    location: str,
    rows_per_file: int = 2_000_000,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``location`` with CSV files with headers. Null, NaN and "" become empty fields.

    Rows per file are capped: values may contain newlines, so most readers can't split these files.
    """
    export_df = df.select(*map(_format_for_export, df.schema))
    writer = export_df.write.mode("overwrite").partitionBy([*partition_by])
    writer.options(**_RFC_4180, emptyValue="", maxRecordsPerFile=rows_per_file).csv(
        location
    )


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any record that doesn't match the schema."""
    reader = spark.read.schema(schema).options(**_RFC_4180)
    return reader.csv(location, multiLine=True, mode="FAILFAST")
