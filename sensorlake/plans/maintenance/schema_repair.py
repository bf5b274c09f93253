"""Repair a Parquet directory whose file schemas don't match the table's declared schema."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    hour,
    lit,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from sensorlake.operators.reshape import union_all
from sensorlake.schemas import EVENT_AUDIT_FIELDS, STORED_EVENTS
from sensorlake.sources.filesystem import exists, is_inside, escape_glob
from sensorlake.sources.parquet_files import COPY_PREFIX, copy_into, file_layouts
from sensorlake.sources.scratch import materialise, create_scratch_folder
from sensorlake.sources.tables import Table, conform_to_schema, empty_dataframe

log = logging.getLogger(__name__)


class RepairError(RuntimeError):
    """Raised when the files can't be converted to the declared schema without data loss."""


def _cast_to_schema(
    df: DataFrame, target_schema: StructType, derived_columns: Mapping[str, Column]
) -> DataFrame:
    """Convert rows from a single file layout to the target schema."""
    stored_types = {field.name: field.dataType for field in df.schema}
    conversions = {}
    for field in target_schema:
        if stored_types.get(field.name) == field.dataType:
            continue
        if field.name in derived_columns:
            conversions[field.name] = derived_columns[field.name]
        elif field.name in stored_types:
            conversions[field.name] = _strict_cast(field)
        else:
            raise RepairError(
                f"Some files lack {field.name}, and there is no rule to derive it"
            )
    log.info("Rewriting the files that are stored as %s", df.schema.simpleString())
    return conform_to_schema(df.withColumns(conversions), target_schema)


def _strict_cast(field: StructField) -> Column:
    """Cast a column to the field's type, raising on uncastable values regardless of ANSI mode."""
    column = col(field.name)
    cast_error = raise_error(
        f"A value of {field.name} is no {field.dataType.simpleString()}"
    )
    return when(
        column.isNotNull(), coalesce(column.try_cast(field.dataType), cast_error)
    )


def _matches_schema(actual: StructType, expected: StructType) -> bool:
    return {field.simpleString() for field in actual} == {
        field.simpleString() for field in expected
    }


def _read_file_schema(
    spark: SparkSession,
    path: str,
    partition_columns: Sequence[str],
    target_schema: StructType,
) -> StructType:
    """Return a file's schema plus the declared partition columns found only in its path."""
    file_schema = spark.read.parquet(escape_glob(path)).schema
    return StructType(
        [
            *file_schema,
            *(
                field
                for field in target_schema
                if field.name in {*partition_columns} - {*file_schema.names}
            ),
        ]
    )


def repair_schema(
    spark: SparkSession,
    source: str,
    target: str,
    target_schema: StructType,
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Create a table with ``target_schema`` at ``target`` from the files under ``source``.

    Files with a mismatched schema are rewritten: a missing or mistyped column is computed from its
    ``derived_columns`` expression if there is one, and cast otherwise. Conforming files are copied
    unchanged, and partitioning is preserved. The source is not modified and can be retired once
    its readers have migrated. Returns the new table's rows with a ``repaired`` flag.
    """
    if exists(spark, target) or is_inside(spark, target, source):
        raise RepairError("The repaired table needs a new location of its own")
    files = materialise(file_layouts(spark, source), "layouts")
    layouts = (
        files.groupBy("layout.columns", "layout.partitions")
        .agg(F.min("path"))
        .collect()
    )
    deepest_partitioning = max(
        (layout.partitions for layout in layouts), key=len, default=[]
    )
    partition_by = [
        name for name in deepest_partitioning if name in target_schema.names
    ]

    valid_files = files.limit(0)
    repaired_dfs = [empty_dataframe(spark, target_schema)]
    for columns, partition_columns, sample_path in layouts:
        layout_files = files.filter(col("layout.columns") == columns)
        layout_files = layout_files.filter(
            array_join("layout.partitions", "/") == "/".join(partition_columns)
        )
        file_schema = _read_file_schema(
            spark, sample_path, partition_columns, target_schema
        )
        if partition_columns == partition_by and _matches_schema(
            file_schema, target_schema
        ):
            valid_files = valid_files.union(layout_files)
        else:
            # Spark can't read files with conflicting types together, so stage each layout separately.
            staging_dir = create_scratch_folder(spark, "one-layout")
            copy_into(layout_files, staging_dir)
            repaired_dfs.append(
                _cast_to_schema(
                    Table(spark, staging_dir, file_schema).read(),
                    target_schema,
                    derived_columns or {},
                )
            )
    union_all(repaired_dfs).write.parquet(target, partitionBy=partition_by)
    copy_into(valid_files, target)

    target_df = Table(spark, target, target_schema).read()
    recursive_reader = spark.read.schema(target_schema).option(
        "recursiveFileLookup", True
    )
    # Hashing all columns forces Spark to read every value as its declared type.
    target_count = target_df.agg(count("*"), F.max(xxhash64("*"))).first()[0]
    if target_count != recursive_reader.parquet(source).count():
        raise RepairError(f"{target} does not read back whole with the declared schema")
    return target_df.withColumn(
        "repaired", ~col("_metadata.file_name").startswith(COPY_PREFIX)
    )


def repair_event_table(
    spark: SparkSession,
    source: str,
    target: str,
    target_schema: StructType = STORED_EVENTS,
) -> DataFrame:
    """Repair a silver event table, deriving a missing or mistyped date or hour from ``event_ts``.

    Audit columns missing from a file are set to null. The original values of that file's events
    are then unknown, so resending an event that cleaning modified would create a duplicate.
    """
    derived_columns = {
        "event_date": col("event_ts").cast("date"),
        "event_hour": hour("event_ts"),
    }
    audit_defaults = dict.fromkeys(EVENT_AUDIT_FIELDS.names, lit(None))
    return repair_schema(
        spark, source, target, target_schema, derived_columns | audit_defaults
    )
