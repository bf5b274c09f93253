"""Inspect and copy individual Parquet files on the executors, without reading their rows.

Files are opened with Arrow because Spark's schema merging fails without naming the conflicting ones.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    url_encode,
)

from sensorlake.schemas import STRING
from sensorlake.sources.filesystem import qualify_path

COPY_PREFIX = "copy-"


def _arrow_uri(path: Column) -> Column:
    """Convert a Hadoop path to the URI format that Arrow expects."""
    uri = url_encode(regexp_replace(path, "^s3a:", "s3:"))
    for encoded, replacement in {
        "+": "%20",
        "%2F": "/",
        "%3A": ":",
        "%40": "@",
    }.items():
        uri = replace(uri, lit(encoded), lit(replacement))
    return uri


def file_layouts(spark: SparkSession, location: str) -> DataFrame:
    """Return each file's ``path``, its ``folder`` relative to ``location``, and its ``layout``.

    The layout is a struct of ``columns`` (names and types from the Parquet footer) and
    ``partitions`` (partition column names parsed from the directory path).
    """

    def read_footer_schemas(uris: pa.Array) -> pa.Array:
        schemas = []
        for uri in uris.to_pylist():
            filesystem, file_path = FileSystem.from_uri(uri)
            file_schema = pq.read_schema(file_path, filesystem=filesystem)
            schemas.append(
                ", ".join(f"{field.name} {field.type}" for field in file_schema)
            )
        return pa.array(schemas, pa.string())

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    relative_path = substring(
        "path", len(qualify_path(spark, location)) + 1, length("path")
    )
    folder = regexp_replace(relative_path, "/[^/]*$", "")
    layout = struct(
        arrow_udf(read_footer_schemas, STRING)(_arrow_uri(col("path"))).alias(
            "columns"
        ),
        regexp_extract_all(folder, lit("/([^/=]+)="), 1).alias("partitions"),
    )
    return reader.load(location).select(
        "path", folder.alias("folder"), layout.alias("layout")
    )


def copy_into(files: DataFrame, location: str) -> None:
    """Copy each ``path`` to its ``folder`` under ``location``. Retries overwrite earlier copies."""

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                filesystem, target = FileSystem.from_uri(row["copy"])
                filesystem.create_dir(target.rpartition("/")[0])
                copy_files(row["source"], row["copy"])
            yield batch

    base_path = lit(qualify_path(files.sparkSession, location))
    path_hash = sha1("path")
    target_path = concat(
        base_path, "folder", lit(f"/{COPY_PREFIX}"), path_hash, lit(".parquet")
    )
    uri_pairs = files.select(_arrow_uri(col("path")), _arrow_uri(target_path)).toDF(
        "source", "copy"
    )
    uri_pairs.mapInArrow(copy_batches, uri_pairs.schema).write.format("noop").mode(
        "overwrite"
    ).save()
