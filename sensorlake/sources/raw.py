"""Readers for typed raw tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import ENTITIES, RAW_TABLES


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_entities(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw sites, devices and events, keyed by table name."""
    return {name: read_raw(spark, data_dir, name) for name in ENTITIES}


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a raw table as a stream that processes each new file once."""
    reader = spark.readStream.schema(RAW_TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a single-file path unless it is a glob, so wrap the name in braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
