"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import is_local, unless_configured
from sensorlake.sources.filesystem import create_temp_folder

# Delete shuffle files once the write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="sensorlake-")


def _shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir := configured_dir or spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_folder()


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_shared_folder(spark).rstrip('/')}/sensorlake/{label}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted on application exit."""
    scratch_dir = scratch_location(spark, label)
    create_temp_folder(spark, scratch_dir)
    return scratch_dir


def materialise(rows: DataFrame, label: str, files: int | None = None) -> DataFrame:
    """Materialise ``rows`` as a temporary Parquet table that is deleted on application exit.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives Spark an accurate size for choosing a join strategy. ``files`` repartitions
    the rows evenly into that many files, instead of writing one per non-empty partition.
    """
    rows = rows.repartition(files) if files else rows
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, label)
    with unless_configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)
