"""Helpers for running this package's Arrow code in Spark tasks on size-limited batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

import sensorlake
from sensorlake.llm.arrays import slice_by_size
from sensorlake.sources.filesystem import write_bytes
from sensorlake.sources.scratch import create_scratch_folder

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20
_BATCH_BYTES = 2**23
_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_app_ids: set[str] = set()


def prepare_workers(df: DataFrame) -> DataFrame:
    """Configure the DataFrame's session for this package's tasks and return ``df`` unchanged.

    Ships this library to the executors, so it need not be installed there. Unless already set, the
    Arrow batch size limit is lowered from Spark's default, as workers hold several copies per batch.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_BATCH_LIMIT_SETTING, _BATCH_BYTES)
    if spark.sparkContext.applicationId not in _prepared_app_ids:
        _ship_sources(spark)
        _prepared_app_ids.add(spark.sparkContext.applicationId)
    return df


def _ship_sources(spark: SparkSession) -> None:
    package_dir = Path(sensorlake.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = create_scratch_folder(spark, "library")
    archive_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def _release_memory() -> None:
    """Release unused memory to the OS. Long-lived workers would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), target_bytes):
            yield batch[row_slice]
        _release_memory()


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to about ``target_bytes`` of text at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        row_slices = slice_by_size(pc.binary_length(texts), target_bytes)
        results = [func(texts[row_slice]).cast(return_type) for row_slice in row_slices]
        _release_memory()
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply_in_slices, from_arrow_type(return_type))
