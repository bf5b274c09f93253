"""Read and write directories of WARC files as a chunked record table.

The table has one row per ``record_id`` and ``chunk_no``. Every row repeats the record's header
fields and holds a size-limited slice of its payload as ``data``. Reading also adds
``running_digest``, the SHA-256 of the payload through that chunk. A task can therefore stream a
record of any size, and the last chunks alone provide every record's size and digest.
Header fields without a dedicated column are stored as lines in ``other_fields``.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.tasks import prepare_workers
from sensorlake.llm.warc.streams import (
    CHUNK_SCHEMA,
    HEADER_FIELDS,
    CorruptArchiveError,
    read_chunks,
    write_record,
)
from sensorlake.sources.filesystem import exists, qualify_path, escape_glob
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import isolated_writer

CHUNK_BYTES = 2**16
FILE_BYTES = 2**28

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file_name string, records long, stored_bytes long"
_BATCH_BYTES = 2**22
_ROW_OVERHEAD_BYTES = 1_000
_INSPECTION_SCHEMA = pa.schema(
    {"path": pa.string(), "sound_records": pa.int64(), "damage": pa.string()}
)
_CORRUPTION_ERRORS = (CorruptArchiveError, gzip.BadGzipFile, zlib.error, EOFError)


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records with header fields, an ``http_head`` and a full ``payload`` into chunk rows."""
    size = octet_length("payload").cast("long")
    chunk_no = col("chunk_no")
    last_chunk_no = greatest(ceil(size / chunk_bytes) - 1, lit(0))
    data = substring(
        "payload", (chunk_no * chunk_bytes + 1).cast("int"), lit(chunk_bytes)
    )
    return records.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        *HEADER_FIELDS,
        array().cast("array<string>").alias("other_fields"),
        "http_head",
        size.alias("payload_bytes"),
        chunk_no,
        (chunk_no == last_chunk_no).alias("is_last"),
        data.alias("data"),
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Co-locate and sort each record's chunks after a shuffle. Record ids must be unique."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame, directory: str, file_bytes: int = FILE_BYTES
) -> None:
    """Append the records to ``directory`` as ``.warc.gz`` files of about ``file_bytes``.

    A record's chunks must be consecutive within one partition, as they are after splitting or
    reading. Each task attempt writes its own files, and only the successful attempt's files are
    committed to the manifest, so executor loss cannot drop or duplicate records.
    """
    directory = qualify_path(chunks.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        for first_row in rows:
            file_name = f"{uuid4().hex}.warc.gz"
            with _open_output_stream(directory, file_name) as stream:
                for record_count, first_chunk in enumerate(chain([first_row], rows), 1):
                    write_record(stream, first_chunk, rows)
                    if stream.tell() >= file_bytes:
                        break
                entry = {
                    "file_name": file_name,
                    "records": record_count,
                    "stored_bytes": stream.tell(),
                }
            yield pa.RecordBatch.from_pylist([entry])

    projected_df = prepare_workers(chunks).select(
        *HEADER_FIELDS, "other_fields", "http_head", "payload_bytes", "chunk_no", "data"
    )
    manifest = projected_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    isolated_writer(manifest).parquet(f"{directory}/{_MANIFEST}", "append")


def read_archives(
    spark: SparkSession, directory: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory's plain or gzipped archives as chunk rows, streaming each file in one task.

    A corrupt record fails the job and reports its file. A directory without archives gives no rows.
    """
    return read_files(list_archive_files(spark, directory), chunk_bytes)


def read_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archive at each ``path`` as chunk rows. See :func:`read_archives`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in _iter_paths(batches):
            try:
                yield from _batch_chunks(_read_file_chunks(path, chunk_bytes))
            except Exception as error:
                error.add_note(f"While reading {path}")
                raise

    return _repartition_by_file_count(files).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Check the archive at each ``path`` for corruption.

    ``damage`` is the first corruption error, or null, and ``sound_records`` counts the valid
    records before it. Pass rows with null ``damage`` to :func:`read_files` so that a few corrupt
    files don't block a whole crawl. Storage errors are not corruption and fail the task as usual.
    """

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in _iter_paths(batches):
            result = {"path": path, "sound_records": 0, "damage": None}
            try:
                for chunk in _read_file_chunks(path, CHUNK_BYTES):
                    result["sound_records"] += chunk["is_last"]
            except _CORRUPTION_ERRORS as error:
                result["damage"] = str(error)
            yield pa.RecordBatch.from_pylist([result], _INSPECTION_SCHEMA)

    inspections = _repartition_by_file_count(files).mapInArrow(
        inspect_partition, from_arrow_schema(_INSPECTION_SCHEMA)
    )
    return materialise(inspections, "inspections")


def list_archive_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` of each file in the manifest, or of every archive if no manifest exists."""
    directory = qualify_path(spark, directory)
    pattern = escape_glob(directory)
    if exists(spark, f"{directory}/{_MANIFEST}"):
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{pattern}/{_MANIFEST}")
        return manifest.select(concat(lit(f"{directory}/"), "file_name").alias("path"))
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.format("binaryFile").load(pattern).select("path")


def _repartition_by_file_count(files: DataFrame) -> DataFrame:
    return prepare_workers(files).select("path").repartition(max(files.count(), 1))


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a:", "s3:", 1), safe="/:@"))


def _open_output_stream(directory: str, file_name: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=2**20
    )


def _read_file_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None)
    ) as stream:
        is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
        yield from read_chunks(
            gzip.GzipFile(fileobj=stream) if is_gzip else stream, chunk_bytes
        )


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for chunk in chunks:
        batch.append(chunk)
        size += len(chunk["data"]) + len(chunk["http_head"]) + _ROW_OVERHEAD_BYTES
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)
