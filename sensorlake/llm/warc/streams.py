"""Convert between a WARC byte stream and chunk rows, buffering at most one chunk."""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa

from sensorlake.llm.warc.digests import RunningDigest

# Maps record columns to their standard WARC header names.
HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "declared_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_FIELDS, pa.string())
    | {
        "other_fields": pa.list_(pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "running_digest": pa.string(),
    }
)

_COLUMN_BY_HEADER = {name.lower(): column for column, name in HEADER_FIELDS.items()}
_PARTIAL_PAYLOAD_HEADERS = ("warc-truncated:", "warc-segment-number:")
_TRANSFER_ENCODING_PATTERN = re.compile(rb"(?i)\ntransfer-encoding:")
_MAX_HEAD_BYTES = 2**18
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, malformed, or inconsistent with its header."""


def _init_digest(record: dict) -> RunningDigest:
    """Create the running digest for a record.

    Verification is skipped for revisits and for partial or transfer-encoded payloads, because
    their declared digest does not describe the stored bytes.
    """
    is_partial = any(
        field.lower().startswith(_PARTIAL_PAYLOAD_HEADERS)
        for field in record["other_fields"]
    )
    is_transfer_encoded = _TRANSFER_ENCODING_PATTERN.search(record["http_head"])
    is_verifiable = not (
        record["record_type"] == "revisit" or is_partial or is_transfer_encoded
    )
    return RunningDigest(record["declared_digest"] if is_verifiable else None)


def _check_digest(record: dict, digest: RunningDigest) -> None:
    if digest.contradicts_declared():
        raise CorruptArchiveError(
            f"The payload of {record['record_id']} doesn't match its digest."
        )


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _read_header(stream: BinaryIO) -> tuple[dict, int] | None:
    """Return the next record's header columns and content length, or None at EOF."""
    while (version := stream.readline(_MAX_HEAD_BYTES)).isspace():
        continue
    if not version:
        return None
    unfolded = (
        _read_head(stream, _MAX_HEAD_BYTES)
        .replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
    )
    record = dict.fromkeys(HEADER_FIELDS) | {"other_fields": []}
    length = ""
    for line in filter(None, unfolded.splitlines()):
        name, _, value = line.decode(errors="replace").partition(":")
        if name.lower() == "content-length":
            length = value.strip()
        elif column := _COLUMN_BY_HEADER.get(name.lower()):
            record[column] = value.strip()
        else:
            record["other_fields"].append(f"{name}: {value.strip()}")
    if not version.startswith(b"WARC/") or not length.isdecimal():
        raise CorruptArchiveError(f"No valid record header starts at {version[:40]!r}.")
    return record, int(length)


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows for each record in an uncompressed stream. Empty payloads get one chunk."""
    while header := _read_header(stream):
        record, length = header
        is_http = (record["content_type"] or "").startswith("application/http")
        record["http_head"] = (
            _read_head(stream, min(length, _MAX_HEAD_BYTES)) if is_http else b""
        )
        record["payload_bytes"] = remaining = length - len(record["http_head"])
        digest = _init_digest(record)
        for chunk_no in range(max(-(-remaining // chunk_bytes), 1)):
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise CorruptArchiveError(f"{record['record_id']} is cut short.")
            remaining -= len(data)
            digest.update(data)
            if not remaining:
                _check_digest(record, digest)
            position = {"chunk_no": chunk_no, "is_last": not remaining}
            yield record | position | {"data": data, "running_digest": digest.sha256()}


def _serialise_header(record: dict) -> bytes:
    lines = [
        f"{name}: {record[column]}"
        for column, name in HEADER_FIELDS.items()
        if record[column] is not None
    ]
    lines += record["other_fields"]
    if any(character in line for line in lines for character in "\r\n"):
        raise ValueError(
            f"A header field of {record['record_id']!r} holds a line break."
        )
    length = len(record["http_head"]) + record["payload_bytes"]
    return "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {length}", "", ""]
    ).encode()


def write_record(
    stream: BinaryIO, first_chunk: dict, next_chunks: Iterable[dict]
) -> None:
    """Write a record as one gzip member, consuming its remaining chunks from ``next_chunks``."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    digest = _init_digest(first_chunk)
    stream.write(
        compressor.compress(_serialise_header(first_chunk) + first_chunk["http_head"])
    )
    chunk, chunk_no, bytes_written = first_chunk, 0, 0
    while chunk and (chunk["record_id"], chunk["chunk_no"]) == (
        first_chunk["record_id"],
        chunk_no,
    ):
        stream.write(compressor.compress(chunk["data"]))
        digest.update(chunk["data"])
        chunk_no = chunk_no + 1
        bytes_written = bytes_written + len(chunk["data"])
        if bytes_written == first_chunk["payload_bytes"]:
            _check_digest(first_chunk, digest)
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
        chunk = next(iter(next_chunks), None)
    raise ValueError(
        f"The chunks of {first_chunk['record_id']} are incomplete or out of order."
    )
