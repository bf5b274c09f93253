"""Tests for WARC serialization, chunked round trips and corruption handling."""

import gzip
import hashlib
import io
import tracemalloc
from base64 import b32encode

import pyarrow as pa
import pytest

from sensorlake.llm import queries
from sensorlake.llm.crosscheck import ARCHIVED_PAGES_SQL
from sensorlake.llm.warc.archives import (
    list_archive_files,
    restore_record_order,
    inspect_files,
    read_archives,
    read_files,
    split_into_chunks,
    write_archives,
)
from sensorlake.llm.warc.pages import archived_pages, pages_to_records
from sensorlake.llm.warc.streams import CorruptArchiveError, read_chunks, write_record
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import (
    assert_matches_sql,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.test_retries import fail_first_task_attempt

NOW = "2025-01-02T03:04:05Z"
# Synthetic archive mimicking another tool's output: uncompressed, with a folded header field.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nContent-Length: 5\r\n\r\n"
    b"a: b\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:2>\r\n"
    b"WARC-Payload-Digest: sha1:ABC\r\nContent-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\n\xff\0\r\n\r\n\r\n"
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def records(spark, htmls, ids=None, url="http://example.com/"):
    ids = pa.array(range(len(htmls)) if ids is None else ids, pa.int64())
    urls = pa.array([url] * len(htmls), pa.string())
    htmls = pa.array(htmls, pa.string())
    return pages_to_records(
        with_conflicting_columns(create_df(spark, page_id=ids, url=urls, html=htmls)),
        NOW,
    )


def make_raw_record(content, *fields):
    lines = [
        "WARC/1.1",
        "WARC-Record-ID: <urn:x:1>",
        *fields,
        f"Content-Length: {len(content)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + content + b"\r\n\r\n"


def test_record_serializes_to_expected_bytes(spark, tmp_path):
    write_archives(
        split_into_chunks(records(spark, ["é"], url="http://a/b c\r\n")), str(tmp_path)
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive_path.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        f"WARC-Record-ID: <urn:page:0:{digest('é')[:16]}>",
        "WARC-Type: response",
        f"WARC-Date: {NOW}",
        "WARC-Target-URI: http://a/b%20c%0D%0A",
        f"WARC-Payload-Digest: sha256:{digest('é')}",
        "Content-Type: application/http; msgtype=response",
        *(
            "Content-Length: 80",
            "",
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
        ),
        *("Content-Length: 2", "", "é", "", ""),
    ]


def test_reads_bounded_chunks_with_running_digests(spark, tmp_path):
    payload = generate_text(30_000) + "\r\n\r\nWARC/1.1\r\n\0"
    archive_dir = str(tmp_path / "odd name [1]%")
    write_archives(split_into_chunks(records(spark, [payload]), 7_001), archive_dir)
    chunks = read_archives(spark, archive_dir, 50_000).orderBy("chunk_no").collect()
    assert b"".join(chunk.data for chunk in chunks) == payload.encode()
    assert [chunk.is_last for chunk in chunks] == [False] * 4 + [True]
    for chunks_read, chunk in enumerate(chunks, 1):
        prefix = payload.encode()[: chunks_read * 50_000]
        assert chunk.running_digest == hashlib.sha256(prefix).hexdigest()


def test_duplicate_payloads_become_revisits_and_task_retries_are_idempotent(
    spark, tmp_path
):
    large, small = "x" * 100, "y" * 99
    ids = [9, 4, 6, 6, None, 1, 2, 3]
    htmls = [large] * 5 + [small, small, None]
    chunks_df = split_into_chunks(records(spark, htmls, ids, url=None))
    write_archives(fail_first_task_attempt(chunks_df), str(tmp_path), file_bytes=1)
    large_records = [
        (9, "revisit", 4),
        (4, "response", None),
        *[(6, "revisit", 4)] * 2,
        (None, "response", None),
    ]
    expected = [
        (page_id, 100, digest(large), *rest) for page_id, *rest in large_records
    ]
    expected += [
        (page_id, len(html), digest(html), "response", None)
        for page_id, html in enumerate([small, small, ""], 1)
    ]
    stored_df = read_archives(spark, str(tmp_path))
    assert_same_rows(archived_pages(stored_df), expected)
    assert to_tuples(
        stored_df.filter("record_type = 'revisit'").select("data").distinct()
    ) == [(b"",)]


def test_third_party_archive_round_trips(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(THIRD_PARTY_WARC)
    shuffled_df = read_archives(spark, str(tmp_path / "in"), chunk_bytes=2).repartition(
        3
    )
    write_archives(restore_record_order(shuffled_df), str(tmp_path / "out"))
    result_df = read_archives(spark, str(tmp_path / "out")).select(
        "record_id", "record_type", "data"
    )
    assert_same_rows(
        result_df,
        [
            ("<urn:x:1>", "warcinfo", b"a: b\n"),
            ("<urn:x:2>", "response", b"\xff\0\r\n"),
        ],
    )


@pytest.mark.parametrize(
    "damaged",
    # Intentionally corrupt: truncated, missing a valid header, and with a mismatched digest.
    [
        THIRD_PARTY_WARC[:-7],
        b"junk\r\n" + THIRD_PARTY_WARC,
        THIRD_PARTY_WARC.replace(b"sha1:ABC", b"sha256:" + b"0" * 64),
    ],
)
def test_corrupt_archive_raises_error(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(damaged), 100))


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "SHA-1", "sha256", "sha512"])
@pytest.mark.parametrize("spell", [bytes.hex, lambda raw: b32encode(raw).decode()])
def test_verifies_third_party_digests_across_chunks(algorithm, spell):
    raw_digest = hashlib.new(algorithm.replace("-", "").lower(), b"payload").digest()
    field = f"WARC-Payload-Digest: {algorithm}:{spell(raw_digest)}"
    *_, last_chunk = read_chunks(io.BytesIO(make_raw_record(b"payload", field)), 2)
    assert last_chunk["running_digest"] == digest("payload")
    with pytest.raises(CorruptArchiveError):
        # The payload is intentionally misspelled so that the digest does not match.
        list(read_chunks(io.BytesIO(make_raw_record(b"paylord", field)), 2))


@pytest.mark.parametrize(
    "content, field",
    [
        (b"pay", "WARC-Truncated: length"),
        (b"pay", "WARC-Segment-Number: 1"),
        (
            b"HTTP/1.1 200\r\nTransfer-Encoding: chunked\r\n\r\n0",
            "Content-Type: application/http",
        ),
    ],
)
def test_allows_digest_mismatch_for_partial_or_transfer_encoded_payloads(
    content, field
):
    raw_record = make_raw_record(
        content, field, f"WARC-Payload-Digest: sha256:{digest('payload')}"
    )
    assert len(list(read_chunks(io.BytesIO(raw_record), 100))) == 1


def test_copy_preserves_all_header_fields(spark, tmp_path):
    extra_fields = [
        "WARC-Concurrent-To: <urn:x:2>",
        "WARC-Concurrent-To: <urn:x:3>",
        "X-Note: a: é",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(
        make_raw_record(b"payload", *extra_fields)
    )
    write_archives(read_archives(spark, str(tmp_path / "in"), 3), str(tmp_path / "out"))
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(archive_path.read_bytes()) == make_raw_record(
        b"payload", *extra_fields
    )


def test_corrupt_files_can_be_detected_and_skipped(spark, tmp_path):
    compressed = gzip.compress(THIRD_PARTY_WARC)
    # All files except the first are intentionally corrupt.
    files = {
        "a.warc.gz": compressed,
        "b.warc": THIRD_PARTY_WARC[:-7],
        "c.warc.gz": compressed[:20],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    inspection_df = inspect_files(list_archive_files(spark, str(tmp_path)))
    status_df = inspection_df.orderBy("path").selectExpr(
        "sound_records", "damage IS NULL"
    )
    assert to_tuples(status_df) == [(2, True), (1, False), (0, False)]
    assert read_files(inspection_df.filter("damage IS NULL")).count() == 2


def test_rejects_out_of_order_chunks():
    first, second, third, *_ = read_chunks(io.BytesIO(THIRD_PARTY_WARC), 2)
    with pytest.raises(ValueError, match="out of order"):
        write_record(io.BytesIO(), first, iter([third, second]))


def test_copies_large_record_with_bounded_memory(tmp_path):
    size = 40_000_000
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: {size}\r\n\r\n".encode()
    (tmp_path / "large.warc").write_bytes(header + bytes(size))
    tracemalloc.start()
    with open(tmp_path / "large.warc", "rb") as source, open(
        tmp_path / "copy.gz", "wb"
    ) as target:
        chunks = read_chunks(source, 2**16)
        write_record(target, next(chunks), chunks)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < size / 20
    assert (
        gzip.decompress((tmp_path / "copy.gz").read_bytes())
        == header + bytes(size) + b"\r\n\r\n"
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(split_into_chunks(records(spark, [])), str(tmp_path))
    assert archived_pages(read_archives(spark, str(tmp_path))).count() == 0


def test_round_trip_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.warc_round_trip(spark, medium_dir)
    assert_matches_sql(result_df, ARCHIVED_PAGES_SQL, medium_dir)
