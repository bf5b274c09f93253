"""Convert web pages to and from WARC records, deduplicating identical payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    left,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    when,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.llm.warc.digests import DIGEST_LABEL
from sensorlake.operators.joins import lookup
from sensorlake.sources.scratch import materialise

# Standard WARC profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _format_record_id(page_id_col: str) -> Column:
    return format_string("<urn:page:%s:%s>", page_id_col, left("digest", lit(16)))


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _target_uri() -> Column:
    uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def pages_to_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one record per row of ``page_id``, ``url`` and ``html``; ``captured_at`` is ISO 8601.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    gets the response record, and the others get revisit records with no payload. Only digests are
    shuffled to find duplicates. Null html becomes an empty payload, and a missing URL becomes
    ``about:blank``. A page with a null id is always a response, and duplicate rows produce
    duplicate records. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select(
        "page_id", "url", *alias_columns(payload=payload, digest=sha2(payload, 256))
    )
    dedup_candidates = df.filter(octet_length("payload") >= min_revisit_bytes)
    digests = materialise(dedup_candidates.select("page_id", "digest"), "digests")
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = (
        lookup(digests, originals, ["digest"]).filter("page_id > original").distinct()
    )
    df = lookup(df, materialise(revisits, "revisits"), ["page_id", "digest"])

    is_revisit = col("original").isNotNull()
    return df.select(
        *alias_columns(
            record_id=_format_record_id("page_id"),
            record_type=when(is_revisit, "revisit").otherwise("response"),
            date=lit(captured_at),
            target_uri=_target_uri(),
            refers_to=when(is_revisit, _format_record_id("original")),
            profile=when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            declared_digest=concat(lit(DIGEST_LABEL), "digest"),
            content_type=lit("application/http; msgtype=response"),
            http_head=format_string(_HTTP_HEAD_TEMPLATE, octet_length("payload")).cast(
                "binary"
            ),
            payload=when(is_revisit, lit(b"")).otherwise(col("payload")),
        )
    )


def archived_pages(chunks: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``record_type`` and ``refers_to`` of each archived record.

    ``payload_bytes`` and ``payload_digest`` describe the bytes actually read. A revisit inherits
    them from the response it refers to, or gets nulls if that response is missing.
    """
    last_chunks = chunks.filter("is_last").select(
        "record_id", "record_type", "refers_to", "payload_bytes", "running_digest"
    )
    records = materialise(last_chunks, "records")
    payloads = records.filter("record_type != 'revisit'").select(
        col("record_id").alias("holder"), "payload_bytes", "running_digest"
    )
    payload_refs = records.drop("payload_bytes", "running_digest")
    payload_refs = payload_refs.withColumn("holder", coalesce("refers_to", "record_id"))
    return lookup(payload_refs, payloads.distinct(), ["holder"]).select(
        _parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        col("running_digest").alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
    )
