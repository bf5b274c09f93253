"""Request and response packets between blocks and buckets, with many entries per shuffled row.

Senders sort their entries by key, and keys are range-partitioned into buckets. Responses preserve
request order, so entries do not need to store their position.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import (
    pack_binary_column,
    flatten_bytes,
    unpack_binary_column,
    concat_ranges,
    run_offsets,
)

_ADDRESS_FIELDS = {"sender": pa.int64(), "bucket": pa.int64()}
RESPONSE_SCHEMA = pa.schema(_ADDRESS_FIELDS | {"answers": pa.binary()})
LOWER_HALF, WHOLE_KEY = np.uint32, np.uint64

Field = np.ndarray | pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class RoutingConfig:
    """The number of destination ``buckets``, and the dtype (``tag``) keys are cast to when sent."""

    buckets: int
    tag: type = LOWER_HALF

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's bucket id, computed from its upper 32 bits."""
        return (((keys >> 32) * np.uint64(self.buckets)) >> 32).astype(np.int64)


def build_request_schema(*fields: str) -> pa.Schema:
    """Build the schema for request packets with a tag and the given fields per entry."""
    return pa.schema(_ADDRESS_FIELDS | dict.fromkeys(("tags", *fields), pa.binary()))


def _concat_between_offsets(values: Field, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive boundaries into one binary value."""
    if isinstance(values, np.ndarray):
        return pack_binary_column(values, boundaries)
    data, offsets = flatten_bytes(values)
    return pack_binary_column(data, offsets[boundaries])


def ask(
    sender: int, keys: np.ndarray, route: RoutingConfig, **fields: Field
) -> pa.Table:
    """Build one request packet per destination bucket. ``keys`` must be sorted."""
    bucket_ids = route.bucket_of(keys)
    boundaries = run_offsets(bucket_ids)
    address_cols = np.full(len(boundaries) - 1, sender), bucket_ids[boundaries[:-1]]
    payload_cols = (
        _concat_between_offsets(column, boundaries)
        for column in (keys.astype(route.tag), *fields.values())
    )
    return pa.table([*address_cols, *payload_cols], build_request_schema(*fields))


def bundle_requests(requests: Iterable[pa.Table], schema: pa.Schema) -> pa.Table:
    """Combine a sender's requests into one packet per bucket, preserving request order."""
    packets = pa.concat_tables([schema.empty_table(), *requests]).sort_by("bucket")
    boundaries = run_offsets(packets["bucket"].to_numpy())
    address_cols = packets.select([*_ADDRESS_FIELDS]).take(boundaries[:-1]).columns
    payload_cols = (
        _concat_between_offsets(column, boundaries)
        for column in packets.drop_columns([*_ADDRESS_FIELDS]).columns
    )
    return pa.table([*address_cols, *payload_cols], schema)


def entries(packets: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Unpack one field from all packets into a flat array."""
    return unpack_binary_column(packets[field], dtype)[0]


def build_responses(
    packets: pa.Table, values: np.ndarray, tag_dtype: type = LOWER_HALF
) -> pa.Table:
    """Build response packets for the original senders, with one value per request entry."""
    offsets = unpack_binary_column(packets["tags"], tag_dtype)[1]
    return pa.table(
        [
            *packets.select([*_ADDRESS_FIELDS]).columns,
            pack_binary_column(values, offsets),
        ],
        RESPONSE_SCHEMA,
    )


class ResponseReader:
    """Sequential reader for one sender's responses, which must be consumed in request order."""

    def __init__(self, packets: pa.Table, route: RoutingConfig, dtype: type):
        packets = packets.sort_by("bucket")
        self._answers, offsets = unpack_binary_column(packets["answers"], dtype)
        self._unread = offsets[:-1]
        self._answering = packets["bucket"].to_numpy()
        self._route = route

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Consume and return the response values for the next request, given its ``keys``."""
        bucket_ids = self._route.bucket_of(keys)
        boundaries = run_offsets(bucket_ids)
        packet_indices = np.searchsorted(self._answering, bucket_ids[boundaries[:-1]])
        counts = np.diff(boundaries)
        values = self._answers[concat_ranges(self._unread[packet_indices], counts)]
        self._unread[packet_indices] += counts
        return values
