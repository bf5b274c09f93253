"""Shuffle requests from blocks to buckets and route the responses back.

If every block wrote to every bucket, a substring that occurs throughout the corpus would skew one
bucket with an entry from each section, and packets would shrink to single entries. Blocks are
therefore grouped into regions of bounded size. Each region has one relay (a combiner) per key
range, which deduplicates entries, forwards them to the buckets and fans the responses back out.
A relay receives a substring once per section in its region, and a bucket once per region. Relays
are skipped when there is only one region.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.substrings.packets import (
    RESPONSE_SCHEMA,
    WHOLE_KEY,
    Field,
    ResponseReader,
    RoutingConfig,
    build_responses,
    ask,
)


@dataclass(frozen=True)
class MergedEntries:
    """A relay's deduplicated entries, sorted by ``keys``, with the ``fields`` to forward.

    ``codes`` maps each input entry to the index of its deduplicated entry. ``settled`` holds the
    response bits that are set for each input entry regardless of the bucket's response.
    """

    keys: np.ndarray
    fields: Mapping[str, Field]
    codes: np.ndarray
    settled: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """A request/response shuffle over the given number of ``buckets`` and ``regions``."""

    buckets: int
    regions: int

    @property
    def route(self) -> RoutingConfig:
        """The routing config for a block's packets. Relays need full keys to forward entries."""
        if self.regions == 1:
            return RoutingConfig(self.buckets)
        return RoutingConfig(math.ceil(self.buckets / self.regions), WHOLE_KEY)

    def answers(
        self,
        requests: DataFrame,
        resolve: Callable[[pa.Table], pa.Table],
        merge: Callable[[pa.Table], MergedEntries],
    ) -> DataFrame:
        """Return response packets, applying ``merge`` per relay and ``resolve`` per bucket."""
        schema = from_arrow_schema(RESPONSE_SCHEMA)
        bucket_route = RoutingConfig(self.buckets)
        if self.regions == 1:
            return requests.groupBy("bucket").applyInArrow(resolve, schema)

        def forward_requests(packets: pa.Table) -> pa.Table:
            merged = merge(packets)
            return ask(
                packets["relay"][0].as_py(), merged.keys, bucket_route, **merged.fields
            )

        def fan_out_responses(packets: pa.Table, responses: pa.Table) -> pa.Table:
            merged = merge(packets)
            response_values = ResponseReader(
                responses, bucket_route, merged.settled.dtype
            ).take(merged.keys)
            return build_responses(
                packets, response_values[merged.codes] | merged.settled, WHOLE_KEY
            )

        relay_id = col("bucket") * self.regions + col("sender") % self.regions
        relay_groups = requests.withColumn("relay", relay_id).groupBy("relay")
        merged_requests = relay_groups.applyInArrow(forward_requests, requests.schema)
        bucket_responses = merged_requests.groupBy("bucket").applyInArrow(
            resolve, schema
        )
        return relay_groups.cogroup(bucket_responses.groupBy("sender")).applyInArrow(
            fan_out_responses, schema
        )
