"""Exact substring deduplication across documents, using a distributed suffix array.

Sorting all suffixes would shuffle tens of bytes per byte of text. Finding every repeated window
only requires the suffixes that start at an anchor occurring more than once:

1. Blocks of documents send their anchor hashes to buckets, which report the repeated ones.
2. The blocks send the bytes around those anchors. Each bucket sorts these suffixes using hash-based
   comparisons and reports which windows also occur in a document with a smaller id.
3. The blocks remove those windows.

Hashes only determine partitioning. Equality is always verified against the bytes, so the result is
exact. Contexts are deduplicated within each section of a block and within each region of blocks
(see :mod:`.exchange`), which limits skew from heavily duplicated text.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length, pmod, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.documents import nest_doc_struct, unnest_doc_struct
from sensorlake.llm.substrings import buckets
from sensorlake.llm.substrings.anchors import MIN_WINDOW_BYTES
from sensorlake.llm.substrings.blocks import REMOVAL_SCHEMA, Block, BlockConfig
from sensorlake.llm.substrings.exchange import Exchange
from sensorlake.llm.tasks import prepare_workers
from sensorlake.sources.scratch import materialise


@dataclass(frozen=True)
class PartitionSizes:
    """Partition sizes, in bytes of corpus text. These settings do not affect the results.

    ``crowd`` is the hot-key threshold: the repeat count at which an anchor's windows are spread
    across buckets.
    """

    region: int = 2**36
    block: int = 2**23
    section: int = 2**20
    per_anchor_bucket: int = 2**24
    per_sort_bucket: int = 2**21
    crowd: int = 2_000


def find_repeats(
    docs: DataFrame, window: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Find the substrings of each document that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes`` per row.

    A byte of the UTF-8 text is removed if it lies in ``window`` consecutive bytes that also occur
    in a document with a smaller id. Matching uses the original input, and repeats within a single
    document are kept. Spans are the maximal removed byte ranges, with exclusive ends.

    Null text is treated as empty, and text is never truncated. Rows with the same id are not
    deduplicated against each other; null ids sort last. Other columns are ignored, and empty input
    gives empty output. ``docs`` is evaluated several times and must be deterministic.
    """
    removals = _compute_removals(
        docs.select("doc_id", "text"), window, sizes, whole_characters=False
    )
    return removals.select("doc.doc_id", *REMOVAL_SCHEMA.names)


def remove_repeats(
    docs: DataFrame, window: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    Partially covered UTF-8 characters are removed entirely. Null text stays null.
    """
    removals = _compute_removals(docs, window, sizes, whole_characters=True)
    return unnest_doc_struct(
        removals, concat("doc.text", col("kept_bytes").cast("string"))
    )


def _compute_removals(
    docs: DataFrame, window: int, sizes: PartitionSizes, whole_characters: bool
) -> DataFrame:
    """Return the ``REMOVAL_SCHEMA`` columns plus the input row as a ``doc`` struct.

    ``doc.text`` is replaced with an empty string unless it is null.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"window must be at least {MIN_WINDOW_BYTES} bytes.")
    total_bytes = prepare_workers(docs).agg(F.sum(octet_length("text"))).first()[0] or 1
    n_regions = math.ceil(total_bytes / sizes.region)
    anchor_exchange = Exchange(
        math.ceil(total_bytes / sizes.per_anchor_bucket), n_regions
    )
    context_exchange = Exchange(
        math.ceil(total_bytes / sizes.per_sort_bucket), n_regions
    )
    config = BlockConfig(
        window, sizes.section, anchor_exchange.route, context_exchange.route
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(total_bytes / sizes.block),
        min(parallelism, total_bytes // sizes.section),
    )

    def build_anchor_requests(rows: pa.Table) -> pa.Table:
        return Block(rows, config).anchor_packets()

    def build_context_requests(rows: pa.Table, anchor_responses: pa.Table) -> pa.Table:
        return Block(rows, config).context_packets(anchor_responses)

    def compute_block_removals(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(rows, config)
        is_context_response = responses["is_verdict"]
        anchor_responses = responses.filter(pc.invert(is_context_response))
        context_responses = responses.filter(is_context_response)
        removal_mask = block.repeated_bytes(anchor_responses, context_responses)
        if whole_characters:
            removal_mask = block.widened_to_characters(removal_mask)
        return block.findings(removal_mask).append_column("doc", block.docs["doc"])

    requests = _group_into_blocks(docs, n_blocks).applyInArrow(
        build_anchor_requests, from_arrow_schema(buckets.ANCHOR_PACKET_SCHEMA)
    )
    classified_anchors = anchor_exchange.answers(
        requests,
        resolve=lambda packets: buckets.classify_anchors(packets, sizes.crowd),
        merge=buckets.merge_anchors,
    )
    anchor_responses = materialise(classified_anchors, "anchors")

    cogrouped = _group_into_blocks(docs, n_blocks).cogroup(
        anchor_responses.groupBy("sender")
    )
    requests = cogrouped.applyInArrow(
        build_context_requests, from_arrow_schema(buckets.CONTEXT_PACKET_SCHEMA)
    )
    context_responses = context_exchange.answers(
        requests,
        resolve=lambda packets: buckets.find_repeated_windows(packets, window),
        merge=lambda packets: buckets.merge_contexts(packets, window),
    )

    all_responses = context_responses.withColumn("is_verdict", lit(True)).union(
        anchor_responses.withColumn("is_verdict", lit(False))
    )
    output_schema = from_arrow_schema(REMOVAL_SCHEMA).add(
        "doc", _separate_text(docs).schema["doc"].dataType
    )
    return (
        _group_into_blocks(docs, n_blocks)
        .cogroup(all_responses.groupBy("sender"))
        .applyInArrow(compute_block_removals, output_schema)
    )


def _separate_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` cast to binary, and the rest of the row as a ``doc`` struct."""
    nested_docs = nest_doc_struct(
        docs, col("doc_id").cast("long"), col("text").cast("binary")
    )
    text_placeholder = when(col("text").isNotNull(), "")
    return nested_docs.withColumn("doc", col("doc").withField("text", text_placeholder))


def _group_into_blocks(docs: DataFrame, n_blocks: int) -> GroupedData:
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    return _separate_text(docs).withColumn("block", block_id).groupBy("block")
