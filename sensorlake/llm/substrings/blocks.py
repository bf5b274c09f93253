"""Build bucket requests for a block of whole documents and apply the responses."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import pack_binary_column, flatten_bytes, lengths_to_offsets
from sensorlake.llm.substrings.anchors import (
    MAX_DOC_ID,
    WINDOW_MASK_DTYPE,
    Contexts,
    Section,
)
from sensorlake.llm.substrings.buckets import (
    ANCHOR_PACKET_SCHEMA,
    CONTEXT_PACKET_SCHEMA,
    MAX_REPEATS,
)
from sensorlake.llm.substrings.packets import (
    ResponseReader,
    RoutingConfig,
    ask,
    bundle_requests,
)

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
REMOVAL_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(SPAN_TYPE),
        "kept_bytes": pa.binary(),
    }
)


@dataclass(frozen=True)
class BlockConfig:
    """Settings shared by all blocks: ``window`` and ``section`` sizes in bytes, and key routing."""

    window: int
    section: int
    anchor_route: RoutingConfig
    context_route: RoutingConfig


class Block:
    """A group of documents, sorted so that every pass and task retry derives the same sections."""

    def __init__(self, docs: pa.Table, config: BlockConfig):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = docs["block"][0].as_py()
        self._ids = self.docs["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        self._data, self._offsets = flatten_bytes(self.docs["text"])
        self._plan = config

    def _sections(self) -> Iterator[tuple[int, Section]]:
        """Yield (offset, section) pairs. Sections overlap so each window falls in exactly one."""
        window = self._plan.window
        section_size = self._plan.section
        for offset in range(0, len(self._data) - window + 1, section_size):
            data = self._data[offset : offset + section_size + window - 1]
            yield offset, Section(data, self._offsets - offset, self._ids, window)

    def _contexts(
        self, anchor_responses: pa.Table
    ) -> Iterator[tuple[int, Section, Contexts]]:
        """Yield each offset and section with the distinct contexts of its non-unique anchors."""
        reader = ResponseReader(anchor_responses, self._plan.anchor_route, np.uint8)
        for offset, section in self._sections():
            keys, codes = np.unique(section.runs.key, return_inverse=True)
            yield offset, section, section.contexts(reader.take(keys)[codes])

    def anchor_packets(self) -> pa.Table:
        """Build request packets with each section's distinct anchors and their repeat counts."""

        def build_request(section: Section) -> pa.Table:
            keys, counts = np.unique(section.runs.key, return_counts=True)
            repeats = np.minimum(counts - 1, MAX_REPEATS).astype(np.uint8)
            return ask(self._number, keys, self._plan.anchor_route, repeats=repeats)

        return bundle_requests(
            (build_request(section) for _, section in self._sections()),
            ANCHOR_PACKET_SCHEMA,
        )

    def context_packets(self, anchor_responses: pa.Table) -> pa.Table:
        """Build request packets with each section's contexts, given the anchor responses."""

        def build_request(contexts: Contexts) -> pa.Table:
            fields = {
                "first_ids": contexts.first_id,
                "windows": contexts.sample.windows,
                "leads": contexts.sample.lead,
                "texts": contexts.text,
            }
            return ask(
                self._number, contexts.sample.key, self._plan.context_route, **fields
            )

        return bundle_requests(
            (
                build_request(contexts)
                for *_, contexts in self._contexts(anchor_responses)
            ),
            CONTEXT_PACKET_SCHEMA,
        )

    def repeated_bytes(
        self, anchor_responses: pa.Table, context_responses: pa.Table
    ) -> np.ndarray:
        """Return a boolean mask of the block's bytes that are covered by a repeated window."""
        reader = ResponseReader(
            context_responses, self._plan.context_route, WINDOW_MASK_DTYPE
        )
        is_repeated = np.zeros(len(self._data), bool)
        for offset, section, contexts in self._contexts(anchor_responses):
            section_mask = section.repeated_bytes(
                contexts, reader.take(contexts.sample.key)
            )
            is_repeated[offset : offset + len(section_mask)] |= section_mask
        return is_repeated

    def widened_to_characters(self, removal_mask: np.ndarray) -> np.ndarray:
        """Expand the mask to fully cover any partially masked UTF-8 character."""
        is_continuation = np.append(self._data & 0xC0 == 0x80, False)
        is_continuation[self._offsets] = False
        continuation_indices = np.flatnonzero(is_continuation)
        removal_mask = removal_mask.copy()
        # A UTF-8 character has at most three continuation bytes.
        for _ in range(3):
            removal_mask[continuation_indices] |= removal_mask[continuation_indices - 1]
            removal_mask[continuation_indices - 1] |= removal_mask[continuation_indices]
        return removal_mask

    def findings(self, removal_mask: np.ndarray) -> pa.Table:
        """Return the byte counts, removed spans and remaining bytes for each document."""
        is_boundary = np.zeros(len(removal_mask) + 1, bool)
        is_boundary[1:-1] = removal_mask[1:] != removal_mask[:-1]
        is_boundary[self._offsets] = True
        starts = np.flatnonzero(removal_mask & is_boundary[:-1])
        ends = np.flatnonzero(removal_mask & is_boundary[1:]) + 1
        span_offsets = np.searchsorted(starts, self._offsets)
        doc_starts = np.repeat(self._offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], SPAN_TYPE.names
        )
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        columns = [
            np.diff(self._offsets),
            np.diff(cumulative_removed),
            pa.ListArray.from_arrays(span_offsets, spans),
            pack_binary_column(
                self._data[~removal_mask], self._offsets - cumulative_removed
            ),
        ]
        return pa.table(columns, REMOVAL_SCHEMA)
