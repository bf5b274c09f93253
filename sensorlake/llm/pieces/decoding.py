"""Decode SentencePiece token ids to text with one vectorised byte lookup and concat per batch."""

import codecs
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from sensorlake.llm.arrays import flatten_bytes, lengths_to_offsets, slice_by_size
from sensorlake.llm.tasks import SLICE_BYTES, prepare_workers

_WORD_START = "▁"
# Placeholder for control ids, which emit no text but terminate an incomplete UTF-8 sequence.
# This byte never occurs in valid UTF-8.
_SKIP_MARKER = b"\xff"
_DECODE_ERROR_HANDLER = "sensorlake.replace_each_byte"


def _replace_one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return (
        "" if error.object.startswith(_SKIP_MARKER, error.start) else "\ufffd"
    ), error.start + 1


codecs.register_error(_DECODE_ERROR_HANDLER, _replace_one_byte)


class _Decoder:
    """Decodes token ids by looking up and concatenating their bytes."""

    def __init__(self, model_bytes: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_bytes)
        ids = range(processor.get_piece_size())
        self._bytes = pa.array(map(self._bytes_of, ids), pa.binary())
        adds_dummy_prefix = processor.normalize("a").startswith(_WORD_START)
        self._lead = [
            adds_dummy_prefix and processor.id_to_piece(i).startswith(_WORD_START)
            for i in ids
        ]

    def _bytes_of(self, piece_id: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if self._processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5]).replace(_SKIP_MARKER, b"\xfe")
        if self._processor.is_control(piece_id):
            return _SKIP_MARKER
        if self._processor.is_unknown(piece_id):
            return self._processor.decode([piece_id]).encode()
        return piece.replace(_WORD_START, " ").encode()

    def decode(self, id_lists: pa.ListArray) -> Iterator[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(self._bytes)), self._processor.unk_id(), ids
        )
        data, offsets = flatten_bytes(self._bytes.take(ids))
        for start, end in pairwise(
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ):
            raw = data[offsets[start] : offsets[end]].tobytes()
            stripped = raw.lstrip(_SKIP_MARKER)
            has_dummy_prefix = (
                bool(stripped) and self._lead[ids[start + len(raw) - len(stripped)]]
            )
            yield stripped[has_dummy_prefix:].decode(errors=_DECODE_ERROR_HANDLER)


_get_decoder = lru_cache(maxsize=1)(_Decoder)


def _decode(id_lists: pa.Array, model_bytes: bytes) -> pa.Array:
    slices = slice_by_size(pc.list_value_length(id_lists), SLICE_BYTES)
    texts = [
        pa.array(_get_decoder(model_bytes).decode(id_lists[s]), pa.string())
        for s in slices
    ]
    return pa.chunked_array(texts, pa.string()).combine_chunks()


def decode_documents(encoded_df: DataFrame, model_path: Path) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one and keeping other columns.

    Control ids produce no text. Null or unknown ids decode to the model's unknown-token marker.
    A null or empty list decodes to an empty string. A literal ``▁`` decodes to a space.
    """
    model_bytes = Path(model_path).read_bytes()

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, model_bytes)

    return prepare_workers(encoded_df).withColumn(
        "text", arrow_udf(decode, "string")("ids")
    )
