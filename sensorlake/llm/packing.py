"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece that fits into a sequence ``k`` times, but not ``k + 1`` times, has size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. The smallest pieces share a final class packed
with next-fit. No search or coordination is needed, so each task packs its partition in a single
pass, with one open sequence per class and no shuffle.

Packing documents whole would leave about a fifth of each slot as padding. A document that fits its
slot poorly is therefore split: one piece exactly fills a slot of the next class, and the same rule
is applied to the remainder.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.byte_bpe import TextEncoder, text_encoder
from sensorlake.llm.tasks import prepare_workers, rebatch_by_text_size

TOKEN_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"token_ids": pa.binary()}
)
_ENCODE_BATCH_BYTES = 2**21
_PIECES_PER_BATCH = 2_000


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens using ``classes`` size classes.

    ``end_id`` is the EOS token appended to each document. A document is split if it would
    otherwise need more padding than ``slack`` times its length. With a slack of 1, only documents
    longer than a sequence are split.
    """

    capacity: int = 2048
    end_id: int = 1
    classes: int = 32
    slack: float = 0.02

    def piece_lengths(self, n_tokens: int) -> Iterator[int]:
        """Yield the piece lengths for a document of ``n_tokens`` tokens."""
        remaining = n_tokens
        while remaining:
            size_class = self.capacity // remaining
            within_slack = (
                size_class > 0
                and self.capacity // size_class - remaining <= self.slack * n_tokens
            )
            keep_whole = within_slack or size_class >= self.classes
            piece_length = (
                remaining if keep_whole else self.capacity // (size_class + 1)
            )
            yield piece_length
            remaining -= piece_length


class Piece(NamedTuple):
    """A slice of token ``ids`` at position ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class _NextFitPacker:
    """Next-fit packer holding the single open sequence of the final size class."""

    def __init__(self, config: PackingConfig):
        self._packing = config
        self.pieces, self._room = [], config.capacity

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece, closing and yielding the current sequence if the piece overflows it."""
        if len(piece.ids) > self._room:
            if self._room > self._packing.slack * self._packing.capacity:
                head, piece = piece.split(self._room)
                self.pieces.append(head)
            yield self.pieces
            self.pieces, self._room = [], self._packing.capacity
        self.pieces.append(piece)
        self._room -= len(piece.ids)


def pack_harmonic(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[list[Piece]]:
    """Yield each sequence as soon as it is full, then repack incomplete ones with next-fit."""
    open_sequences = defaultdict(list)
    next_fit_packer = _NextFitPacker(config)
    for remainder in documents:
        for length in config.piece_lengths(remainder.doc_tokens):
            piece, remainder = remainder.split(length)
            size_class = config.capacity // length
            if size_class >= config.classes:
                yield from next_fit_packer.add(piece)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
    for size_class in sorted(open_sequences):
        for piece in open_sequences[size_class]:
            yield from next_fit_packer.add(piece)
    if next_fit_packer.pieces:
        yield next_fit_packer.pieces


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    eos = np.array([end_id], TOKEN_DTYPE)
    for batch in rebatch_by_text_size(batches, _ENCODE_BATCH_BYTES):
        batch_token_ids, offsets = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(batch_token_ids, offsets[1:-1])
        ):
            yield Piece(
                doc_id,
                len(token_ids) + 1,
                0,
                np.concatenate([token_ids, eos], dtype=TOKEN_DTYPE),
            )


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
        for (doc_id, doc_tokens, start, token_ids), offset in zip(pieces, offsets):
            yield doc_id, start, len(
                token_ids
            ), doc_tokens, sequence_id, offset, token_ids.tobytes()


def pack_documents(
    docs: DataFrame, tokenizer_path: Path, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack documents into one row per piece. Every token is in exactly one piece.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` in total, and is placed at ``offset`` in ``sequence_id``. ``token_ids`` stores the
    tokens as little-endian 32-bit integers. ``tokenizer_path`` is a JSON file in the ``tokenizers``
    format and is only read on the driver. Sequence ids are unique but not consecutive. Packing is
    deterministic across task retries.

    A null or empty text produces only the EOS token, and a long text spans multiple sequences. Rows
    with null or duplicate ids are packed too. Other columns are ignored; empty input produces
    empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenise_batches(
            batches, text_encoder(tokenizer_json), config.end_id
        )
        first_sequence_id = TaskContext.get().partitionId() << 32
        rows = _iter_piece_rows(pack_harmonic(documents, config), first_sequence_id)
        while batch := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), PIECE_SCHEMA)

    df = prepare_workers(docs).select(col("doc_id").cast("long"), "text")
    return df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``token_ids``, padded to ``capacity``, and ``piece_lengths`` per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, capacity * TOKEN_DTYPE.itemsize, padding).alias(
            "token_ids"
        ),
        col("pieces.length").alias("piece_lengths"),
    )
