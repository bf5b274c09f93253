"""Tests for sequence packing: each token is packed once, size classes hold and padding is low."""

import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlake.llm import queries
from sensorlake.llm.byte_bpe import text_encoder
from sensorlake.llm.documents import resolve_tokenizer_path
from sensorlake.llm.packing import (
    TOKEN_DTYPE,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_harmonic,
    pack_documents,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.test_retries import fail_first_task_attempt

EDGE_CASE_FRAGMENTS = [
    *"ab1.,é日🙂 \n\t\r\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return text_encoder(vocabulary.read_text(encoding="utf-8"))


def get_validated_sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    end_offsets = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == end_offsets.get(piece.sequence_id, 0)
        end_offsets[piece.sequence_id] = piece.offset + piece.length
    return list(end_offsets.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        *map(ids_of, texts)
    ]


def test_sequence_of_size_class_k_holds_k_unsplit_documents():
    lengths = [60, 40, 30, 45, 26, 33, 90]
    pieces = [
        Piece(doc_id, length, 0, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    ]
    sequences = pack_harmonic(pieces, PackingConfig(capacity=100, slack=1))
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [0],
        [1, 3],
        [2, 4, 5],
        [6],
    ]


def test_document_is_split_into_slot_sized_pieces():
    assert list(PackingConfig().piece_lengths(5596)) == [2048, 2048, 1024, 476]
    assert list(PackingConfig().piece_lengths(1500)) == [1024, 409, 67]
    assert list(PackingConfig().piece_lengths(2030)) == [2030]


def test_pieces_reconstruct_original_documents(spark, vocabulary, ids_of):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000),
        *(generate_text(rng.randint(1, 60), seed) for seed in range(150)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    pieces = pack_documents(
        docs_df, vocabulary, PackingConfig(capacity=128, classes=8)
    ).collect()
    assert max(get_validated_sequence_lengths(pieces)) == 128
    reconstructed = {
        doc_id: np.frombuffer(
            b"".join(piece.token_ids for piece in doc_pieces), TOKEN_DTYPE
        ).tolist()
        for doc_id, doc_pieces in groupby(
            sorted(pieces), key=lambda piece: piece.doc_id
        )
    }
    assert reconstructed == {
        doc_id: ids_of(text) + [1] for doc_id, text in enumerate(texts)
    }


def test_null_and_duplicate_ids_are_packed_and_padded(spark, vocabulary):
    docs_df = documents(spark, ["a", "a", None], [7, 7, None], partitions=1)
    pieces_df = pack_documents(docs_df, vocabulary, PackingConfig(capacity=8))
    (sequence,) = assemble_sequences(pieces_df, capacity=8, pad_id=9).collect()
    assert np.frombuffer(sequence.token_ids, TOKEN_DTYPE).tolist() == [
        64,
        1,
        64,
        1,
        1,
        9,
        9,
        9,
    ]
    assert sequence.piece_lengths == [2, 2, 1]


def test_packing_is_deterministic_across_task_retries(spark, vocabulary):
    docs_df = documents(spark, [generate_text(n, n) for n in range(80)])
    assert_same_rows(
        pack_documents(fail_first_task_attempt(docs_df), vocabulary),
        pack_documents(docs_df, vocabulary),
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_query_packs_every_token_with_low_padding(spark, medium_dir, ids_of):
    table = read_sample_table(medium_dir, "documents").to_pydict()
    expected_ids = {
        doc_id: np.array(ids_of(text) + [1], TOKEN_DTYPE)
        for doc_id, text in zip(table["doc_id"], table["text"])
    }
    pieces = queries.harmonic_packing(spark, medium_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            expected_ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = get_validated_sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, expected_ids.values()))
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)
