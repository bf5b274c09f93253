"""Tests for SentencePiece encoding and decoding against the reference library."""

import random
import struct
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sensorlake.llm import queries
from sensorlake.llm.documents import resolve_tokenizer_path
from sensorlake.llm.pieces.decoding import decode_documents
from sensorlake.llm.pieces.encoding import encode_documents
from sensorlake.llm.pieces.lattice import Lattice
from sensorlake.llm.pieces.scan import max_plus, states_between
from sensorlake.llm.pieces.vocabulary import Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aeinrst =-.é日🙂\n▁1",
    "the",
    "tion",
    "   ",
    "====",
    "aaaa",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def lattice(model):
    return Lattice(Vocabulary(model.read_bytes()))


def build_unigram_model(scores, byte_fallback=True):
    """Serialise a synthetic unigram model from a mapping of pieces to scores."""

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    return b"".join(pieces) + encode_field(2, bytes([24, 1, 152, 2, byte_fallback]))


def encode_by_scan(lattice, text, chunk_size):
    chunks = lattice.chunks(lattice.normalise(text), chunk_size)
    boundary_states = states_between([*map(lattice.transfer_matrix, chunks)], 0, 0)
    chunks_with_states = [
        (chunk, *states) for chunk, states in zip(chunks, boundary_states)
    ]
    return lattice.backtrace(chunks_with_states).flatten().to_pylist()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 40),
)
def test_encoding_matches_sentencepiece_for_any_chunk_size(
    lattice, library, text, size
):
    assert encode_by_scan(lattice, text, size) == library.encode(text)


@pytest.mark.parametrize("run", [" ", "a", "=", "ab"])
def test_encodes_long_runs_without_split_points(lattice, library, run):
    assert encode_by_scan(lattice, run * 30_001, 2_000) == library.encode(run * 30_001)


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_unigram_encoding_finds_highest_scoring_path(size):
    rng = random.Random(size)
    pieces = ["▁", "a", "b", "ab", "ba", "aa", "aba", "bab", "abba", "▁a", "baaab"]
    lattice = Lattice(
        Vocabulary(build_unigram_model({piece: -rng.uniform(1, 4) for piece in pieces}))
    )
    processor = lattice.vocabulary.processor
    for _ in range(30):
        text = "".join(rng.choices("ab c", [10, 10, 1, 1], k=60))
        ids = encode_by_scan(lattice, text, size)
        expected = processor.encode(text)
        assert processor.decode(ids) == processor.decode(expected)
        assert sum(processor.get_score(ids)) == pytest.approx(
            sum(processor.get_score(expected))
        )


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary(build_unigram_model({"a": -1}, byte_fallback=False))


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(8).normal(size=(3, 4, 4))
    assert reduce(max_plus, [a, b, c]) == pytest.approx(max_plus(a, max_plus(b, c)))


def test_multi_level_scan_encodes_documents_with_many_chunks(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2_000),
        "a" * 1_001,
        " " * 700,
        "=" * 333,
        generate_text(90),
        generate_text(90),
        generate_text(80),
    ]
    doc_ids = [*range(len(texts) - 4), None, 99, 99, 99]
    docs_df = with_conflicting_columns(documents(spark, texts, doc_ids))
    encoded_df = encode_documents(docs_df, model, chunk_chars=100, fan_in=6)
    assert_same_rows(
        encoded_df.select("doc_id", "ids"),
        zip(doc_ids, library.encode([text or "" for text in texts])),
    )


def test_decoding_matches_sentencepiece(spark, model, library):
    rng = random.Random(9)
    candidate_ids = [
        0,
        1,
        2,
        35,
        13,
        198,
        172,
        229,
        131,
        243,
        259,
        261,
        28705,
        28706,
        31999,
    ]
    rows = [rng.choices(candidate_ids, k=rng.randint(0, 8)) for _ in range(300)]
    edge_cases = {None: "", (None, -1, 32_000): " ⁇ " * 3}
    ids = pa.array([*rows, *edge_cases], pa.list_(pa.int32()))
    decoded_df = decode_documents(create_df(spark, ids=ids), model)
    assert_same_rows(
        decoded_df.select("text"),
        zip([*map(library.decode, rows), *edge_cases.values()]),
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )


def test_query_matches_sentencepiece_and_round_trips_losslessly(
    spark, medium_dir, library
):
    table = read_sample_table(medium_dir, "documents").to_pydict()
    expected = [
        (doc_id, ids, True)
        for doc_id, ids in zip(table["doc_id"], library.encode(table["text"]))
    ]
    result_df = queries.sentencepiece_round_trip(spark, medium_dir)
    assert_same_rows(result_df.select("doc_id", "ids", "is_lossless"), expected)
