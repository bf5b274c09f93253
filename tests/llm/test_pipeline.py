"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from sensorlake.llm.documents import resolve_tokenizer_path
from sensorlake.llm.packing import TOKEN_DTYPE
from sensorlake.llm.queries import BYTE_BPE_FILE
from sensorlake.sources.scratch import materialise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def create_corpus_df(spark, texts, ids=None):
    docs_df = documents(
        spark, texts, ids, lang=[None] * len(texts), source=["site"] * len(texts)
    )
    return docs_df.withColumn("n_chars", length("text").cast("long"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    shared_passage = generate_text(60, 1)
    long_text = generate_text(30_000, 2)
    expected_by_input = {
        f"{generate_text(60, 100 + i)}\nAll rights reserved": generate_text(60, 100 + i)
        for i in range(12)
    }
    expected_by_input |= {
        "too short": None,
        long_text: long_text,
        f"{long_text} and more": None,
        f"{generate_text(70, 3)} {shared_passage}": f"{generate_text(70, 3)} {shared_passage}",
        f"{generate_text(70, 4)}:{shared_passage}!": f"{generate_text(70, 4)}:!",
        f"{generate_text(60, 5)} ann@example.com": f"{generate_text(60, 5)} [EMAIL]",
    }
    create_corpus_df(spark, list(expected_by_input)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))
    decoded_texts = {}
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    for doc_id, doc_pieces in groupby(pieces, key=lambda piece: piece.doc_id):
        token_ids = np.frombuffer(
            b"".join(piece.token_ids for piece in doc_pieces), TOKEN_DTYPE
        )
        decoded_texts[doc_id] = tokenizer.decode(token_ids[:-1])
    assert decoded_texts == {
        i: text for i, text in enumerate(expected_by_input.values()) if text
    }


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [*EDGE_CASE_TEXTS, generate_text(60), generate_text(60), generate_text(60, 1)],
    ],
)
def test_stages_preserve_schema_for_empty_and_edge_case_input(spark, texts):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, texts, [None, 1][: len(texts)] * (len(texts) // 2))
    )
    docs_df = docs_df.selectExpr(
        "*", "map('a', array(1.5)) tags", "now() seen", "struct(1 text) nested"
    )
    docs_df = materialise(docs_df, "documents")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        cleaned_df = materialise(stage(spark, docs_df, ""), name)
        assert cleaned_df.dtypes == docs_df.dtypes
        assert cleaned_df.filter("n_chars != length(text)").count() == 0
        docs_df = cleaned_df
    assert (
        packing_stage(spark, docs_df, "").filter("start = 0").count() == docs_df.count()
    )
