"""Encode documents to SentencePiece token ids, distributing large documents across tasks.

Long texts are split into chunks at arbitrary character offsets. Each chunk yields a matrix of best
scores between its entry and exit states, a max-plus scan selects the state at every boundary, and
each chunk is then backtraced independently. The ids match those of the unsplit text. A single-chunk
text has only one entry and one exit state, so it is encoded map-side, without a shuffle.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    crc32,
    explode,
    flatten,
    format_string,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.llm.pieces.lattice import TOKEN_IDS_TYPE, Chunk, lattice_of
from sensorlake.llm.pieces.scan import compute_boundary_states
from sensorlake.llm.tasks import prepare_workers, rebatch_by_text_size, text_udf
from sensorlake.sources.scratch import materialise

_CHUNK_TYPE = pa.struct({"text": pa.string(), "start": pa.int32(), "stop": pa.int32()})


def encode_documents(
    docs: DataFrame, model_path: Path, chunk_chars: int = 2**14, fan_in: int = 64
) -> DataFrame:
    """Tokenise each row's text and return ``doc_id``, SentencePiece ``ids`` and ``text_crc32``.

    The checksum allows decoded text to be verified without the original. Executors do not need
    access to ``model_path``. ``chunk_chars`` and ``fan_in`` control how the work is split; their
    only possible effect on the output is tie-breaking between a unigram model's best paths.

    Null or empty text yields no ids. Every row is encoded, even with a null or duplicate
    ``doc_id``. Other columns are ignored, and an empty input returns an empty DataFrame.
    """
    if chunk_chars < 1 or fan_in < 2:
        raise ValueError("chunk_chars must be at least 1, and fan_in at least 2.")
    model_bytes = Path(model_path).read_bytes()
    text = make_valid_utf8(coalesce("text", lit("")))
    df = prepare_workers(docs).select(
        "doc_id", *alias_columns(text=text, text_crc32=crc32(text))
    )

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        lattice = lattice_of(model_bytes)
        return lattice.encode_closed([*map(lattice.normalise, texts.to_pylist())])

    is_short = octet_length("text") <= chunk_chars
    ids = text_udf(encode_short_texts, TOKEN_IDS_TYPE)("text").alias("ids")
    short_df = df.filter(is_short).select("doc_id", ids, "text_crc32")
    return short_df.unionByName(
        _encode_in_chunks(df.filter(~is_short), model_bytes, chunk_chars, fan_in)
    )


def _encode_in_chunks(
    df: DataFrame, model_bytes: bytes, chunk_chars: int, fan_in: int
) -> DataFrame:
    def split_texts(texts: pa.Array) -> pa.Array:
        lattice = lattice_of(model_bytes)
        chunks = [
            lattice.chunks(lattice.normalise(text), chunk_chars)
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(_CHUNK_TYPE))

    @arrow_udf("array<array<double>>")
    def compute_matrices(chunks: pa.Array) -> pa.Array:
        matrices = (
            lattice_of(model_bytes).transfer_matrix(Chunk(**chunk.as_py()))
            for chunk in chunks
        )
        return pa.array(
            [matrix.tolist() for matrix in matrices], pa.list_(pa.list_(pa.float64()))
        )

    # A content hash keeps the key deterministic across retries. Duplicate rows are encoded once.
    doc_key = sha2(format_string("%s:%s", "doc_id", sha2("text", 256)), 256).alias(
        "document"
    )
    exploded_chunks = posexplode(
        text_udf(split_texts, pa.list_(_CHUNK_TYPE))("text")
    ).alias("node", "chunk")
    chunks_df = df.select("*", doc_key).select(
        "document", "doc_id", "text_crc32", exploded_chunks
    )
    chunks_df = materialise(chunks_df.groupBy(*chunks_df.columns).count(), "chunks")
    max_chunks = (chunks_df.agg(F.max("node")).first()[0] or 0) + 1
    matrices_df = chunks_df.select(
        "document", "node", compute_matrices("chunk").alias("matrix")
    )
    resolved_df = chunks_df.join(
        compute_boundary_states(matrices_df, max_chunks, fan_in), ["document", "node"]
    )

    ordered_ids = sort_array(collect_list(struct("node", "ids")))["ids"]
    by_document = _backtrace(resolved_df, model_bytes).groupBy(
        "document", "doc_id", "text_crc32", "count"
    )
    copy_index = explode(sequence(lit(1), "count"))
    encoded_df = by_document.agg(flatten(ordered_ids).alias("ids")).withColumn(
        "copy", copy_index
    )
    return encoded_df.select("doc_id", "ids", "text_crc32")


def _backtrace(chunks_df: DataFrame, model_bytes: bytes) -> DataFrame:
    """Replace the ``chunk``, ``entry`` and ``exit`` columns with the chunk's token ``ids``."""
    passthrough_df = chunks_df.drop("chunk", "entry", "exit")
    passthrough_cols = passthrough_df.columns

    def backtrace_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            rows = zip(
                *batch.select([*Chunk._fields, "entry", "exit"]).to_pydict().values()
            )
            resolved_chunks = [
                (Chunk(*fields), entry, exit) for *fields, entry, exit in rows
            ]
            yield batch.select(passthrough_cols).append_column(
                "ids", lattice_of(model_bytes).backtrace(resolved_chunks)
            )

    output_schema = passthrough_df.withColumn(
        "ids", lit(None).cast("array<int>")
    ).schema
    return chunks_df.select(*passthrough_cols, "chunk.*", "entry", "exit").mapInArrow(
        backtrace_batches, output_schema
    )
