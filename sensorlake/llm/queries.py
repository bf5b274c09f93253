"""Queries that run each corpus operator on a full table in ``data_dir``, one report row per item."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.llm.documents import resolve_tokenizer_path
from sensorlake.llm.language.clues import extract_document_signals, extract_page_signals
from sensorlake.llm.language.fusion import identify_languages
from sensorlake.llm.language.text_model import TextModel
from sensorlake.llm.minhash.dedup import near_duplicate_groups
from sensorlake.llm.minhash.sketches import SimilarityConfig
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.pieces.decoding import decode_documents
from sensorlake.llm.pieces.encoding import encode_documents
from sensorlake.llm.pii.detection import detect_pii, fit_tagger
from sensorlake.llm.pii.patterns import PATTERN_KINDS
from sensorlake.llm.quality_rules import evaluate_quality
from sensorlake.llm.sharding import Layout, document_size, reshard
from sensorlake.llm.substrings.dedup import find_repeats
from sensorlake.llm.vectors.index import PivotIndex
from sensorlake.llm.warc.archives import (
    read_archives,
    split_into_chunks,
    write_archives,
)
from sensorlake.llm.warc.pages import archived_pages, pages_to_records
from sensorlake.operators.reshape import union_all
from sensorlake.sources.scratch import create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's and document's language with a text model fitted on labelled documents.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    model = TextModel.fit(docs)
    doc_languages = identify_languages(extract_document_signals(docs), "doc_id", model)
    page_languages = identify_languages(extract_page_signals(pages), "page_id", model)
    return union_all([doc_languages, page_languages]).select(
        "doc_id", *page_languages.columns
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing 50-byte substrings seen in earlier documents."""
    repeats = find_repeats(read_table(spark, data_dir, "documents"), window=50)
    summary_cols = alias_columns(
        n_spans=size("removed_spans").cast("long"), kept_sha256=sha2("kept_bytes", 256)
    )
    return repeats.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches for every 50th vector, quantising components to steps of 1/256."""

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def warc_round_trip(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, in scratch space by default, and report the archive contents."""
    location = location or create_scratch_folder(spark, "archives")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages_to_records(read_table(spark, data_dir, "pages"), captured_at=now)
    write_archives(split_into_chunks(records), location)
    return archived_pages(read_archives(spark, location))


def harmonic_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: the counts and digest of pattern matches, and all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    return detect_pii(docs, fit_tagger(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, source boilerplate counts and ``kept`` flag."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("removed_lines")


def min_cost_resharding(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reshard the documents into eight shards of equal byte size and report each row's placement."""
    source_layout = Layout.of_table(spark, f"{data_dir}/documents.parquet")
    new_layout = reshard(
        source_layout, [1] * 8, location or create_scratch_folder(spark, "shards")
    )
    return new_layout.read().select(
        "doc_id",
        document_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        # Only key-based sharding can predict where a row would go if a shard were added.
        lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether the round trip is lossless."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model_path)
    return decode_documents(encoded, model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
        (crc32("text") == col("text_crc32")).alias("is_lossless"),
    )
