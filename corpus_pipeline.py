"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
Outputs are materialised as Parquet, so losing an executor never recomputes an earlier stage.
``python corpus_pipeline.py DATA_DIR FOLDER`` persists these tables and resumes an interrupted run.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sensorlake.llm.documents import resolve_tokenizer_path
from sensorlake.llm.minhash.dedup import drop_near_duplicates
from sensorlake.llm.packing import assemble_sequences, pack_documents
from sensorlake.llm.pii.detection import fit_tagger, redact_pii
from sensorlake.llm.quality_rules import filter_documents
from sensorlake.llm.queries import BYTE_BPE_FILE, read_table
from sensorlake.llm.stages import materialise_stages
from sensorlake.llm.substrings.dedup import remove_repeats
from sensorlake.session import build_session
from sensorlake.sources.filesystem import escape_glob
from sensorlake.sources.scratch import materialise


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after a stage that may have changed ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or heavily stripped documents."""
    return _refresh_char_counts(filter_documents(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in an earlier document."""
    return _refresh_char_counts(remove_repeats(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII by replacing addresses, numbers, names and secrets with their entity type."""
    return _refresh_char_counts(redact_pii(docs, fit_tagger(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("harmonic_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the chunks with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Write each stage's output and the padded training sequences, and print their locations."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of documents.parquet"
    )
    parser.add_argument("folder", metavar="FOLDER", help="where the results are kept")
    options = parser.parse_args(arguments)

    spark = build_session("sensorlake corpus pipeline")
    docs = read_table(spark, options.data_dir, "documents")
    stages = [
        *STAGES,
        ("sequences", lambda spark, chunks, sf_dir: assemble_sequences(chunks)),
    ]
    for name, location in materialise_stages(
        docs, stages, options.data_dir, options.folder
    ).items():
        row_count = spark.read.parquet(escape_glob(location)).count()
        print(f"{name:<20} {row_count:>14} rows in {location}")


if __name__ == "__main__":
    main()
