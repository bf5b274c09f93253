"""Helpers for transforming documents while preserving their other columns, regardless of name."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def nest_doc_struct(docs: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the keys and nest each row in a ``doc`` struct to avoid name collisions in joins."""
    return docs.select(*keys, struct("*").alias("doc"))


def unnest_doc_struct(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Expand the ``doc`` struct into top-level columns, optionally replacing ``text``."""
    doc = col("doc") if text is None else col("doc").withField("text", text)
    return df.select(doc.alias("doc")).select("doc.*")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return Path(tokenizer_dir, name)
