"""Naive Bayes language classifier over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from sensorlake.llm.arrays import flatten_bytes
from sensorlake.llm.tasks import prepare_workers, rebatch_by_text_size

# Together these limit the broadcast model to 64 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_SMOOTHING = 0.1
# Preserves a-z and non-ASCII bytes, lower-cases A-Z and maps all other ASCII to 0.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalpha()
        for byte in range(256)
    ],
    np.uint8,
)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    padded = np.insert(_CASE_FOLD_TABLE[data], offsets, 0).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    letter_indices = np.flatnonzero(padded[1:-1] > 0)
    buckets = (trigrams[letter_indices] * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        letter_indices, offsets + np.arange(len(offsets))
    )


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of every trigram bucket for each of the ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "TextModel":
        """Fit the model on the full ``text`` of every row with a ``lang`` label, such as ``de``."""
        labelled_df = prepare_workers(docs).filter("lang IS NOT NULL")
        labelled_df = labelled_df.select(lower("lang").alias("lang"), "text")
        language_rows = (
            labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(
                f"A model can tell at most {MAX_LANGUAGES} languages apart."
            )
        languages = tuple(sorted(row.lang for row in language_rows))
        n_cells = len(languages) << _BUCKET_BITS

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_cells, np.int64)
            for batch in rebatch_by_text_size(batches):
                buckets, offsets = _hash_trigrams(batch["text"])
                lang_indices = np.searchsorted(languages, batch["lang"].to_pylist())
                np.add.at(
                    counts,
                    np.repeat(lang_indices << _BUCKET_BITS, np.diff(offsets)) + buckets,
                    1,
                )
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "seen": counts[cells]})

        partial_counts_df = labelled_df.mapInArrow(
            count_trigrams, "cell long, seen long"
        )
        totals = (
            partial_counts_df.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
        )
        counts = np.full((len(languages), 1 << _BUCKET_BITS), _SMOOTHING)
        counts.flat[totals["cell"].to_numpy()] += totals["seen"].to_numpy()
        return cls(
            languages,
            np.log(counts / counts.sum(axis=1, keepdims=True), dtype=np.float32),
        )

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-language log likelihoods, shifted so that the maximum is 0.

        Texts without letters return null. Overlapping trigrams are strongly correlated, so scores
        are divided by the square root of the trigram count. This lets other evidence outweigh a
        short or mixed-language text.
        """
        buckets, offsets = _hash_trigrams(texts)
        lengths = np.diff(offsets)
        has_trigrams = lengths > 0
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_index, log_probs in enumerate(self.log_probabilities):
            log_likelihoods = np.add.reduceat(
                log_probs[buckets], offsets[:-1][has_trigrams], dtype=np.float64
            )
            scores[has_trigrams, lang_index] = log_likelihoods / np.sqrt(
                lengths[has_trigrams]
            )
        scores -= scores.max(axis=1, keepdims=True)
        score_offsets = np.arange(len(texts) + 1) * len(self.languages)
        return pa.ListArray.from_arrays(
            score_offsets, scores.ravel(), mask=pa.array(~has_trigrams)
        )
