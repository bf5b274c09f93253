"""Detect and redact PII in documents using regex patterns and a skip-chain CRF tagger.

Each document is labelled in full by the task that reads it, so no shuffle is needed.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length

from sensorlake.llm.pii.examples import CUES, NAME_CUES, generate_synthetic_examples
from sensorlake.llm.pii.patterns import Span, find_pattern_spans
from sensorlake.llm.pii.tagger import Tagger
from sensorlake.llm.samples import bounded_sample
from sensorlake.llm.tasks import prepare_workers, text_udf

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_MAX_SAMPLE_TEXT_BYTES = 20_000


def fit_tagger(docs: DataFrame, sample_size: int = 400, seed: int = 0) -> Tagger:
    """Train a tagger for names, secrets and account numbers on an unlabelled corpus.

    Training data is built by inserting synthetic PII into up to ``sample_size`` texts of at most
    20,000 bytes each. For labelled data, use :meth:`Tagger.fit` instead.
    """
    eligible_df = docs.filter(octet_length("text").between(1, _MAX_SAMPLE_TEXT_BYTES))
    sample_df = bounded_sample(
        eligible_df.select("doc_id", "text"), "doc_id", sample_size, seed
    )
    texts = [text for (text,) in sample_df.select(make_valid_utf8("text")).collect()]
    return Tagger.fit(
        generate_synthetic_examples(texts, sample_size, seed), CUES, name_cues=NAME_CUES
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in code points. Regex matches come first (email, ip, card, phone), followed by the
    tagger spans that don't overlap them. Spans are ordered by kind, then by start offset.

    Null or empty text yields no spans. Texts are labelled in full, so memory use is proportional
    to text length. Every row produces a result regardless of its id; other columns are ignored.
    """
    spans_col = _apply_span_udf(docs, tagger, lambda _, spans: spans, SPANS_TYPE)
    return docs.select("doc_id", spans_col.alias("spans"))


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Text without spans is unchanged, and null stays null. All rows
    and other columns are preserved.
    """
    return docs.withColumn(
        "text", _apply_span_udf(docs, tagger, _redact_text, pa.string())
    )


def _apply_span_udf(
    docs: DataFrame,
    tagger: Tagger,
    transform: Callable[[str, list[Span]], object],
    return_type: pa.DataType,
) -> Column:
    # Safe to broadcast: the tagger's size depends only on its cue words and PII kinds.
    broadcast_tagger = prepare_workers(docs).sparkSession.sparkContext.broadcast(tagger)

    def process_batch(texts: pa.Array) -> pa.Array:
        tagged = zip(texts.to_pylist(), broadcast_tagger.value.tag(texts))
        return pa.array(
            [
                transform(text, _combine_spans(text or "", spans))
                for text, spans in tagged
            ],
            return_type,
        )

    return text_udf(process_batch, return_type)(make_valid_utf8("text"))


def _combine_spans(text: str, tagger_spans: Sequence[Span]) -> list[Span]:
    pattern_spans = find_pattern_spans(text)
    return pattern_spans + sorted(
        _exclude_overlapping_spans(pattern_spans, tagger_spans)
    )


def _exclude_overlapping_spans(
    existing: Sequence[Span], spans: Sequence[Span]
) -> Iterator[Span]:
    existing = sorted(existing, key=lambda span: span.start)
    running_max_end = list(accumulate((span.end for span in existing), max, initial=0))
    for span in spans:
        if (
            running_max_end[bisect_left(existing, span.end, key=lambda s: s.start)]
            <= span.start
        ):
            yield span


def _redact_text(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join([*parts, text[cursor:]])
