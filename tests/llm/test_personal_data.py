"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm import queries
from sensorlake.llm.pii.detection import detect_pii, fit_tagger, redact_pii
from sensorlake.llm.pii.examples import generate_synthetic_examples
from sensorlake.llm.pii.inference import Beliefs, ChainEdges, SkipEdges
from sensorlake.llm.pii.patterns import find_pattern_spans
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a@.+- (é",
    "1",
    "255",
    "256",
    "007",
    "1.2",
    "b.c",
    "4111 1111",
    "11111111",
    "+12345678",
]


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return fit_tagger(queries.read_table(spark, medium_dir, "documents"))


def find_naive_regex_matches(text):
    """Match the four PII patterns with conventional regexes, which can take quadratic time."""

    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def passes_luhn(number):
        doubled = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def get_tagged_matches(tagger, text):
    return [
        (kind, text[start:end]) for kind, start, end in tagger.tag(pa.array([text]))[0]
    ]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_naive_regexes(text):
    assert find_pattern_spans(text) == find_naive_regex_matches(text)


def test_patterns_handle_long_character_runs():
    text = f"{'a' * 1_000_000} {'1' * 500_000} {'0' * 9_000}.1.2.3"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


@pytest.mark.parametrize(
    "joined, tolerance", [([1, 1, 0, 1], 1e-6), ([1, 1, 1, 1], 0.02)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_cycle(joined, tolerance):
    rng = np.random.default_rng(7)
    unary = rng.normal(size=(3, 5))
    pairwise = rng.normal(size=(2, 3, 3))
    exact = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        chain_score = pairwise[0, labels[:-1], labels[1:]] @ joined
        score = (
            unary[labels, range(5)].sum()
            + chain_score
            + pairwise[1, labels[0], labels[4]]
        )
        exact[labels, range(5)] += np.exp(score)
    edges = [
        ChainEdges(np.array(joined, bool)),
        SkipEdges(np.array([0]), np.array([4])),
    ]
    assert Beliefs(unary, edges, pairwise).marginals() == pytest.approx(
        exact / exact.sum(0), abs=tolerance
    )


def test_skip_edges_propagate_labels_across_document(tagger):
    filler = generate_text(5_000)
    text = f"Örsted came. {filler} with Dr. Anna Örsted today {filler} ÖRSTED's and Lisbon."
    assert get_tagged_matches(tagger, text) == [
        ("name", mention) for mention in ("Örsted", "Anna Örsted", "ÖRSTED")
    ]
    chain_only_tagger = replace(
        tagger, pairwise=tagger.pairwise * np.float32([1, 0, 0])[:, None, None]
    )
    assert not {("name", "Örsted"), ("name", "ÖRSTED")} & set(
        get_tagged_matches(chain_only_tagger, text)
    )


@pytest.mark.parametrize("cue", ["ask Mr.", "my name is"])
@pytest.mark.parametrize("name", ["Brown", "Alex Brown"])
def test_tags_later_mentions_of_common_word_name(tagger, cue, name):
    text = f"{cue} {name} in a brown coat {generate_text(500)} then Brown left with BROWN's hat"
    assert get_tagged_matches(tagger, text) == [
        ("name", mention) for mention in (name, "Brown", "BROWN")
    ]


def test_tags_common_word_name_despite_earlier_non_name_cue(tagger):
    text = "the key: Brown and Mr. Brown has a brown coat and then Brown left"
    assert get_tagged_matches(tagger, text) == [("name", "Brown")] * 3


@pytest.mark.parametrize(
    "opening", ["we saw", "ask Dr. who saw", "the key is", "my account"]
)
def test_common_word_without_name_cue_is_not_tagged(tagger, opening):
    assert (
        get_tagged_matches(
            tagger, f"{opening} Brown and a brown coat. Brown shoes, then Brown hats"
        )
        == []
    )


def test_labels_do_not_leak_between_documents(tagger):
    predictions = tagger.tag(
        pa.array(["ask Mrs. Quill now", "ask Mrs.", "Quill and ink"])
    )
    assert [len(spans) for spans in predictions] == [1, 0, 0]


def test_tags_every_mention_of_frequent_name(tagger):
    text = "ask Mr. Quill now. " + "then Quill left. The end came. " * 300
    assert get_tagged_matches(tagger, text) == [("name", "Quill")] * 301


@pytest.mark.parametrize(
    "text",
    [
        "Is " * 60,
        "And " * 60,
        "IT!! IS,!! HERE!! IS!! !!",
        "Dear Sir, This Is The New York Guide",
        "Dr. .",
    ],
)
def test_noise_and_headlines_are_not_tagged_as_names(tagger, text):
    assert get_tagged_matches(tagger, text) == []


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples([], 200, seed=99)
    predictions = tagger.tag(pa.array([text for text, _ in examples]))
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predictions, examples)
    )
    assert true_positives > 0.93 * sum(map(len, predictions))
    assert true_positives > 0.93 * sum(len(expected) for _, expected in examples)


def test_redaction_masks_each_span_and_preserves_other_data(spark, tagger):
    expected = {
        "🙂 ann@example.com, 10.0.0.1 and 4111-1111-1111-1111": "🙂 [EMAIL], [IP] and [CARD]",
        "call +1 202 555 0100 or 10.0.0.1@example.com": "call [PHONE] or [EMAIL]",
        'token = "9f8e7d6c5b4a39281706f5e4" for Mr. Quill': 'token = "[SECRET]" for Mr. [NAME]',
    } | {text: text for text in EDGE_CASE_TEXTS}
    ids = [None, 1] * 5
    redacted_df = redact_pii(
        with_conflicting_columns(documents(spark, list(expected), ids)), tagger
    )
    assert_same_rows(
        redacted_df,
        [(*row, *CONFLICTING_COLUMNS) for row in zip(ids, expected.values())],
    )


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_fit_tagger_handles_corpus_without_text(spark, texts):
    docs_df = documents(spark, texts)
    pii_df = detect_pii(docs_df, fit_tagger(docs_df, sample_size=20))
    assert_same_rows(pii_df, [(doc_id, []) for doc_id in range(len(texts))])


def test_query_reports_all_pattern_matches_and_ignores_plain_prose(spark, medium_dir):
    table = read_sample_table(medium_dir, "documents").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    rows = queries.personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        matches = find_naive_regex_matches(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in matches)
        counts = [
            sum(span[0] == kind for span in matches)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert [*row[1:5], row.base_sha256] == [
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        ]
        assert row.spans.startswith(serialised_spans)
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
        assert ("secret:" in row.spans) >= ('token = "' in texts[row.doc_id])
