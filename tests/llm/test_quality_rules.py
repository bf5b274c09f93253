"""Tests for the quality rules against hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from sensorlake.llm import queries
from sensorlake.llm.crosscheck import QUALITY_RESULTS_SQL
from sensorlake.llm.quality_rules import (
    QualityThresholds,
    filter_documents,
    evaluate_quality,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)

STRICT_LIMITS = QualityThresholds(line_documents=2, line_percent=10, min_words=5)
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FOOTER = generate_text(12, "footer")


@pytest.fixture(scope="module")
def hot_host(spark):
    """Generate enough documents for a single host that no line appears in 2% or more of them."""
    notice = generate_text(60, "notice")
    template = generate_text(60, "template")

    def generate_variant(name, n_lines, variant_id):
        lines = [generate_text(20, f"{name} {i}") for i in range(n_lines)]
        lines[variant_id % n_lines] += " " + generate_text(1, f"edit {variant_id}")
        return "\n".join(lines)

    texts_by_kind = {
        "footed": [f"{generate_text(60, f'footed {i}')}\n{FOOTER}" for i in range(50)],
        "near copy": [
            f"{generate_variant('story', 10, i)}\n{FOOTER}" for i in range(40)
        ],
        "loose copy": [generate_variant("report", 3, i) for i in range(60)],
        "few copies": [generate_variant("letter", 10, i) for i in range(23)],
        "noticed": [
            f"{generate_text(70, f'noticed {i}')}\n{notice}" for i in range(21)
        ],
        "stub": [f"{generate_text(3, f'stub {i}')}\n{notice}" for i in range(15)],
        "templated": [
            f"{generate_text(30, f'templated {i}')}\n{template}" for i in range(30)
        ],
        "over": [f"{generate_text(60, f'over {i}')}\nread more" for i in range(21)],
        "at": [f"{generate_text(60, f'at {i}')}\nthank you" for i in range(20)] * 2,
        "plain": [generate_text(5, i) for i in range(5_000)],
    }
    kinds, texts = zip(
        *((kind, text) for kind, texts in texts_by_kind.items() for text in texts)
    )
    return documents(spark, texts, source=["a"] * len(texts), kind=kinds)


@pytest.fixture(scope="module")
def hot_verdicts(hot_host):
    """Map each document kind to its (kept, removed_lines) results, ordered by doc_id."""
    results_by_kind = {}
    for row in (
        evaluate_quality(hot_host).join(hot_host, "doc_id").orderBy("doc_id").collect()
    ):
        results_by_kind.setdefault(row.kind, []).append((row.kept, row.removed_lines))
    return results_by_kind


def test_computes_per_document_metrics(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \t\v\f\r\n\n \n ": (0, 0, 0, 0, 0, True),
        "é🙂 x #*$%&|<>!": (2, 13, 8, 0, 0, True),
        "a\na\n\n\na \na": (4, 4, 0, 2, 4, True),
        "a b c x a b c y a b": (10, 10, 0, 0, 6, True),
        "a b c A b c": (6, 6, 0, 0, 0, True),
        generate_text(49): (49, 294, 0, 0, 0, True),
        f"{generate_text(13)} {generate_text(26, 1)} {generate_text(13)}": (
            52,
            312,
            0,
            0,
            26,
            False,
        ),
        f"{generate_text(13)} {generate_text(25, 1)} {generate_text(13)}": (
            51,
            306,
            0,
            0,
            26,
            True,
        ),
        f"{generate_text(100_000, 2)} {generate_text(3, 2)}": (
            100_003,
            600_018,
            0,
            0,
            6,
            False,
        ),
    }
    docs_df = documents(spark, list(expected), source=[None] * len(expected))
    assert to_tuples(
        evaluate_quality(docs_df).orderBy("doc_id").select(*METRIC_COLUMNS)
    ) == [*expected.values()]


def test_boilerplate_is_removed_only_on_host_where_frequent(spark):
    footers = [
        "Page 1 of 9",
        "page  2 OF 9!",
        "Page 3 of 9",
        "Page 4 of 9",
        "Page 5 of 9",
    ]
    texts = [
        f"{generate_text(8, i)}\n{footer}\n-----" for i, footer in enumerate(footers)
    ]
    docs_df = documents(spark, texts, source=[None, None, None, "other", "other"])
    cleaned_rows = to_tuples(
        filter_documents(docs_df, limits=STRICT_LIMITS).orderBy("doc_id").select("text")
    )
    assert [text for (text,) in cleaned_rows] == [
        f"{generate_text(8, i)}\n-----" for i in range(3)
    ] + texts[3:]


def test_rejects_document_when_most_words_are_removed(spark):
    texts = [
        f"{generate_text(6)}\n{generate_text(n_unique, n_unique)}"
        for n_unique in (5, 6, 7)
    ]
    quality_df = evaluate_quality(
        documents(spark, texts, source=["a"] * 3), limits=STRICT_LIMITS
    )
    result_df = quality_df.select(
        "doc_id", "base_failed", "kept", "removed_lines", "n_removed_words"
    )
    assert_same_rows(
        result_df, [(doc_id, False, doc_id > 0, [0], 6) for doc_id in range(3)]
    )


def test_duplicate_documents_and_lines_repeated_within_document_count_once(spark):
    texts = [generate_text(9)] * 6 + [f"{generate_text(30, 1)}\nhome\nhome\nhome"]
    quality_df = evaluate_quality(
        documents(spark, texts, source=["a"] * 7), limits=STRICT_LIMITS
    )
    assert to_tuples(quality_df.select("kept", "n_removed_words").distinct()) == [
        (True, 0)
    ]


def test_keeps_infrequent_line_on_large_host(spark):
    texts = [generate_text(8, i) + "\nthank you" * (i < 4) for i in range(40)]
    quality_df = evaluate_quality(
        documents(spark, texts, source=["a"] * 40), limits=STRICT_LIMITS
    )
    assert quality_df.filter("n_removed_words > 0").count() == 0


def test_removes_line_above_frequency_cap_regardless_of_host_size(hot_verdicts):
    assert hot_verdicts["footed"] == [(True, [1])] * 50
    assert hot_verdicts["over"] == hot_verdicts["noticed"] == [(True, [1])] * 21
    assert hot_verdicts["at"] == [(True, [])] * 40


def test_rejects_documents_dominated_by_lines_above_frequency_cap(hot_verdicts):
    assert hot_verdicts["stub"] == [(False, [1])] * 15
    assert hot_verdicts["templated"] == [(True, [])] + [(False, [1])] * 29


def test_frequency_cap_does_not_reject_entire_near_duplicate_groups(hot_verdicts):
    assert hot_verdicts["near copy"] == [(True, [10])] * 40
    assert hot_verdicts["few copies"] == [(True, [])] * 23
    assert hot_verdicts["loose copy"][0] == (True, [])


def test_query_matches_reference_sql_on_hot_host(spark, hot_host, tmp_path):
    pq.write_table(hot_host.toArrow(), tmp_path / "documents.parquet")
    result_df = queries.quality_rules(spark, str(tmp_path))
    assert_matches_sql(result_df, QUALITY_RESULTS_SQL, tmp_path)


def test_filter_preserves_null_and_duplicate_ids_and_extra_columns(spark):
    valid_text = generate_text(60) + "\n\n"
    ids = [1, 1, 1, None, None]
    texts = [valid_text, valid_text, "too short", valid_text, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids, source=["a"] * 5))
    assert filter_documents(docs_df).columns == docs_df.columns
    assert_same_rows(
        filter_documents(docs_df),
        [(doc_id, valid_text, "a", *CONFLICTING_COLUMNS) for doc_id in (1, 1, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_documents(documents(spark, [], source=[])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.quality_rules(spark, medium_dir)
    assert_matches_sql(result_df, QUALITY_RESULTS_SQL, medium_dir)
