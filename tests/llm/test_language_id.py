"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull, lit, xxhash64

from sensorlake.llm import queries
from sensorlake.llm.language.clues import extract_document_signals, extract_page_signals
from sensorlake.llm.language.fusion import identify_languages
from sensorlake.llm.language.text_model import TextModel
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    create_df,
    read_sample_table,
    with_conflicting_columns,
)

ENGLISH = "the weather is fine and they walk through the old town with their children"
GERMAN = "das wetter ist schön und sie gehen mit ihren kindern durch die alte stadt"


@pytest.fixture(scope="module")
def model(spark):
    texts = [ENGLISH * 200, GERMAN * 200, None, "x"]
    languages = ["en", "DE", "en", None]
    return TextModel.fit(documents(spark, texts, lang=languages))


def pages(spark, rows, ids=None):
    urls, htmls = (pa.array([row[i] for row in rows], pa.string()) for i in range(2))
    ids = pa.array(range(len(rows)) if ids is None else ids, pa.int64())
    return extract_page_signals(
        with_conflicting_columns(create_df(spark, page_id=ids, url=urls, html=htmls))
    )


def collect_language_predictions(spark, model, rows):
    return (
        identify_languages(pages(spark, rows), "page_id", model)
        .orderBy("page_id")
        .collect()
    )


def test_classifies_held_out_documents_from_text_alone(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    is_held_out = xxhash64("text") % 3 == 0
    held_out_df = docs_df.filter(is_held_out).withColumn(
        "source", lit(None).cast("string")
    )
    model = TextModel.fit(docs_df.filter(~is_held_out))
    predictions_df = identify_languages(
        extract_document_signals(held_out_df), "doc_id", model
    ).join(docs_df, "doc_id")
    assert predictions_df.selectExpr("avg(int(language = lang))").first()[0] > 0.98


def test_pages_without_text_fall_back_to_host_then_domain_then_suffix(spark, model):
    pages_with_text = [
        ("http://de.site.com/", GERMAN),
        ("https://www.other.com/", ENGLISH),
    ] * 30
    pages_with_text += [("http://third.com/", ENGLISH)] * 30
    urls = [
        "http://me@DE.site.com:80/x",
        "http://new.site.com",
        "http://new.com",
        "http://new.at",
    ]
    host, domain, suffix, country = collect_language_predictions(
        spark, model, [(url, "<p>1</p>") for url in urls] + pages_with_text
    )[:4]
    assert [row.language for row in (host, domain, suffix, country)] == [
        "de",
        "de",
        "en",
        "de",
    ]
    assert host.probability > domain.probability > 0.5


def test_posterior_is_proportional_to_prior_times_likelihood(spark, model):
    (page,) = collect_language_predictions(
        spark, model, [("http://a.de/", "<html LANG='en-GB'>")]
    )
    prior_en, prior_de = 0.3 * 0.5, 0.3 * 0.5 + 0.7
    assert (page.language, page.declared_language, page.host_language) == (
        "en",
        "en",
        "de",
    )
    assert page.probability == pytest.approx(
        0.9 * prior_en / (0.9 * prior_en + 0.1 * prior_de)
    )


def test_visible_text_outweighs_conflicting_markup_and_host(spark, model):
    ignored_html = f"<script>{ENGLISH * 50_000}</script><!-- {ENGLISH * 9} --><nav>{ENGLISH * 9}</nav>"
    rows = [("http://a.uk/", f'<html lang="en">{ignored_html}<p>{GERMAN}')] + [
        ("http://a.uk/", ENGLISH)
    ] * 20
    page = collect_language_predictions(spark, model, rows)[0]
    assert (page.language, page.text_language, page.host_language) == ("de", "de", "en")


def test_pages_without_signals_are_undetermined(spark, model):
    rows = [
        (None, None),
        ("", ""),
        (None, '<html lang="xx">'),
        (None, GERMAN),
        (None, GERMAN),
    ]
    predictions_df = identify_languages(
        pages(spark, rows, [1, 2, 3, None, None]), "page_id", model
    )
    expected = [
        (1, "und", True),
        (2, "und", True),
        (3, "und", True),
        *[(None, "de", False)] * 2,
    ]
    assert_same_rows(
        predictions_df.select("page_id", "language", isnull("probability")), expected
    )


def test_tie_resolves_to_first_language(spark, model):
    (page,) = collect_language_predictions(spark, model, [("http://a.com/", "")])
    assert (page.language, page.probability) == ("de", 0.5)


def test_handles_empty_tables(spark, model):
    assert identify_languages(pages(spark, []), "page_id", model).count() == 0
    untrained_model = TextModel.fit(documents(spark, [], lang=[]))
    assert (
        collect_language_predictions(
            spark, untrained_model, [("http://a.de/", GERMAN)]
        )[0].language
        == "und"
    )


def test_query_predictions_match_language_in_url(spark, medium_dir):
    table = read_sample_table(medium_dir, "pages").to_pydict()
    expected = {
        page_id: re.search(r"/(\w\w)/", url)[1]
        for page_id, url in zip(table["page_id"], table["url"])
    }
    rows = queries.language_id(spark, medium_dir).collect()
    assert len(rows) == len(expected) + len(read_sample_table(medium_dir, "documents"))
    predicted = {row.page_id: row.language for row in rows if row.doc_id is None}
    assert predicted.keys() == expected.keys()
    assert sum(
        predicted[page_id] == expected[page_id] for page_id in expected
    ) > 0.98 * len(expected)
