"""Test language identification on held-out rows, and each metadata signal on ambiguous text."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, trim

from loanlens.llm import pages, queries
from loanlens.llm.language import (
    document_evidence,
    identify_languages,
    filter_by_language,
)
from loanlens.llm.language_model import fit_language_model
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_sample_column
from tests.support import sample_export

EVIDENCE_SCHEMA = "doc_id long, text string, declared string, host string"
# The two synthetic languages differ only by letter substitution, so their shared word is equally
# likely in both.
TRANSLATION_TABLE = str.maketrans("abcdef", "uvwxyz")
SHARED = "mono"
GERMAN = generate_text(Random(9), 400, "ab cd ef da fe")
FRENCH = GERMAN.translate(TRANSLATION_TABLE)


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (1, f"{GERMAN} {SHARED}", "de-AT"),
        (2, f"{FRENCH} {SHARED}", "FR"),
        (3, "x", None),
    ]
    return fit_language_model(frame(rows, "doc_id long, text string, lang string"))


@pytest.fixture(scope="module")
def identify(frame, model):
    def predict(test_rows, background_rows=()):
        rows = [(n, *row) for n, row in enumerate([*test_rows, *background_rows])]
        return sorted(
            identify_languages(frame(rows, EVIDENCE_SCHEMA), model).collect()
        )[: len(test_rows)]

    return predict


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(identify):
    background = [(GERMAN, None, f"site{n}.com") for n in range(60)]
    background += [
        (FRENCH, None, "a.journal.com"),
        (FRENCH, "nl", "b.journal.com"),
    ] * 10
    background += [(GERMAN, None, "c.journal.com")] * 10
    background += [(FRENCH, None, f"site{n}.paris") for n in range(10)]
    cases = {
        (SHARED, None, None): "de",
        (SHARED, "fr-CA", None): "fr",
        (SHARED, "nl", None): "fr",
        (SHARED, None, "new.fr"): "fr",
        (SHARED, None, "new.paris"): "fr",
        (SHARED, None, "a.journal.com"): "fr",
        (SHARED, None, "new.journal.com"): "fr",
        (SHARED, None, "c.journal.com"): "de",
        (GERMAN, "fr", "a.journal.com"): "de",
    }
    assert [row.lang for row in identify(list(cases), background)] == list(
        cases.values()
    )


def test_posterior_matches_manual_calculation(identify):
    (actual,) = identify(
        [(f"{SHARED} " * 20, None, "site")], [(FRENCH, None, "site")] * 3
    )
    corpus_prior = np.array([1 + 0.5, 1 + 3.5]) / 7
    host_counts = np.array([0, 3]) + 5 * corpus_prior
    assert (actual.lang, actual.confidence) == (
        "fr",
        pytest.approx(host_counts[1] / host_counts.sum(), abs=1e-4),
    )


def test_rejects_texts_without_letters_or_in_unknown_languages(identify):
    texts = [None, "", "12 !!! a@b.cd", "это совсем другой язык", "这是另一种语言"]
    actual = identify(
        [(text, "de", "site.de") for text in texts], [(GERMAN, "de", "site.de")] * 9
    )
    assert {(row.lang, row.accepted) for row in actual} == {("und", False)}


def test_language_filter_returns_matching_rows_unchanged(documents, model):
    texts = [GERMAN * 300, GERMAN, GERMAN, FRENCH, GERMAN, *EDGE_CASE_TEXTS[:3]]
    docs = documents(texts, [0, 1, 1, 2, None, 3, 4, 5]).withColumn("source", lit(None))
    assert filter_by_language(docs, model).collect() == docs.collect()[:5]
    assert (
        filter_by_language(docs, model, wanted=["fr"]).collect() == docs.collect()[3:4]
    )


def test_unlabelled_or_empty_input_returns_no_rows(frame):
    docs = frame(
        [(1, "text", None, "a")], "doc_id long, text string, lang string, source string"
    )
    assert filter_by_language(docs, fit_language_model(docs)).isEmpty()
    assert filter_by_language(
        docs.limit(0), fit_language_model(docs.limit(0))
    ).isEmpty()


def test_parses_html_and_urls(frame):
    # The URLs and pages are made up for the test.
    noisy_html = "<HTML x LANG='de-AT'><nav>a</nav>b<!--c-->&amp;<script>d"
    rows = [
        ("HTTPS://me@News.Example.co.uk:8/x", noisy_html),
        (None, "advert<article>story</article>links"),
        (
            "//10.0.0.1/",
            '<meta http-equiv="Content-Language" content="fr"><p>1 < 2</p>',
        ),
        ("nowhere", None),
    ]
    host = pages.extract_host("url")
    parsed = frame(rows, "url string, html string").select(
        pages.extract_domain(host),
        pages.extract_tld(host),
        pages.declared_language("html"),
        trim(pages.visible_text("html")),
    )
    assert parsed.collect() == [
        ("example.co.uk", "uk", "de-AT", "b"),
        (None, None, None, "story"),
        ("10.0.0.1", None, "fr", "1 < 2"),
        (None, None, None, None),
    ]


def test_holdout_accuracy_meets_minimum(spark):
    docs = queries.read_corpus_table(spark, sample_export("sf0.01"), "documents")
    model = fit_language_model(docs.filter("doc_id % 2 = 0"), rows_per_language=40)
    actual = identify_languages(
        document_evidence(docs.filter("doc_id % 2 = 1")), model
    ).collect()
    expected = read_sample_column("sf0.01", "documents", "lang")
    assert (
        np.mean([row.accepted and row.lang == expected[row.doc_id] for row in actual])
        >= 0.99
    )


def test_languages_query_covers_documents_and_pages(spark):
    rows = queries.languages(spark, sample_export("sf0.001")).collect()
    urls = read_sample_column("sf0.001", "pages", "url")
    assert len(rows) == len(urls) + len(
        read_sample_column("sf0.001", "documents", "lang")
    )
    assert all(
        f"/{row.lang}/" in urls[row.page_id] for row in rows if row.doc_id is None
    )
