"""Test executor-side helpers against pure-Python reference implementations."""

from __future__ import annotations

from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.errors import SettingsError
from loanlens.llm import screening
from loanlens.llm.graph import group_roots, local_connected_components
from loanlens.llm.queries import TOKENIZER_FILE
from loanlens.llm.ragged import bounded_slices
from loanlens.llm.text import Spans, TokenizedWords, iter_text_slices
from loanlens.llm.tokenizing import DocumentTokenizer, WordCachingEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    reference_token_ids,
    generate_text,
    words_of,
)

TEXTS = st.lists(st.text(st.sampled_from(" \t\n\v\f\r\x1c\xa0aB's1.é́Σ😀")), min_size=1)


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = TokenizedWords.of(pa.array(["skipped", *texts])[1:])
    assert words.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert words.distinct.take(words.codes).to_pylist() == list(
        chain(*map(words_of, texts))
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=12), min_size=1),
    st.integers(1, 5),
)
def test_window_hashes_match_iff_words_match(texts, width):
    words = TokenizedWords.of(pa.array([" ".join(text) for text in texts]))
    hashes = Spans.windows(words.lengths, width).hashes(words.hashes()).tolist()
    windows = [
        tuple(text[i : i + width])
        for text in texts
        for i in range(len(text) - width + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_bounded_slices_cover_all_rows_and_isolate_oversized_rows():
    batches = bounded_slices(
        np.array([4, 4, 30, 0, 0, 0, 0, 9]), max_size=10, max_rows=3
    )
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_text_slices_replace_nulls_and_invalid_utf8():
    # The first text is intentionally invalid UTF-8.
    texts = pa.array([b"a\xffb", None], pa.binary()).view(pa.string())
    assert [batch.to_pylist() for _, batch in iter_text_slices(texts)] == [["a�b", ""]]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def vocabulary(request):
    return request.param, DocumentTokenizer.load(request.param, end_id=7)


@settings(deadline=None, max_examples=40)
@given(texts=TEXTS)
def test_encoding_matches_full_text_tokenization(vocabulary, texts):
    tokenizer_file, tokenizer = vocabulary
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    ids, lengths = tokenizer.encode(pa.array(texts))
    expected = [reference_token_ids(text, 7, tokenizer_file) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        list(chain(*expected)),
        list(map(len, expected)),
    )


def test_cache_overflow_does_not_change_token_ids():
    encoder = WordCachingEncoder(
        DocumentTokenizer.load(TOKENIZER_FILE, 0).definition, 2_000
    )
    rng = Random(1)
    for text in (generate_text(rng, rng.choice([5, 20, 300])) for _ in range(30)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference_token_ids(text, 0)[:-1]
        )


def test_missing_tokenizer_raises_settings_error(tmp_path):
    with pytest.raises(SettingsError, match="no tokenizer"):
        DocumentTokenizer.load(TOKENIZER_FILE, 0, str(tmp_path))


def test_id_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    docs = spark.range(-3_000, 3_000).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "id AS bits"
    )
    ids_df = docs.filter("bits % 10 = 0").selectExpr("bigint(doc_id) AS doc_id")
    candidates, non_candidates = (
        set(split_df.collect()) for split_df in screening.split_by_ids(docs, ids_df)
    )
    assert candidates ^ non_candidates == set(docs.collect()) and len(candidates) < 900
    assert all(row.bits % 10 for row in non_candidates)
    monkeypatch.setattr(screening, "MAX_SCREENED_IDS", 10)
    assert [split_df.count() for split_df in screening.split_by_ids(docs, ids_df)] == [
        6_000,
        0,
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_connected_components_match_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(local_connected_components(20, left, right))
    ) == connected_components(range(20), edges)


@pytest.mark.parametrize("links_per_task", [7, 1_000])
def test_group_roots_are_independent_of_edge_partitioning(frame, links_per_task):
    path = Random(2).sample(range(-20, 20), 40)
    edges = [*zip(path, path[1:]), *[(100, n) for n in range(90, 110)], (200, 200)]
    roots_df = group_roots(
        frame(edges, "a long, b long").repartition(3), links_per_task
    )
    expected = connected_components(set(chain(*edges)), edges)
    assert dict(roots_df.collect()) == {
        n: root for n, root in expected.items() if n != root
    }
