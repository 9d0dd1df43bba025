"""Test the corpus pipeline with injected documents that exercise each stage."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from loanlens.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids, generate_text
from tests.support import sample_export

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, n_words string"
)
RNG = Random(10)
CLEAN_DOCS = dict(enumerate(generate_text(RNG, RNG.randint(30, 90)) for _ in range(40)))
PASSAGE = generate_text(RNG, 60)
LONG = generate_text(RNG, 20_000)
OWN = generate_text(RNG, 80)
INJECTED_DOCS = {
    50: LONG,
    51: f"{LONG} ka",
    52: CLEAN_DOCS[3].upper(),
    53: f"{generate_text(RNG, 80)} {PASSAGE}",
    54: f"{PASSAGE}\n{OWN}",
    55: PASSAGE,
    56: "совсем другой язык " * 9,
    57: None,
    58: "",
}


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, sample_export("sf0.001")))
        assert name == "packing" or docs.dtypes == input_dtypes
        results[name] = docs.collect()
    return results


def make_document_row(doc_id, text):
    lang = None if doc_id == 56 else "en"
    source = ["big", "small", None][doc_id % 3]
    return doc_id, text, lang, source, len(text or ""), "clashing"


@pytest.fixture(scope="module")
def stages(spark, frame):
    rows = [make_document_row(*item) for item in (CLEAN_DOCS | INJECTED_DOCS).items()]
    return run_stages(spark, frame([*rows, rows[0]], DOCUMENTS_SCHEMA))


def test_each_filter_drops_only_its_injected_documents(stages):
    ids_by_stage = [sorted(row.doc_id for row in rows) for rows in stages.values()]
    assert ids_by_stage[0] == [0, *CLEAN_DOCS, 50, 51, 52, 53, 54, 55]
    assert ids_by_stage[1] == [*CLEAN_DOCS, 50, 53, 54, 55]
    assert ids_by_stage[2] == [*CLEAN_DOCS, 50, 53, 54]


def test_substring_dedup_keeps_only_first_occurrence(stages):
    texts = CLEAN_DOCS | {50: LONG, 53: INJECTED_DOCS[53], 54: OWN}
    assert sorted(stages["substring_dedup"]) == [
        make_document_row(*item) for item in texts.items()
    ]


def test_small_sources_are_upsampled_and_every_copy_is_packed(stages):
    copy_counts = Counter(stages["source_mixing"])
    assert copy_counts.keys() <= set(stages["substring_dedup"])
    assert {n for row, n in copy_counts.items() if row.source} == {3}
    token_counts = Counter()
    for piece in stages["packing"]:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        row.doc_id: n * len(reference_token_ids(row.text, 1))
        for row, n in copy_counts.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_edge_case_rows(spark, frame, name):
    rows = [
        (n or None, text, None, None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, frame(rows, DOCUMENTS_SCHEMA), sample_export("sf0.001")
    ).collect()
    assert {row.doc_id for row in result} <= {row[0] for row in rows}


def test_every_stage_handles_empty_input(spark, frame):
    assert not any(run_stages(spark, frame([], DOCUMENTS_SCHEMA)).values())


def test_sample_corpus_produces_nearly_full_sequences(spark):
    pieces_df = corpus_pipeline.run(spark, sample_export("sf0.001"))
    sequence_lengths = [
        n for _, n in pieces_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) <= 2_048 and sum(
        sequence_lengths
    ) > 0.97 * 2_048 * len(sequence_lengths)
