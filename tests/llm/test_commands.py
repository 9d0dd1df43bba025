"""Test the corpus CLI commands and model persistence between them."""

from __future__ import annotations

import json
from collections import Counter
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanlens.errors import InputError
from loanlens.llm import cli, toxicity
from loanlens.llm.language_model import fit_language_model
from loanlens.llm.model_files import load_model, save_model
from loanlens.llm.quality import fit_quality_model
from loanlens.llm.queries import TOKENIZER_FILE
from loanlens.llm.token_files import TokenSequences
from tests.llm.corpora import reference_token_ids, generate_text, words_of

RNG = Random(11)
# Every fourth text ends in an insult made up for the test.
TEXTS = [f"{generate_text(RNG, 29)} {'ka' if n % 4 else 'grumpwad'}" for n in range(60)]
TOXICITY_LABELS = [int(n % 4 == 0) for n in range(60)]
TOKENIZER_OPTIONS = {"tokenizer": TOKENIZER_FILE, "end_id": 7, "length": 100}


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / str(next(counter)))


@pytest.fixture
def parquet(new_path):
    """``parquet(**columns)`` writes a Parquet file with sequential IDs and returns its path."""

    def write_parquet(key="doc_id", **columns):
        path, arrow_table = new_path(), pa.table(columns)
        pq.write_table(
            arrow_table.append_column(key, pa.array(range(len(arrow_table)))), path
        )
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path):
    """``run(command, **options)`` runs the CLI, checks the exit code and returns the output path."""

    def run_command(command, exit_code=0, **options):
        options.setdefault("output", new_path())
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([command, *flags]) == exit_code
        return options["output"]

    return run_command


def column(path, name, sort_key="doc_id"):
    return pq.read_table(path).sort_by(sort_key)[name].to_pylist()


def test_loaded_models_score_identically_to_fitted_models(spark, parquet, new_path):
    docs = spark.read.parquet(
        parquet(text=TEXTS, lang=["en", "de"] * 30, label=TOXICITY_LABELS)
    )
    texts = pa.array(TEXTS)
    for model, method in (
        (fit_language_model(docs), "log_likelihoods"),
        (fit_quality_model(docs, docs), "score"),
        (
            toxicity.train(
                texts, np.array(TOXICITY_LABELS), np.ones(60), phases=1, steps=3
            ),
            "score",
        ),
    ):
        save_model(spark, model, path := new_path())
        loaded = load_model(spark, type(model), path)
        assert np.array_equal(
            getattr(loaded, method)(texts), getattr(model, method)(texts)
        )
        with pytest.raises(InputError, match="exists already"):
            save_model(spark, model, path)


def test_fitted_classifiers_score_new_documents(run, parquet):
    docs = parquet(text=TEXTS, rude=TOXICITY_LABELS)
    new_docs = parquet(text=[TEXTS[4], TEXTS[5], None])
    for classifier in ("quality", "toxicity"):
        model = run(f"fit-{classifier}", docs=docs, labels=docs, label="rude")
        toxic, benign, empty = column(
            run(f"score-{classifier}", docs=new_docs, model=model), "score"
        )
        assert toxic > 0.5 > benign >= empty == 0
    run("score-quality", exit_code=1, docs=new_docs, model=model)


def test_keep_languages_filters_to_requested_languages(run, parquet):
    docs = parquet(
        text=[" ".join(TEXTS), "другой язык " * 9], lang=["en", "ru"], source=[*"ab"]
    )
    options = {"docs": docs, "model": run("fit-language", docs=docs)}
    assert column(run("keep-languages", languages="ru", **options), "doc_id") == [1]
    run("keep-languages", exit_code=1, languages="fr", **options)


def test_deduplication_commands_respect_options(run, parquet):
    docs = parquet(text=["a b c d", "A  b c D", "x b c d y"])
    assert column(run("drop-near-duplicates", docs=docs, max_distance=0), "doc_id") == [
        0,
        2,
    ]
    assert column(run("cut-passages", docs=docs, window_words=3), "text")[2] == "x y"
    first, second, third = column(run("sketch", docs=docs, fraction=1), "sketch")
    assert first == second != third
    vectors = parquet("vec_id", embedding=[[1.0, 0.0], [1.0, 0.5], [0.0, 1.0]])
    groups = run("group-embeddings", vectors=vectors, threshold=0.8)
    assert column(groups, "component_id", "vec_id") == [0, 0, 2]


def test_mix_respects_source_weights(run, parquet):
    docs = parquet(text=TEXTS, source=["web", "books", "spam", None] * 15)
    mixed = run(
        "mix", docs=docs, weights='{"web": 1, "books": 2, "absent": 5}', share=0.5
    )
    assert {len(words_of(text)) for text in TEXTS} == {30}
    assert Counter(column(mixed, "source")) == {"web": 10, "books": 20}


def test_both_token_formats_preserve_all_tokens(run, parquet):
    docs = parquet(text=TEXTS)
    expected_ids = [n for text in TEXTS for n in reference_token_ids(text, 7)]
    token_counts = column(
        run("pack", docs=docs, **TOKENIZER_OPTIONS), "n_tokens", "sequence_id"
    )
    assert max(token_counts) <= 100 and sum(token_counts) == len(expected_ids)
    sequences = TokenSequences(run("write-tokens", docs=docs, **TOKENIZER_OPTIONS))
    assert [
        n for ids, mask in sequences for n in ids.filter(mask).to_pylist()
    ] == expected_ids


def test_failures_return_exit_codes_without_overwriting_data(run, parquet, new_path):
    docs = parquet(text=["a"])
    run("sketch", exit_code=1, docs=docs, output=docs)
    run("sketch", exit_code=1, docs=new_path())
    run("score-quality", exit_code=1, docs=docs, model=new_path())
    run("score-quality", exit_code=1, docs=docs, model=docs)
    run("pack", exit_code=2, docs=docs, tokenizer="absent.json", end_id=1)
    assert column(docs, "text") == ["a"]


def test_pipeline_reports_stages_and_is_idempotent(spark, tmp_path, capsys):
    texts = [*TEXTS, TEXTS[0], "12345"]
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": "web", "n_chars": len(text)}
        for n, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    for _ in range(2):
        assert (
            corpus_pipeline.main([f"--corpus={tmp_path}", f"--output={tmp_path}/out"])
            == 0
        )
    first, second = map(json.loads, capsys.readouterr().out.splitlines())
    assert first == second and [stage["n_rows"] for stage in first[:4]] == [
        61,
        60,
        60,
        60,
    ]
