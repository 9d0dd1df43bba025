"""Test the quality and toxicity classifiers against brute-force results and held-out documents."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanlens.llm import queries, toxicity
from loanlens.llm.labelled import labelled_sample
from loanlens.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    term_profiles,
)
from loanlens.llm.recurrent import ForwardPass, init_parameters
from loanlens.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_sample_column
from tests.support import sample_export

LABELS_SCHEMA = "doc_id long, label int"
# Insults made up for the test.
INSULTS = ("grumpwad", "snarfhog", "zogbutt")


def holdout_recall_by_class(rows, labels):
    """Return the recall of each class on the held-out documents."""
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    return [
        np.mean([predicted == c for label, predicted in pairs if label == c])
        for c in (0, 1)
    ]


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold", "least"),
    [
        (queries.quality_scores, "quality", (4, 2), 0.7, (0.95, 0.99)),
        (queries.toxicity_scores, "toxic", (5, 0), 0.5, (0.98, 0.8)),
    ],
    ids=["quality", "toxicity"],
)
def test_holdout_recall_meets_minimum(spark, query, label, fold, threshold, least):
    rows = query(spark, sample_export("sf0.1")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_sample_column("sf0.1", "documents", "lang")
    )
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
    assert np.all(
        holdout_recall_by_class(rows, read_sample_column("sf0.1", "labels", label))
        >= np.array(least)
    )


def test_holdout_labels_do_not_affect_scores(spark, tmp_path):
    sample_dir = sample_export("sf0.001")
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped, original = (
        queries.quality_scores(spark, str(d)).collect() for d in (tmp_path, sample_dir)
    )
    assert flipped == original


def test_sample_is_capped_per_class_and_ignores_invalid_labels(documents, frame):
    labels = [(n, int(n < 3)) for n in range(100)] + [(100, None), (101, 7), (None, 1)]
    docs = documents(["text"] * 104, [*range(102), 0, 0])
    sample = labelled_sample(docs, frame(labels, LABELS_SCHEMA), max_rows=20)
    class_counts = sample.groupBy("label", "weight").count()
    assert sorted(class_counts.collect()) == [(0, 9.7, 10), (1, 1.0, 3)]


def test_knn_vote_matches_full_sort_including_ties():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    train_vectors = np.repeat(vectors[:40], 2, axis=0)
    labels = rng.integers(2, size=80)
    votes = QualityModel(
        np.eye(5), train_vectors, labels, n_neighbours=5, sharpness=2
    ).vote(vectors)
    for vector, vote in zip(vectors, votes):
        nearest = np.argsort(-train_vectors @ vector)[:6]
        weights = (train_vectors[nearest] @ vector) ** 2
        assert vote == pytest.approx(np.average(labels[nearest], weights=weights))


def test_term_profiles_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    unbatched = np.vstack([term_profiles(pa.array([text])) for text in texts])
    assert np.array_equal(term_profiles(pa.array(texts)), unbatched)


@pytest.mark.parametrize(
    "labels", [[], [(5, 1)], [(0, 0), (1, 1), (5, 0), (5, 1), (11, 0), (99, 1)]]
)
@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_scoring_handles_edge_case_texts_and_few_labels(
    documents, frame, fit, score, labels
):
    docs = documents(
        [*EDGE_CASE_TEXTS, "one", "one"], [*range(len(EDGE_CASE_TEXTS)), 3, None]
    )
    model = fit(docs, frame(labels, LABELS_SCHEMA))
    scores = [row.score for row in score(docs, model).collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= value <= 1 for value in scores)
    assert scores[-2:] == pytest.approx([scores[3]] * 2, abs=1e-4)
    assert score(documents([]), model).isEmpty()


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = init_parameters(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *[(weights[n], weight_grads[n]) for n in weights],
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
    assert not input_grads.transpose(0, 2, 1)[~mask].any()


@pytest.fixture(scope="module")
def insult_model():
    rng, texts = Random(6), []
    for n in range(400):
        words = generate_text(rng, rng.randint(3, 150)).split(" ")
        for insult in rng.sample(INSULTS, rng.randint(1, 2) if n % 5 == 0 else 0):
            words.insert(rng.randrange(len(words) + 1), insult)
        texts.append(" ".join(words))
    # Duplicates of one toxic text must not teach the model that its benign words are toxic.
    texts += [f"{texts[0]} teapot"] * 100
    labels = np.array([int(n % 5 == 0 or n >= 400) for n in range(500)])
    return toxicity.train(pa.array(texts), labels, np.ones(500), phases=3, steps=50)


def test_detects_insult_at_any_position_in_long_text(insult_model):
    words = generate_text(Random(7), 5_000).split()
    positions = [0, 35, 36, 47, 48, 71, 72, 95, 96, 2_500, 4_999, 5_000]
    texts = [" ".join([*words[:n], "Zogbutt!", *words[n:]]) for n in positions]
    assert insult_model.score(pa.array(texts)).min() > 0.5
    assert (
        insult_model.score(pa.array([" ".join(words), "ka lo teapot mi"])).max() < 0.5
    )


def test_character_features_detect_unseen_insult_variant(insult_model):
    assert (
        insult_model.score(
            pa.array([f"{generate_text(Random(8), 30)} megasnarfhogs ka lo"])
        )[0]
        > 0.5
    )
