"""Test source mixing against targets from a pure Python reference implementation."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from loanlens.llm import mixing, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_column, words_of
from tests.support import sample_export

SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: n % 3 + 1 for n, name in enumerate(names)}, {}
    while weights:
        remaining = sum(sizes.values()) - sum(targets.values())
        quotas = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in quotas if quotas[name] > 3 * sizes[name]
        }
        targets |= capped or quotas
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_matches_mixture_targets(rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(source_sizes)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and 0 <= row.copies <= 3
        )


@pytest.fixture(scope="module")
def sizes(frame):
    rng = Random(4)
    counts = {
        "hot": 9_000,
        None: 900,
        "": 3,
        "Z": 500,
        "a": 1,
        "é": 700,
        "￿": 60,
        "😀": 2_000,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(n, name, rng.choice([0, 1, 5, 40])) for n, name in enumerate(sources)]
    return frame([*rows, (-1, "wordless", 0), (None, "no id", 6)], SIZES_SCHEMA)


def test_each_source_is_sampled_within_half_a_document_of_target(sizes):
    mixed = mixing.count_copies(sizes, queries.plan_standard_mix(sizes)).collect()
    assert len(mixed) == sizes.count()
    assert_matches_mixture_targets(mixed)
    repartitioned_mix = mixing.count_copies(
        sizes, queries.plan_standard_mix(sizes.repartition(5))
    )
    assert set(repartitioned_mix.collect()) == set(mixed)


def test_larger_budget_never_reduces_copy_counts(sizes):
    sources = mixing.source_sizes(sizes).selectExpr(
        "*", "if(source = 'Z', NULL, 1) AS weight"
    )
    small, large = (
        dict(mixing.count_copies(sizes, plan).select("doc_id", "copies").collect())
        for plan in (
            mixing.plan_mix(sizes, mixing.source_targets(sources, s))
            for s in (0.2, 0.3)
        )
    )
    assert small != large and all(small[doc_id] <= large[doc_id] for doc_id in small)


def test_upsampling_preserves_columns_without_python_udfs(documents):
    docs = documents(
        [*EDGE_CASE_TEXTS, "rare", "rare"], [*range(len(EDGE_CASE_TEXTS)), 99, 99]
    )
    docs = docs.selectExpr(
        "*", "if(doc_id = 99, NULL, 'common') AS source", "0 AS threshold"
    )
    sizes = mixing.document_sizes(docs)
    word_counts = [row.size for row in sorted(sizes.collect())]
    assert word_counts == [*[len(words_of(text)) for text in EDGE_CASE_TEXTS], 1, 1]
    mixed = mixing.sample_by_plan(docs, queries.plan_standard_mix(sizes))
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    assert mixed.filter("doc_id = 99").count() == 6
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [[], [(1, "wordless", 0)]])
def test_corpus_without_words_returns_empty_mix(frame, rows):
    sizes = frame(rows, SIZES_SCHEMA)
    assert mixing.sample_by_plan(sizes, queries.plan_standard_mix(sizes)).isEmpty()


def test_sample_corpus_mix_matches_reference_targets(spark):
    rows = queries.source_mix(spark, sample_export("sf0.001")).collect()
    texts = read_sample_column("sf0.001", "documents", "text")
    assert {row.doc_id: row.size for row in rows} == {
        n: len(words_of(t)) for n, t in texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_matches_mixture_targets(rows)
