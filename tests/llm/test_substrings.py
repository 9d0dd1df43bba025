"""Test substring deduplication against a brute-force sliding-window reference and SQL."""

from __future__ import annotations

from itertools import groupby
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import queries, substrings
from loanlens.llm.substrings import remove_repeated_passages
from loanlens.llm.windows import WindowHashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, sample_export


def reference_substring_dedup(texts, width):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id] = (
            remaining_words,
            len(words),
            len(removed_positions),
            [(span[0], span[-1] + 1) for span in spans],
        )
    return results


@pytest.fixture(scope="module")
def texts():
    rng = Random(3)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 40,
        *[replace_random_words(rng, original, 4) for _ in range(10)],
    ]
    texts += [
        f"{generate_text(rng, n)} {passage}\n{generate_text(rng, 40 - n)}"
        for n in range(40)
    ]
    texts += [" ".join(words_of(passage)[:n]) for n in (19, 20, 21)]
    texts.append(
        " ".join([generate_text(rng, 30_000), passage, passage.upper(), passage])
    )
    return dict(zip(rng.sample(range(-(2**61), 2**62), len(texts)), texts))


@pytest.mark.parametrize(("width", "partitions"), [(20, 1), (20, 7), (3, 4), (1, 2)])
def test_dedup_matches_reference(documents, texts, width, partitions):
    docs = documents(list(texts.values()), texts).repartition(partitions)
    actual = {
        row.doc_id: (words_of(row.text), row.n_words, row.n_removed, row.removed_spans)
        for row in remove_repeated_passages(docs, width).collect()
    }
    assert actual == reference_substring_dedup(texts, width)


def test_multi_stage_shuffle_finds_same_spans(documents, texts, monkeypatch):
    monkeypatch.setattr(substrings, "MAX_FAN_OUT", 5)
    monkeypatch.setattr(substrings, "_BUCKET_TEXT_BYTES", 8_000)
    spans_df = substrings.find_repeated_spans(
        documents(list(texts.values()), texts).repartition(9)
    )
    assert spans_df._jdf.queryExecution().analyzed().toString().count("relay(") == 2
    expected = {
        doc_id: result[-1]
        for doc_id, result in reference_substring_dedup(texts, 20).items()
    }
    assert dict(spans_df.collect()) == {
        doc_id: spans for doc_id, spans in expected.items() if spans
    }


def test_window_hashes_are_deduplicated_before_shuffle():
    doc_ids = np.array([-(2**63), *[7] * 50, 2**63 - 1])
    duplicate_texts = pa.array(["a b c d"] * 52)
    task_output = WindowHashes.unpack(
        WindowHashes.of_texts(doc_ids, duplicate_texts, 3, 5).sifted(5).pack(0, 1)
    )
    assert len(task_output.hashes) == 2 and sorted(task_output.repeats[0]) == sorted(
        [*doc_ids[1:]] * 2
    )


def test_preserves_remaining_whitespace_and_other_columns(documents):
    docs = documents([" a  b c ", "x\ty a b\nc z\n\nw", "q a b c\n", None])
    deduped_df = remove_repeated_passages(
        docs.withColumn("n_removed", docs.text), 3
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [
        " a  b c ",
        "x\ty z\n\nw",
        "q",
        None,
    ]
    assert set(deduped_df.columns) == {
        *docs.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    }


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(documents):
    deduped_df = remove_repeated_passages(
        documents(["a b c"] * 5, [1, 1, 2, 2, None]), 3
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [(1, "a b c"), (2, "")] * 2 + [(None, "a b c")],
    )


def test_filtering_on_counts_does_not_evaluate_udf_twice(documents):
    changed_df = remove_repeated_passages(documents(["a b"] * 2), 2).filter(
        "n_removed > 0"
    )
    assert (
        changed_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_empty_input_produces_no_rows(documents):
    assert remove_repeated_passages(documents([])).isEmpty()


def test_query_matches_reference_sql(spark, documents, texts, tmp_path):
    documents(list(texts.values()), texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sample_dir = sample_export("sf0.001")
    for data_dir, glob_suffix in ((sample_dir, ""), (str(tmp_path), "/*.parquet")):
        with duckdb.connect() as connection:
            connection.read_parquet(
                f"{data_dir}/documents.parquet{glob_suffix}"
            ).create_view("documents")
            expected = connection.sql(queries.PASSAGE_REMOVALS_SQL).fetchall()
        assert_same_rows(queries.passage_removals(spark, data_dir).collect(), expected)
