"""Test that token files round-trip exactly."""

from __future__ import annotations

import zlib
from itertools import accumulate, chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loanlens.errors import InputError
from loanlens.llm import queries
from loanlens.llm.token_files import (
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from loanlens.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    read_sample_column,
)
from tests.support import sample_export

# ID 2 is also a regular token in this vocabulary, so it cannot identify document boundaries.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "#### #x",
    *[generate_text(Random(n), n) for n in (*range(0, 210, 7), 40_000)],
]
DOC_IDS = Random(0).sample(range(-500, 500), len(TEXTS))


def tokenizer(end_id=2):
    return DocumentTokenizer.load(queries.TOKENIZER_FILE, end_id)


def read_token_ids(spark, folder):
    rows = read_token_documents(spark, str(folder)).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    docs = session.createDataFrame(documents(TEXTS, DOC_IDS).toArrow())
    write_token_files(
        docs, str(output_dir), tokenizer(), sequence_length=64, file_tokens=500
    )
    return output_dir


def test_documents_round_trip_in_order_across_multiple_files(spark, folder):
    assert len(list(folder.glob("*.arrows"))) > 8
    assert read_token_ids(spark, folder) == sorted(
        zip(DOC_IDS, [reference_token_ids(text, 2) for text in TEXTS])
    )


def test_sequences_are_fixed_length_and_read_zero_copy(folder):
    sequences = TokenSequences(str(folder))
    allocated_before = pa.total_allocated_bytes()
    items = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.type) for ids, mask in items} == {
        (64, 64, pa.uint16())
    }
    expected_ids = chain(
        *[reference_token_ids(text, 2) for _, text in sorted(zip(DOC_IDS, TEXTS))]
    )
    assert list(chain(*[ids.filter(mask).to_pylist() for ids, mask in items])) == list(
        expected_ids
    )
    assert sequences[-1] == items[-1]


def test_ignores_partial_file_from_failed_task(spark, folder):
    (folder / "part-000000-00000-unfinished.arrows").write_bytes(b"cut short")
    assert len(read_token_ids(spark, folder)) == len(TEXTS)


def test_rejects_write_to_completed_output_directory(documents, folder):
    with pytest.raises(InputError, match="already holds"):
        write_token_files(documents(["x"]), str(folder), tokenizer())


def test_writes_null_and_duplicate_doc_ids_and_widens_dtype_for_large_token_ids(
    spark, documents, tmp_path
):
    docs = documents(["b", "a", "a", "c"], [5, 5, 5, None])
    write_token_files(docs, str(tmp_path), tokenizer(70_000))
    expected = zip(
        [None, 5, 5, 5], [reference_token_ids(text, 70_000) for text in "caab"]
    )
    assert read_token_ids(spark, tmp_path) == list(expected)


def test_empty_input_produces_no_sequences(spark, documents, tmp_path):
    write_token_files(documents([]), str(tmp_path), tokenizer())
    assert read_token_ids(spark, tmp_path) == list(TokenSequences(str(tmp_path))) == []


def test_sample_corpus_digests_match_reference(spark):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_column("sf0.001", "documents", "text").items()
    ):
        ids = np.array(reference_token_ids(text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(queries.token_file_digests(spark, sample_export("sf0.001")).collect())
        == expected
    )
