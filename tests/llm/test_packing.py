"""Test packing by reconstructing documents, and Karmarkar-Karp differencing against a reference."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import queries
from loanlens.llm.differencing import balance_windows, split_and_fit, fit_windows
from loanlens.llm.packing import pack_documents, explode_pieces
from loanlens.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    read_sample_column,
)
from tests.support import sample_export


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.load(queries.TOKENIZER_FILE, end_id=1)


def reference_totals(lengths, n_windows):
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[-1] - totals[0])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partitions[0]


def test_differencing_on_the_classic_example():
    lengths = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(balance_windows(lengths, 2), lengths)) == [14, 16]
    assert sorted(np.bincount(balance_windows(lengths, 3), lengths)) == [8, 11, 11]


@pytest.mark.parametrize("n_windows", [2, 3, 7, 25])
def test_differencing_matches_reference(n_windows):
    lengths = Random(n_windows).sample(range(1, 10**12), 60)
    totals = np.bincount(balance_windows(lengths, n_windows), lengths)
    assert sorted(totals) == reference_totals(lengths, n_windows)


def test_adds_window_when_capacity_is_exceeded():
    lengths = np.array([8, 7, 6, 5, 4])
    assert [
        fit_windows(lengths, capacity, 9).max() + 1 for capacity in (16, 15, 10)
    ] == [2, 3, 4]


def test_splits_few_pieces_and_none_when_enough_padding_is_allowed():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.8, 1_000).astype(int) % 2_048 + 1
    )
    assert np.array_equal(split_and_fit(lengths, 2_048, max_padding=0.1)[0], lengths)
    assert len(split_and_fit(lengths, 2_048, max_padding=0.01)[0]) < 1_200


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=40))
def test_splitting_minimizes_window_count_and_preserves_tokens(input_lengths):
    lengths, windows = split_and_fit(np.array(input_lengths), 32, max_padding=0)
    totals = np.bincount(windows, lengths)
    assert (
        set(np.cumsum(input_lengths)) <= set(np.cumsum(lengths)) and lengths.min() > 0
    )
    assert (
        len(totals) == -(-sum(input_lengths) // 32)
        and 0 < totals.min() <= totals.max() <= 32
    )


def test_lengths_just_over_half_capacity_pack_efficiently():
    _, windows = split_and_fit(np.full(1_000, 1_025), 2_048, max_padding=0.01)
    assert windows.max() + 1 <= 506


def test_every_token_is_packed_exactly_once(documents, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(Random(n), n) for n in range(60)],
        generate_text(Random(0), 20_000),
    ]
    rows = [*enumerate(texts), *[(20, texts[20])] * 50, (None, "no id")]
    ids, texts = zip(*rows)
    packed_df = pack_documents(
        documents(texts, ids), tokenizer, 128, pad_id=9, pool_pieces=100
    )
    sequences = packed_df.collect()
    token_counts = Counter()
    for sequence in sequences:
        tokens, n, offset = (
            np.frombuffer(sequence.token_ids, "<u4").tolist(),
            sequence.n_tokens,
            0,
        )
        assert len(tokens) == (n if n.bit_count() == 1 else 128) and set(
            tokens[n:]
        ) <= {9}
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_tokens = enumerate(
                tokens[offset : offset + piece.length], piece.start
            )
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
            offset += piece.length
        assert offset == n
    encoded = [(doc_id, reference_token_ids(text, 1)) for doc_id, text in rows]
    expected_tokens = (
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert token_counts == Counter(expected_tokens)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_sequence_with_power_of_two_length_is_not_padded(documents, tokenizer):
    assert (
        len(pack_documents(documents(["a b c"]), tokenizer).first().token_ids) == 4 * 4
    )


def test_packing_is_independent_of_input_partitioning(documents, tokenizer):
    docs = documents([generate_text(Random(n), n % 9) for n in range(200)])
    first, second = (
        sorted(
            explode_pieces(
                pack_documents(partitioned_df, tokenizer, 64, pool_pieces=50)
            ).collect()
        )
        for partitioned_df in (docs.coalesce(1), docs.repartition(5))
    )
    assert first == second


def test_empty_input_produces_no_sequences(documents, tokenizer):
    assert pack_documents(documents([]), tokenizer).isEmpty()


def test_sample_corpus_is_packed_with_little_padding(spark):
    texts = read_sample_column("sf0.001", "documents", "text")
    ids_by_doc = {
        doc_id: reference_token_ids(text, 1) for doc_id, text in texts.items()
    }
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in sorted(
        queries.packed_pieces(spark, sample_export("sf0.001")).collect()
    ):
        piece_tokens = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_offsets[piece.doc_id],
            zlib.crc32(piece_tokens),
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2_048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2_048 * len(sequence_lengths)
