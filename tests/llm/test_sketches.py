"""Test scaled MinHash sketches against exact shingle sets."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from loanlens.llm.sketches import (
    Sketcher,
    estimate_containment,
    estimate_jaccard_similarity,
    sketch_to_hex,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    words_of,
)

SKETCHER = Sketcher()


def shingles(text):
    words = words_of(text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def all_hashes(text):
    return Sketcher(fraction=1).sketch_texts(pa.array([text or ""]))[0].as_py()


def reference_sketch(*texts):
    hashes = sorted({value for text in texts for value in all_hashes(text)})
    return [value for value in hashes if value <= 2**60] or hashes[:1]


@pytest.fixture(scope="module")
def sketched(frame):
    def build_sketches(pairs):
        return SKETCHER.add_sketches(
            frame(pairs, "a string, b string"), {"a": "a", "b": "b"}
        )

    return build_sketches


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(documents):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(Random(n), 4**n) for n in range(9)]]
    assert len(all_hashes(texts[-1])) == len(shingles(texts[-1]))
    rows = SKETCHER.add_sketches(documents(texts), {"fingerprint": "text"}).collect()
    assert [row.fingerprint for row in rows] == [
        reference_sketch(text) for text in texts
    ]
    assert len(rows[-1].fingerprint) == pytest.approx(
        len(shingles(texts[-1])) / 8, rel=0.05
    )


def test_containment_detects_excerpt_in_much_longer_text(sketched):
    rng = Random(5)
    excerpt = generate_text(rng, 1_000)
    unrelated = generate_text(rng, 1_000)
    filler = generate_text(rng, 100_000)
    long_text = f"{filler} {excerpt}"
    pairs = [
        (excerpt, long_text),
        (f"{excerpt} {unrelated}", long_text),
        (unrelated, long_text),
    ]
    pairs.append((excerpt, replace_random_words(rng, excerpt, 40)))
    actual = (
        sketched(pairs)
        .select(estimate_containment("a", "b"), estimate_jaccard_similarity("a", "b"))
        .collect()
    )
    for estimates, (a, b) in zip(actual, (map(shingles, pair) for pair in pairs)):
        assert estimates == pytest.approx(
            (len(a & b) / len(a), len(a & b) / len(a | b)), abs=0.1
        )
    assert actual[0][0] == 1


def test_jaccard_similarity_and_hex_encoding_of_blank_and_short_texts(sketched):
    pairs_df = sketched(
        [(None, " "), ("Hi  there", "hi there"), ("hi", "ho"), ("hi", "")]
    )
    assert [
        value
        for (value,) in pairs_df.select(estimate_jaccard_similarity("a", "b")).collect()
    ] == [1, 1, 0, 0]
    for sketch, text in pairs_df.select("a", sketch_to_hex("a")).collect():
        assert text == "".join(f"{value:016x}" for value in sketch)


def test_merged_sketches_match_sketch_of_union(sketched, frame):
    pairs = [
        (generate_text(Random(n), n % 7), generate_text(Random(-n), n**2 % 50))
        for n in range(60)
    ]
    expected = [reference_sketch(*pair) for pair in pairs]
    row_merged_df = sketched(pairs).select(SKETCHER.merge("a", "b"))
    assert [sketch for (sketch,) in row_merged_df.collect()] == expected

    texts_df = frame(
        [(n, text) for n, pair in enumerate(pairs) for text in pair],
        "n int, text string",
    )
    group_merged_df = SKETCHER.merge_groups(
        SKETCHER.add_sketches(texts_df, {"own": "text"}), ["n"], "own"
    )
    assert sorted(group_merged_df.collect()) == [
        (n, h) for n, hashes in enumerate(expected) for h in hashes
    ]


def test_empty_input_produces_no_sketches(sketched):
    assert sketched([]).isEmpty()
