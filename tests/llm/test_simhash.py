"""Test SimHash grouping against pure-Python fingerprints and all-pairs Hamming distances."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from loanlens.llm import queries
from loanlens.llm.simhash import drop_near_duplicates, find_near_pairs, simhash_groups
from loanlens.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    replace_random_words,
    generate_text,
    read_sample_column,
    words_of,
)
from tests.support import assert_same_rows, sample_export

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_pairs(fingerprints, distance):
    pairs = combinations(sorted(fingerprints), 2)
    unsigned = {node: bits & ALL_BITS for node, bits in fingerprints.items()}
    return [
        (a, b) for a, b in pairs if (unsigned[a] ^ unsigned[b]).bit_count() <= distance
    ]


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = connected_components(fingerprints, reference_pairs(fingerprints, 2))
    return {doc_id: (fingerprints[doc_id], groups[doc_id]) for doc_id in texts}


def test_groups_match_all_pairs_reference(documents):
    rng = Random(1)
    originals = [generate_text(rng, 400) for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "ONE two",
        *originals * 2,
        generate_text(rng, 70_000),
    ]
    texts += [
        replace_random_words(rng, text, rng.randint(1, 3)) for text in originals * 30
    ]
    expected = reference_groups(dict(enumerate(texts)))
    assert (
        len(
            {
                bits
                for bits, group in expected.values()
                if group == len(EDGE_CASE_TEXTS) + 2
            }
        )
        > 3
    )
    actual = simhash_groups(documents(texts)).collect()
    assert {
        r.doc_id: (r.fingerprint & ALL_BITS, r.component_id) for r in actual
    } == expected


@pytest.mark.parametrize(
    ("distance", "segments"), [(1, 32), (2, 32), (2, 2), (3, 16), (4, 8)]
)
def test_grid_index_finds_all_near_pairs(frame, distance, segments):
    rng, variants = Random(distance), set()
    for bits in (0, ALL_BITS, 0x5555555555555555, rng.getrandbits(64)):
        for _ in range(60):
            flipped = rng.sample(
                [0, 1, 2, 3, 31, 32, 33, 60, 61, 62, 63], rng.randint(0, 4)
            )
            variants.add(bits ^ sum(1 << n for n in flipped))
    fingerprints = {
        node: bits - (bits >> 63 << 64) for node, bits in enumerate(variants)
    }
    fingerprints_df = frame(list(fingerprints.items()), "node long, fingerprint long")
    assert sorted(
        find_near_pairs(fingerprints_df, distance, segments).collect()
    ) == reference_pairs(fingerprints, distance)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_probed_cells_are_never_broadcast(frame, configure, capsys, distance):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    fingerprints_df = materialize(
        frame([(1, 0), (2, 1), (3, -1)], "node long, fingerprint long")
    )
    pairs_df = find_near_pairs(fingerprints_df, distance)
    assert pairs_df.collect() == [(1, 2)]
    pairs_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("operator", [simhash_groups, drop_near_duplicates])
def test_only_the_bounded_bitmap_is_broadcast(documents, configure, capsys, operator):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    operator(documents([*"aab"])).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and all("SortMergeJoin" in line or "[word#" in line for line in joins)


def test_null_ids_are_grouped_but_never_used_as_representatives(documents):
    groups_df = simhash_groups(documents([*"aaab"], [None, 4, 4, None])).drop(
        "fingerprint"
    )
    assert_same_rows(groups_df.collect(), [(None, 4), (4, 4), (4, 4), (None, None)])


def test_dedup_keeps_one_row_per_group_and_preserves_columns(documents):
    texts = ["x y"] * 300 + ["X  Y", "z", "z", None, "", "w"]
    docs = documents(texts, [*range(9, 310), 5, 5, 2, 1, None])
    deduped_df = drop_near_duplicates(docs)
    assert_same_rows(
        deduped_df.collect(), docs.filter("doc_id IN (1, 5, 9)").distinct().collect()
    )
    assert deduped_df.columns == docs.columns


def test_empty_input_produces_no_groups(documents):
    assert drop_near_duplicates(documents([])).isEmpty()


def test_sample_corpus_groups_match_reference(spark):
    expected = reference_groups(read_sample_column("sf0.001", "documents", "text"))
    assert sorted(
        queries.simhash_duplicates(spark, sample_export("sf0.001")).collect()
    ) == [
        (doc_id, f"{bits:016x}", group)
        for doc_id, (bits, group) in sorted(expected.items())
    ]
