"""Near-duplicate detection with SimHash, joining on the bit counts of fingerprint segments.

Flipping one bit changes one segment's count by one, so the Manhattan distance between two count
vectors never exceeds the Hamming distance. A range join on the counts has no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loanlens.llm.graph import group_roots
from loanlens.llm.ragged import reduce_lists
from loanlens.llm.runtime import select_id_and_text, make_text_udf
from loanlens.llm.screening import split_by_ids
from loanlens.llm.text import Spans, TokenizedWords, get_utf8_buffers
from loanlens.operators.joins import lookup
from loanlens.sources.scratch import materialize

SHINGLE_SEED = 42

_BITS = 64


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts without words have
    fingerprint 0 and are matched like any others. Duplicate rows get the same result. A row with a
    null id is assigned to the component containing its fingerprint, or null if there is none.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, width=shingle_words), "long"
    )
    hashed_docs = select_id_and_text(docs).select(
        "doc_id", simhash_udf("text").alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs)
    docs_with_id = hashed_docs.filter(isnotnull("doc_id"))
    nodes = materialize(
        docs_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = group_roots(find_near_pairs(nodes, max_distance, segments))
    # Force sort-merge joins: these tables grow with the corpus, and a broadcast takes ten times
    # the table's on-disk size.
    components = nodes.join(roots.hint("merge"), "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return lookup(hashed_docs, components.hint("merge"), ["fingerprint"], "left")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_groups`` component.

    All columns are preserved. Rows that share an id are deduplicated deterministically, and rows
    with a null id are dropped.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    is_canonical = count_if(col("doc_id") == col("component_id")) > 0
    id_stats = groups.groupBy("doc_id").agg(
        is_canonical.alias("leads"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT leads OR n_rows > 1"))
    candidates, unaffected = split_by_ids(docs, duplicate_ids)

    row = struct("*")
    hashed_rows = candidates.select(
        "doc_id", row.alias("row"), xxhash64(to_json(row)).alias("tie")
    )
    deduplicated = (
        hashed_rows.dropna().groupBy("doc_id").agg(min_by("row", "tie").alias("row"))
    )
    canonical = deduplicated.join(
        duplicate_ids.filter("NOT leads").hint("merge"), "doc_id", "left_anti"
    )
    return unaffected.union(canonical.select("row.*"))


def fingerprints(texts: pa.Array, width: int) -> pa.Array:
    """Compute each text's SimHash over ``width``-word shingles, as a signed 64-bit integer.

    ASCII letters are lowercased first. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes, so ties give 0. A text with fewer than ``width`` words is a single shingle.
    """
    words = TokenizedWords.of(pc.ascii_lower(texts))
    delimited_words = pc.binary_join_element_wise(words.distinct, " ", "").take(
        words.codes
    )
    content, offsets = get_utf8_buffers(delimited_words)
    content, shingles = content.tobytes(), Spans.shingles(words.lengths, width)
    bounds = zip(
        memoryview(offsets[shingles.starts]), memoryview(offsets[shingles.ends] - 1)
    )
    hashes = np.fromiter(
        (xxh64_intdigest(content[start:end], SHINGLE_SEED) for start, end in bounds),
        np.uint64,
    )
    result = np.zeros(len(texts), np.uint64)
    for bit in range(_BITS):
        votes = reduce_lists(np.add, (hashes >> bit) & 1, shingles.counts)
        result |= (2 * votes > shingles.counts).astype(np.uint64) << bit
    return pa.array(result.view(np.int64))


def find_near_pairs(
    nodes: DataFrame, max_distance: int, segments: int = 32
) -> DataFrame:
    """Return ``(node, other)`` for all pairs of distinct fingerprints within ``max_distance`` bits.

    The segment bit counts map each ``fingerprint`` to a grid cell. Two cells are within a given
    Manhattan distance if and only if their neighborhoods of half that radius overlap, which turns
    the range join into an equi-join. Candidate pairs are then verified by Hamming distance.

    With 32 segments at distance 2, a fingerprint expands to about 49 cells, and about one in 10**10
    unrelated pairs collides. Fewer segments produce fewer cells but more candidates to verify.
    """
    if segments not in (2, 4, 8, 16, 32):
        raise ValueError("segments must be a power of two from 2 to 32")
    left = nodes.select("node", "fingerprint", _grid_cell(segments).alias("cell"))
    for step in range(max_distance // 2):
        left = _expand_to_adjacent_cells(left, segments, is_first=step == 0)
    right = (
        _expand_to_adjacent_cells(left, segments, is_first=max_distance == 1)
        if max_distance % 2
        else left
    )
    # For even distances both sides have the same plan, so Spark shuffles the cells only once.
    # Its size estimate ignores the explode, so without the hint it would broadcast dozens of rows
    # per node.
    candidates = (
        left.alias("a")
        .join(right.hint("merge").alias("b"), "cell")
        .filter("a.node < b.node")
    )
    distance = bit_count(col("a.fingerprint").bitwiseXOR(col("b.fingerprint")))
    return (
        candidates.filter(distance <= max_distance)
        .selectExpr("a.node", "b.node AS other")
        .distinct()
    )


def _grid_cell(segments: int) -> Column:
    """Encode the fingerprint's segment bit counts as the digits of a single cell id."""
    width = _BITS // segments
    digits = [
        f"bit_count(fingerprint >>> {width * n} & {2**width - 1}) * {(width + 1) ** n}L"
        for n in range(segments)
    ]
    return expr(" + ".join(digits))


def _expand_to_adjacent_cells(
    cells: DataFrame, segments: int, is_first: bool
) -> DataFrame:
    """Return the input cells and their neighbors, where one segment's count differs by one."""
    width = _BITS // segments
    strides = [(width + 1) ** n for n in range(segments)]
    steps = lit([0, *strides, *[-stride for stride in strides]]).cast("array<long>")
    step = col("step")
    count = expr("cell div abs(step)") % (width + 1)
    in_bounds = when(step > 0, count < width).when(step < 0, count > 0).otherwise(True)
    exploded = cells.withColumn("step", explode(steps)).filter(in_bounds)
    neighbors = exploded.select(
        "node", "fingerprint", (col("cell") + step).alias("cell")
    )
    return neighbors if is_first else neighbors.distinct()
