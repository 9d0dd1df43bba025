"""Weighted source mixing by per-document hash thresholds, implemented in pure Spark SQL.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled from
documents whose hash is below a threshold, found using word-count histograms over hash buckets, so
documents are never sorted or ranked. Hashes are independent of the budget, so samples are nested:
a larger budget includes every copy selected by a smaller one.

A null source is treated as a regular source. Rows with a duplicate or null id share a hash, and
all of them count towards the source size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loanlens.llm.text import WORD_PATTERN
from loanlens.operators.joins import lookup
from loanlens.operators.ordered import (
    assign_range_chunks,
    with_running_aggregates,
    mergeable_sum,
)
from loanlens.sources.scratch import materialize

_HASH_BITS = 60
_BUCKET_BITS = 10


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (word count, 0 for null text)."""
    size = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum ``document_sizes`` by ``source`` into ``source_size``."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle`` to sources in code point order, nulls last."""
    order_cols = ["is_unnamed", "source"]
    chunked, chunk = assign_range_chunks(
        sources.withColumn("is_unnamed", isnull("source")), [], order_cols
    )
    numbered = with_running_aggregates(
        chunked, [], order_cols, chunk, before={"position": mergeable_sum(lit(1))}
    )
    weight = lit([float(value) for value in cycle])[
        (col("position") % len(cycle)).cast("int")
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def named_weights(sources: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add a ``weight`` column looked up by source name; unlisted sources get null."""
    if not weights or min(weights.values()) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    entries = [
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    ]
    return sources.withColumn("weight", create_map(*entries)[col("source")])


def source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate ``share`` of all words by weight; return ``source``, ``source_size`` and ``target``.

    ``sources`` must have ``source_size`` and ``weight`` columns; a null weight counts as 0. Each
    target is capped at ``max_epochs`` times the source size. The excess is redistributed to the
    other sources by weight until no target exceeds its cap.
    """
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_epochs
    sources = materialize(sources.select("source", "source_size", "weight"))
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = least(cap.cast("double"), weight * scale)
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add the number of full ``epochs``, hash ``threshold`` and ``seed`` to ``source_targets``.

    Each pass sums word counts by source and hash bucket. The next pass refines only the bucket
    where the target is reached, until it contains a single document. That document is included if
    it brings the total closer to the target, so the error per source is at most half its size.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan = targets.withColumns({"epochs": epochs, "seed": lit(seed)})
    hashed = sizes.filter("size > 0").select(
        "source", "size", _doc_hash(lit(seed)).alias("hash")
    )
    search_ranges = plan.select(
        "source",
        lit(0).alias("low"),
        lit(2**_HASH_BITS - 1).alias("high"),
        (col("target") - col("epochs") * col("source_size")).alias("wanted"),
    ).filter("wanted > 0")

    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materialize(_boundary_buckets(hashed, search_ranges, shift))
        resolved.append(boundaries.filter("low = high"))
        search_ranges = boundaries.filter("low < high").drop("words")
        if search_ranges.isEmpty():
            break
    include_boundary = 2 * col("wanted") >= col("words")
    thresholds = reduce(DataFrame.union, resolved).select(
        "source", (col("low") + include_boundary.cast("long")).alias("threshold")
    )
    return materialize(
        lookup(plan, thresholds, ["source"], "left").fillna({"threshold": 0})
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join ``document_sizes`` to the plan by source and add the number of ``copies`` to sample."""
    extra_copy = (_doc_hash(col("seed")) < col("threshold")).cast("long")
    return lookup(sizes, plan, ["source"]).withColumn(
        "copies", col("epochs") + extra_copy
    )


def sample_by_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as the plan specifies, preserving all columns.

    Sources that have no words or are missing from the plan are dropped.
    """
    with_copies = count_copies(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return with_copies.select("row", exploded_copies).select("row.*")


def _doc_hash(seed: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(seed, col("doc_id").cast("long")), 64 - _HASH_BITS
    )


def _boundary_buckets(
    hashed: DataFrame, search_ranges: DataFrame, shift: int
) -> DataFrame:
    """Find the bucket where each source reaches ``wanted`` words, and the words needed from it."""
    in_range = lookup(hashed, search_ranges, ["source"]).filter(
        "hash BETWEEN low AND high"
    )
    histogram = in_range.groupBy(
        "source", shiftright("hash", shift).alias("bucket")
    ).agg(
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
        F.max("wanted").alias("wanted"),
        F.sum("size").alias("words"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("words")
    remaining = histogram.withColumn("wanted", col("wanted") - preceding_words)
    return remaining.filter("wanted >= 0 AND wanted < words").drop("bucket")
