"""FracMinHash document sketches: every shingle hash below a fixed fraction of the hash range.

All sketches sample the same shingles and grow with text length. This supports containment checks
of a short text in a long one, and merging sketches gives exactly the sketch of all their shingles.

A text too short to have a hash below the threshold keeps its minimum hash instead, so that short
texts remain distinguishable. Merging is still exact with this fallback.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from loanlens.llm.ragged import list_array, parent_indices, reduce_lists
from loanlens.llm.runtime import make_text_udf
from loanlens.llm.text import Spans, TokenizedWords, splitmix64_finalize

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class Sketcher:
    """Builds and merges sketches. Only sketches built with the same settings are comparable."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the fraction must lie in (0, 1], and a shingle needs a word"
            )

    @property
    def threshold(self) -> int:
        """The inclusive upper bound for sampled hashes."""
        return min(int(self.fraction * 2**63), _MAX_HASH)

    def add_sketches(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add or replace a column of sorted hashes for each ``{sketch column: text column}``.

        Case and whitespace are ignored. A text with too few words is a single shingle, and a null
        or blank text gets an empty sketch. Each row is sketched independently.
        """
        sketch_udf = make_text_udf(df.sparkSession, self.sketch_texts, "array<long>")
        return df.withColumns(
            {
                target: sketch_udf(df[source].cast("string"))
                for target, source in columns.items()
            }
        )

    def sketch_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the sketch of each text. ``texts`` must not contain nulls."""
        words = TokenizedWords.of(texts)
        shingles = Spans.shingles(words.lengths, self.shingle_words)
        word_hashes = words.respelled(pc.utf8_lower(words.distinct)).hashes()
        hashes = (splitmix64_finalize(shingles.hashes(word_hashes)) >> 1).view(np.int64)
        thresholds = np.maximum(
            reduce_lists(np.minimum, hashes, shingles.counts), self.threshold
        )
        text_indices = parent_indices(shingles.counts)
        sampled = np.flatnonzero(hashes <= thresholds[text_indices])
        sampled = sampled[np.lexsort((hashes[sampled], text_indices[sampled]))]
        sampled = sampled[
            np.diff([hashes[sampled], text_indices[sampled]], prepend=-1).any(axis=0)
        ]
        return list_array(
            hashes[sampled], np.bincount(text_indices[sampled], minlength=len(texts))
        )

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        union = sort_array(array_union(left, right))
        return F.filter(
            union, lambda value, position: (value <= self.threshold) | (position == 0)
        )

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str
    ) -> DataFrame:
        """Merge the sketches in each group, returning one row per ``hash`` as groups may be huge."""
        hashes = df.select(*group_cols, explode(sketch_col).alias("hash"))
        min_hashes = hashes.groupBy(*group_cols).agg(F.min("hash").alias("hash"))
        sampled = hashes.filter(col("hash") <= self.threshold).distinct()
        return sampled.union(min_hashes.filter(col("hash") > self.threshold))


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 if ``query`` is empty."""
    n_shared = size(array_intersect(query, reference))
    return coalesce(try_divide(n_shared, size(query)), lit(1.0))


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; 1 if both sketches are empty."""
    n_shared = size(array_intersect(left, right))
    return coalesce(try_divide(n_shared, size(array_union(left, right))), lit(1.0))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))
