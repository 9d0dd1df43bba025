"""Prefilter documents by id with a Bloom filter to avoid shuffling unaffected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

MAX_SCREENED_IDS = 1 << 24

_MAX_WORDS = 1 << 20
_IDS_PER_WORD = 2


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` by ``doc_id`` into possible matches for ``ids`` and definite non-matches.

    The ids are hashed into a broadcast bitmap (a single-hash Bloom filter) of at most 8 MB. More
    than ``MAX_SCREENED_IDS`` ids would saturate it, so all documents then count as possible matches.
    """
    n_ids = ids.count()
    if n_ids > MAX_SCREENED_IDS:
        return docs, docs.limit(0)
    n_words = min(1 + n_ids // _IDS_PER_WORD, _MAX_WORDS)
    bit_index = pmod(xxhash64(col("doc_id").cast("long")), lit(64 * n_words)).cast(
        "int"
    )
    position_cols = shiftright(bit_index, 6).alias("word"), (bit_index % 64).alias(
        "bit"
    )
    bitmap = (
        ids.select(*position_cols)
        .groupBy("word")
        .agg(expr("bit_or(1L << bit) AS bits"))
    )
    joined = docs.select(struct("*").alias("row"), *position_cols).join(
        broadcast(bitmap), "word", "left"
    )
    is_candidate = getbit(zeroifnull("bits"), "bit") == 1
    return joined.filter(is_candidate).select("row.*"), joined.filter(
        ~is_candidate
    ).select("row.*")
