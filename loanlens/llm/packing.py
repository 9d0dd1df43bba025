"""Pack tokenized documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, octet_length, pmod, xxhash64

from loanlens.llm.differencing import split_and_fit
from loanlens.llm.ragged import (
    binary_array,
    flatten_binary_array,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from loanlens.llm.runtime import select_id_and_text, ship_library
from loanlens.llm.text import iter_text_slices
from loanlens.llm.tokenizing import TOKEN_ID_DTYPE, DocumentTokenizer

# Only used to size the pools. A token covers at least about one byte, so pool sizes stay bounded.
_TYPICAL_TOKEN_BYTES = 4
_WINDOW_BITS = 24

_PIECE_SCHEMA = "doc_id long, repeat long, start long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 2_048,
    pad_id: int = 0,
    max_padding: float = 0.01,
    pool_pieces: int = 1_024,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Documents are split every ``capacity`` tokens. The pieces are hash-partitioned into pools of
    about ``pool_pieces``, and each pool is bin-packed by multiway differencing. Pieces are split
    further only if a pool would exceed its minimum sequence count by more than the fraction
    ``max_padding``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, padded to ``capacity`` unless
    ``n_tokens`` is a power of two. Each piece records its ``doc_id``, its ``start`` within the
    document's ``doc_tokens`` tokens, its ``length`` and its ``offset`` in the sequence.
    Sequence ids are unique but not consecutive.

    Null or empty text encodes to just the end token. Every row is packed, including duplicates and
    rows with a null id; duplicates are salted to spread them across pools.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive, and max_padding must not be negative"
        )
    ship_library(docs.sparkSession)
    texts = select_id_and_text(docs)
    n_documents, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_pieces = n_documents + (n_bytes or 0) / (_TYPICAL_TOKEN_BYTES * capacity)
    n_pools = max(1, math.ceil(n_pieces / pool_pieces))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            repeats = _cumulative_count(batch["content"].to_pylist(), seen)
            for rows, text_slice in iter_text_slices(batch["text"]):
                token_ids, lengths = tokenizer.encode(text_slice)
                yield _chunk_documents(
                    batch["doc_id"][rows], repeats[rows], token_ids, lengths, capacity
                )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, tokenizer.storage_type, capacity, pad_id, max_padding)

    pieces = texts.withColumn("content", xxhash64("doc_id", "text")).mapInArrow(
        tokenize_and_chunk, _PIECE_SCHEMA
    )
    pool_id = pmod(xxhash64(*pieces.columns), lit(n_pools))
    return (
        pieces.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of ``token_ids``."""
    itemsize = TOKEN_ID_DTYPE.itemsize
    piece_tokens = col("token_ids").substr(
        col("offset") * itemsize + 1, col("length") * itemsize
    )
    pieces = sequences.select(inline("pieces"), "sequence_id", "token_ids")
    return pieces.withColumn("token_ids", piece_tokens)


def _cumulative_count(keys: list[int], seen: Counter) -> np.ndarray:
    """Count each key's prior occurrences. Retry-safe, since identical rows are interchangeable."""
    prior_counts = np.zeros(len(keys), np.int64)
    for row, key in enumerate(keys):
        prior_counts[row] = seen[key]
        seen[key] += 1
    return prior_counts


def _chunk_documents(
    doc_ids: pa.Array,
    repeats: np.ndarray,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    capacity: int,
) -> pa.RecordBatch:
    n_pieces = -(-lengths // capacity)
    doc_indices = parent_indices(n_pieces)
    starts = concat_ranges(0, n_pieces) * capacity
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "repeat": repeats[doc_indices],
            "start": starts,
            "doc_tokens": lengths[doc_indices],
            "ids": binary_array(
                token_ids, np.minimum(lengths[doc_indices] - starts, capacity)
            ),
        }
    )


def _pack_pool(
    pool: pa.Table,
    storage_type: np.dtype,
    capacity: int,
    pad_id: int,
    max_padding: float,
) -> pa.Table:
    # Row order after a shuffle is arbitrary, so sort to break ties deterministically.
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    token_ids = flatten_binary_array(pool["ids"], storage_type)
    input_lengths = (
        pc.binary_length(pool["ids"]).to_numpy().astype(np.int64)
        // storage_type.itemsize
    )
    lengths, bins = split_and_fit(input_lengths, capacity, max_padding)

    order = np.argsort(bins, kind="stable")
    src_offsets = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    bins = bins[order]
    n_tokens = np.bincount(bins, lengths).astype(np.int64)
    piece_offsets = (
        lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(n_tokens)[bins]
    )
    padded_lengths = np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
    packed = np.full(padded_lengths.sum(), pad_id, TOKEN_ID_DTYPE)
    for src, dst, length in zip(
        src_offsets, lengths_to_offsets(padded_lengths)[bins] + piece_offsets, lengths
    ):
        packed[dst : dst + length] = token_ids[src : src + length]

    rows = np.searchsorted(lengths_to_offsets(input_lengths), src_offsets, "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": pool["doc_id"].combine_chunks().take(rows),
            "start": pool["start"].to_numpy()[rows]
            + src_offsets
            - lengths_to_offsets(input_lengths)[rows],
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].to_numpy()[rows],
            "offset": piece_offsets,
        }
    )
    return pa.table(
        {
            "sequence_id": (pool["pool"][0].as_py() << _WINDOW_BITS)
            + np.arange(len(padded_lengths)),
            "n_tokens": n_tokens,
            "token_ids": binary_array(packed, padded_lengths),
            "pieces": list_array(pieces.to_struct_array(), np.bincount(bins)),
        }
    )
