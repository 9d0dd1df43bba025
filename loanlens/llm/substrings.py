"""Substring deduplication: hash every word window to remove passages seen earlier in the corpus.

Windows are counted in fixed-size hash buckets, after a map-side deduplication in each task. If
there are more buckets than one task can fill packed rows for, the shuffle runs in several rounds
and deduplicates in each. This limits skew: no task sees a common passage more than a few thousand
times. One round handles about 8 GB of text, two handle 8 TB and three 8 PB.

Windows are considered equal if they share both a 64-bit Rabin-Karp hash and a bucket. Bucket size
stays constant as the corpus grows, and so does the collision probability per window: below one in
10**12.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
)

from loanlens.llm.runtime import select_id_and_text, ship_library
from loanlens.llm.screening import split_by_ids
from loanlens.llm.text import (
    WORD_PATTERN,
    TokenizedWords,
    splitmix64_finalize,
    iter_text_slices,
)
from loanlens.llm.windows import PACKED_SCHEMA, WindowHashes
from loanlens.operators.projection import union_by_name
from loanlens.session import get_shuffle_partitions
from loanlens.sources.scratch import materialize

MAX_FAN_OUT = 1_024

_BUCKET_TEXT_BYTES = 8 << 20
_LEAST_TASK_TEXT_BYTES = 1 << 16
_WORD_AND_SPACE = re.compile(rf"{WORD_PATTERN}\s*", re.ASCII)
_WHITE_SPACE = " \t\n\v\f\r"


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document's ``text``.

    Adds or replaces ``n_words`` (counted before removal), ``n_removed`` and ``removed_spans``.
    The remaining words keep their spacing. Null texts, texts shorter than a window and rows with a
    null id are unchanged. Rows that share an id are treated as one document and have the same
    spans removed.
    """
    spans = materialize(find_repeated_spans(docs, window_words))

    @arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def remove_spans_udf(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(chunk, removed_spans[rows])
                for rows, chunk in iter_text_slices(texts)
            ]
        )

    candidates, unaffected = split_by_ids(
        docs.drop("n_words", "n_removed", "removed_spans"), spans
    )
    # Force a sort-merge join: spans compress so well that file size understates the broadcast size.
    with_spans = union_by_name(
        unaffected, candidates.join(spans.hint("merge"), "doc_id", "left")
    )
    # Mark the UDF nondeterministic so that a filter on its counts does not evaluate it again.
    result = remove_spans_udf.asNondeterministic()(
        col("text").cast("string"), "removed_spans"
    )
    with_result = with_spans.withColumn("text", struct("text", result.alias("cut")))
    return with_result.withColumns(
        {
            "text": coalesce("text.cut.text", "text.text"),
            "n_words": col("text.cut.n_words"),
            "n_removed": col("text.cut.n_removed"),
            "removed_spans": coalesce("removed_spans", array()),
        }
    )


def find_repeated_spans(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Return ``doc_id`` and ``removed_spans`` for documents that contain duplicate windows.

    A window of ``window_words`` words is a duplicate if it also occurs in a document with a smaller
    id, or earlier in the same document. The spans are the sorted, maximal ``[start, end)`` ranges
    of word positions covered by duplicates.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    texts = select_id_and_text(docs).dropna()
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = min(get_shuffle_partitions(spark), 1 + n_bytes // _LEAST_TASK_TEXT_BYTES)
    n_buckets = n_tasks * (1 + n_bytes // (n_tasks * _BUCKET_TEXT_BYTES))
    first_bucket_span, *later_bucket_spans = _bucket_spans_per_round(n_buckets)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_slices(batch["text"]):
                doc_ids = batch["doc_id"][rows].to_numpy()
                sender_id = int(splitmix64_finalize(doc_ids.view(np.uint64))[0])
                windows = WindowHashes.of_texts(doc_ids, chunk, window_words, n_buckets)
                yield from windows.sifted(n_buckets).pack(
                    sender_id, first_bucket_span
                ).to_batches()

    def group_by_receiver(packed: DataFrame) -> GroupedData:
        # Receivers get equal volumes, so round-robin assignment avoids the skew of hash partitioning.
        return packed.repartitionById(n_tasks, "receiver").groupBy("receiver")

    def apply_shuffle_round(packed: DataFrame, bucket_span: int) -> DataFrame:
        def deduplicate_and_repack(rows: pa.Table) -> pa.Table:
            return (
                WindowHashes.unpack(rows)
                .sifted(n_buckets)
                .pack(rows["receiver"][0].as_py(), bucket_span)
            )

        return group_by_receiver(packed).applyInArrow(
            deduplicate_and_repack, PACKED_SCHEMA
        )

    def find_duplicate_runs(rows: pa.Table) -> pa.Table:
        return WindowHashes.unpack(rows).sifted(n_buckets).covered_runs(window_words)

    # Routing depends on how a task's rows are sliced, so sort them to keep retries deterministic.
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        hash_windows, PACKED_SCHEMA
    )
    for bucket_span in later_bucket_spans:
        packed = apply_shuffle_round(packed, bucket_span)
    return _merge_adjacent_runs(
        group_by_receiver(packed).applyInArrow(
            find_duplicate_runs, "doc_id long, start int, end int"
        )
    )


def _bucket_spans_per_round(n_buckets: int) -> list[int]:
    """Return the number of buckets per group after each shuffle round, ending with 1."""
    n_rounds = max(1, math.ceil(math.log(n_buckets, MAX_FAN_OUT)))
    fan_out = math.ceil(n_buckets ** (1 / n_rounds))
    return [fan_out**rounds_left for rounds_left in reversed(range(n_rounds))]


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs. Document length bounds the size of each sort."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_runs = runs.withColumn(
        "opens", col("start") > coalesce(prev_max_end, lit(-1))
    )
    with_span_id = flagged_runs.withColumn("span", count_if("opens").over(doc_window))
    spans = with_span_id.groupBy("doc_id", "span").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("bounds")
    )
    sorted_spans = sort_array(collect_list("bounds"))
    return spans.groupBy("doc_id").agg(sorted_spans.alias("removed_spans"))


def _remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if unchanged), along with the word counts."""
    cleaned = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row, spans in enumerate(removed_spans.to_pylist()):
        if not spans:
            continue
        words = _WORD_AND_SPACE.findall(texts[row].as_py())
        n_words = len(words)
        for span in reversed(spans):
            del words[span["start"] : span["end"]]
        if len(words) < n_words:
            cleaned[row], n_removed[row] = "".join(words).rstrip(
                _WHITE_SPACE
            ), n_words - len(words)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.string()), TokenizedWords.of(texts).lengths, n_removed],
        ["text", "n_words", "n_removed"],
    )
