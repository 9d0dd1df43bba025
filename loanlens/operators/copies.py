"""Row deduplication and replication that scale to any number of duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, floor, lit, sequence

from loanlens.session import get_shuffle_partitions


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null ``key``, assuming rows with the same key are identical.

    Streaming deduplication keeps every key in state. Unlike ``distinct``, it shuffles all copies
    of a row to one task, so each task first deduplicates within its own Arrow batches.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def repeat_rows(df: DataFrame, count_col: str, block: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times, for aggregates that do not support weights.

    Large counts are split into blocks so that replication is distributed across tasks.
    """
    n = col(count_col)
    full_blocks = (
        df.filter(n >= block)
        .withColumn("_block", explode(sequence(lit(1), floor(n / block))))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_block")
        .withColumn(count_col, lit(block))
        .drop("_block")
    )
    all_blocks = df.withColumn(count_col, n % block).union(full_blocks)
    copies = explode(array_repeat(lit(0), n.cast("int")))
    return all_blocks.withColumn(count_col, copies).drop(count_col)
