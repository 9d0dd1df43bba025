"""Reproducible train/test splits and class weights.

Randomness comes from hashing each row's key with the seed, so split assignments are unaffected by
input partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from loanlens.errors import InputError
from loanlens.functions.columns import row_weight

MAX_CLASSES = 100


def count_by_class(
    df: DataFrame, label_col: str, weight: str | None = None
) -> dict[int, int]:
    """Count the records in each class. Raise ``InputError`` on null labels or too many classes."""
    counts_df = df.groupBy(label_col).agg(F.sum(row_weight(weight)))
    class_counts = dict(counts_df.orderBy(label_col).limit(MAX_CLASSES + 1).collect())
    if None in class_counts:
        raise InputError(f"{class_counts[None]} row(s) have no {label_col}")
    if len(class_counts) > MAX_CLASSES:
        raise InputError(f"{label_col} has more than {MAX_CLASSES} classes")
    return class_counts


def allocate_holdout_sizes(
    class_counts: Mapping[int, int], test_size: float = 0.2
) -> dict[int, int]:
    """Allocate holdout rows across classes using the largest remainder method.

    The total is the ``test_size`` fraction of all rows, rounded up. Ties go to the lower label.
    """
    n_rows = sum(class_counts.values())
    n_test = ceil(Fraction(str(test_size)) * n_rows)
    test_counts = {
        label: n_test * count // n_rows for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(n_test * class_counts[label] % n_rows), label),
    )
    for label in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def compute_balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute per-row class weights that give every non-empty class the same total weight."""
    nonzero_counts = {label: count for label, count in class_counts.items() if count}
    return {
        label: sum(nonzero_counts.values()) / (len(nonzero_counts) * n)
        for label, n in nonzero_counts.items()
    }


def lookup_by_class(label_col: str, values: Mapping[int, object]) -> Column:
    """Map each row's class label to its entry in ``values``, or to null if there is none."""
    cases = [when(col(label_col) == label, value) for label, value in values.items()]
    return coalesce(*cases, lit(None))


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str,
    test_size: float = 0.2,
    seed: int = 42,
    class_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'), holding out exactly ``class_test_rows`` rows per class.

    Each row's unique ``key`` is hashed, and the rows with the lowest hashes form the test set. The
    hash threshold of each class is computed first, so the rows themselves are never shuffled.
    ``df`` is scanned three times, plus once more unless ``class_counts`` (from ``count_by_class``)
    is provided.
    """
    class_counts = (
        count_by_class(df, label_col) if class_counts is None else class_counts
    )
    test_counts = allocate_holdout_sizes(class_counts, test_size)
    class_test_rows = lookup_by_class(label_col, test_counts).cast("bigint")
    key_hash = xxhash64(lit(seed), key)

    hashed_df = df.select(label_col, key_hash.alias("draw"), col(key).alias("key"))
    test_conditions = {
        label: (key_hash < cutoff_hash)
        | ((key_hash == cutoff_hash) & (col(key) <= cutoff_key))
        for label, cutoff_hash, cutoff_key in _find_split_thresholds(
            hashed_df, label_col, class_test_rows, sum(class_counts.values())
        )
    }
    split = when(
        lookup_by_class(label_col, test_conditions).cast("boolean"), "test"
    ).otherwise("train")
    return df.withColumns({"split": split, "class_test_rows": class_test_rows})


def assign_fold(group_col: str, n_folds: int, seed: int = 42) -> Column:
    """Return a pseudorandom 0-based fold index that is the same for all rows in a group."""
    return pmod(xxhash64(lit(seed), group_col), lit(n_folds)).cast("int")


def _find_split_thresholds(
    hashed_df: DataFrame, label_col: str, rank: Column, n_rows: int
) -> list[tuple]:
    """Return the (label, hash, key) of the row at the given 1-based ``rank`` in each class.

    Hashes are uniformly distributed, so their leading bits form about sqrt(n) buckets of about
    sqrt(n) rows each. Rows are counted per bucket, and only the bucket containing the target rank
    is sorted.
    """
    hashed_df = hashed_df.withColumn(
        "range", shiftright("draw", 63 - n_rows.bit_length() // 2)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(label_col).orderBy("range")
    )
    buckets_df = hashed_df.groupBy(label_col, "range").count()
    buckets_df = buckets_df.withColumn(
        "wanted", rank - (cumulative_count - col("count"))
    )
    # Safe to broadcast: one row per class, so at most MAX_CLASSES rows.
    cutoff_buckets_df = broadcast(
        buckets_df.filter(col("wanted").between(1, col("count")))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(label_col).orderBy("draw", "key")
    )
    ranked_df = hashed_df.join(cutoff_buckets_df, [label_col, "range"]).withColumn(
        "place", rank_in_bucket
    )
    return (
        ranked_df.filter(col("place") == col("wanted"))
        .select(label_col, "draw", "key")
        .collect()
    )
