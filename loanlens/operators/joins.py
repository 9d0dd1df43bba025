"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from loanlens.sources.scratch import materialize

MAX_HOT_KEYS = 10_000
MAX_SLICES = 1_024

_MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, using null-safe equality.

    Use this whenever ``table`` is an aggregate. A regular join would reuse the aggregate's
    partitioning, which prevents Spark from splitting skewed partitions. A null-safe join reshuffles
    both sides, so adaptive query execution (AQE) can split them or broadcast a small table.

    If ``keys`` is empty, this is an inner join to the table's single row.
    """
    if not keys:
        scalar_row = table.select(struct(*table.columns)).scalar()
        joined_df = rows.withColumn("_row", scalar_row).filter(isnotnull("_row"))
        return joined_df.select(*rows.columns, "_row.*")
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_matching_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the keys of a large ``table`` that also appear in ``rows``.

    The table is not shuffled when ``rows`` is small.
    """
    return table.select(key).join(rows.select(key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows with no match in ``table``, which has unique keys and may be far larger.

    An anti join cannot broadcast its left side, so the table is first reduced with
    ``find_matching_keys``.
    """
    return lookup(rows, find_matching_keys(table, rows, key), [key], "left_anti")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with a Bloom filter.

    Rows are matched on the columns of ``keys``, and matching is null-safe. This keeps most rows out
    of a join's shuffle when ``keys`` is too large to broadcast. Each key sets a few bits in one
    word of a bitmap, which is broadcast instead. The bitmap is capped at 8 MB, so the false
    positive rate rises beyond a few million keys. ``keys`` is read more than once and should be
    materialized.
    """
    n_words = min(1 + keys.count() // _KEYS_PER_WORD, _MAX_WORDS)
    key_hash = xxhash64(*[col(name).cast("string") for name in keys.columns])
    bit_masks = [
        expr(f"1L << int(_code >> {6 * n} & 63)") for n in range(_BITS_PER_KEY)
    ]
    bloom_cols = {
        "_word": shiftrightunsigned("_code", 6 * _BITS_PER_KEY) % n_words,
        "_bits": reduce(lambda a, b: a.bitwiseOR(b), bit_masks),
    }

    def with_bloom_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_code", key_hash).withColumns(bloom_cols)

    bitmap_df = (
        with_bloom_columns(keys).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    joined_df = with_bloom_columns(rows).join(broadcast(bitmap_df), "_word", "left")
    may_match = zeroifnull("_set").bitwiseAND(col("_bits")) == col("_bits")
    return joined_df.filter(may_match).select(rows.columns), joined_df.filter(
        ~may_match
    ).select(rows.columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching ``keys``, plus a few false positives. See ``split_by_keys``."""
    return split_by_keys(rows, keys)[0]


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return only the rows matching the materialized ``keys``, prefiltering to reduce shuffle."""
    return lookup(prefilter_by_keys(rows, keys), keys, keys.columns, "left_semi")


def prepare_lookup(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prepare per-group statistics so that ``lookup`` can avoid a shuffle on low-cardinality keys.

    A nullable boolean has only three values, so statistics grouped solely by booleans are always
    broadcast. Others are materialized, and Spark broadcasts them if their measured size allows.
    """
    if not by:
        return stats
    dtypes = dict(stats.dtypes)
    all_keys_boolean = all(dtypes[name] == "boolean" for name in by)
    return broadcast(stats) if all_keys_boolean else materialize(stats)


def plan_hot_key_slices(
    left: DataFrame, right: DataFrame, key: str, rows_per_slice: int = 2_000
) -> DataFrame:
    """Compute each hot key's number of left and right slices (salt buckets) for ``grid_join``.

    Returns at most ``MAX_HOT_KEYS`` keys, those with the largest join output. The remaining keys
    are joined unsalted, which does not affect correctness.
    """
    keys_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    counts_df = keys_df.groupBy(key).agg(
        count_if("is_left").alias("n_left"), count_if(~col("is_left")).alias("n_right")
    )
    n_pairs = col("n_left").cast("double") * col("n_right")
    hot_keys_df = counts_df.filter(col(key).isNotNull() & (n_pairs > 0))
    hot_keys_df = hot_keys_df.filter(greatest("n_left", "n_right") > rows_per_slice)

    def count_slices(count_col: str) -> Column:
        return least(ceil(col(count_col) / rows_per_slice), lit(MAX_SLICES))

    return (
        hot_keys_df.orderBy(n_pairs.desc(), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key,
            count_slices("n_left").alias("left_slices"),
            count_slices("n_right").alias("right_slices"),
        )
    )


def spread_over_grid(
    left: DataFrame, right: DataFrame, key: str, slices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_cell`` salt to both sides so that each matching row pair shares exactly one cell.

    Each hot key maps to a grid of salt values. A left row is hashed to one grid row and replicated
    across it, and a right row likewise to one grid column. Other keys have a single cell.
    ``slices`` comes from ``plan_hot_key_slices``, whose key limit bounds the broadcast size.
    Streaming DataFrames are supported.
    """
    height = coalesce("left_slices", lit(1))
    width = coalesce("right_slices", lit(1))

    def add_salt(df: DataFrame, start: Column, stop: Column, step: Column) -> DataFrame:
        salt = explode(sequence(start, stop, step)).alias("_cell")
        return df.join(broadcast(slices), key, "left").select(*df.columns, salt)

    row_start = pmod(xxhash64(*left.columns), height) * width
    column_start = pmod(xxhash64(*right.columns), width)
    return (
        add_salt(left, row_start, row_start + width - 1, lit(1)),
        add_salt(right, column_start, height * width - 1, width),
    )


def grid_join(
    left: DataFrame, right: DataFrame, key: str, slices: DataFrame
) -> DataFrame:
    """Perform a salted many-to-many left join that distributes each hot key across tasks.

    AQE only splits partitions with large input. Here the skew is in the join output, so the keys
    are salted explicitly.
    """
    left, right = spread_over_grid(left, right, key, slices)
    hot_keys_df = broadcast(slices.select(key, lit(True).alias("_hot")))
    joined_df = left.join(hot_keys_df, key, "left").join(
        right.withColumn("_paired", lit(True)), [key, "_cell"], "left"
    )
    # Hot keys exist on both sides, so their unmatched rows are just replicas in empty cells.
    return joined_df.filter(col("_paired") | isnull("_hot")).drop(
        "_cell", "_hot", "_paired"
    )
