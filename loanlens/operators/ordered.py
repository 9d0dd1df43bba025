"""Order-dependent operators that avoid sorting an entire group in a single task.

A window function sends each group to one task. That is fine at a grain of one row per loan and day,
where the date range bounds the group size, but not for raw rows. These operators handle groups of
unbounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
)

from loanlens.operators.joins import lookup
from loanlens.session import get_shuffle_partitions
from loanlens.sources.literals import small_frame
from loanlens.sources.scratch import materialize

# Below this size, sorting a group in one task is faster than splitting it.
HOT_GROUP_ROWS = 100_000
MAX_FETCH_ROWS = 1_000


def get_latest_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row of each group by ``order``, along with any ``extra_aggs``.

    Using an aggregate means each task shuffles only one candidate row per group.
    """
    value_cols = [name for name in df.columns if name not in by]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return (
        df.groupBy(*by)
        .agg(latest_row, *extra_aggs)
        .select("*", "_last.*")
        .drop("_last")
    )


def as_of_join(
    left: DataFrame,
    history: DataFrame,
    key: str,
    on: str,
    known_on: Column,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` to ``left`` from each key's latest history row known as of the date ``on``.

    ``left`` must have one row per key and date. History is first aggregated to the same grain, so
    the date range bounds how much one task sorts, regardless of how many rows a key has.
    """
    record = struct(*dict.fromkeys([*order, *columns]))
    non_null_df = history.filter(isnotnull(key))
    daily_df = non_null_df.groupBy(key, known_on.alias(on)).agg(
        F.max(record).alias("_entry")
    )
    timeline_df = left.withColumn("_probe", lit(True)).unionByName(
        daily_df, allowMissingColumns=True
    )
    window = (
        Window.partitionBy(key).orderBy(on).rangeBetween(Window.unboundedPreceding, 0)
    )
    as_of_df = timeline_df.withColumn("_entry", F.max("_entry").over(window)).filter(
        "_probe"
    )
    return as_of_df.select(*left.columns, *[f"_entry.{name}" for name in columns])


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two chunks of rows can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def mergeable_sum(value: Column) -> MergeableAggregate:
    """Build a sum for ``with_running_aggregates``. An empty window frame yields 0."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def mergeable_max(value: Column) -> MergeableAggregate:
    """Build a maximum for ``with_running_aggregates``. An empty window frame yields null."""
    return MergeableAggregate(value, F.max, greatest)


def mergeable_min(value: Column) -> MergeableAggregate:
    """Build a minimum for ``with_running_aggregates``. An empty window frame yields null."""
    return MergeableAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Column | None,
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding, following or all rows of each row's group.

    ``before`` and ``after`` exclude the current row, while ``overall`` covers the whole group.

    ``chunk`` splits a group into contiguous chunks and must be non-decreasing along ``order``.
    Chunks are processed in parallel, and only one summary row per chunk goes through a window over
    the whole group. Pass None if the groups are known to be small.
    """
    running_specs = [
        (name, agg, _preceding_window) for name, agg in (before or {}).items()
    ]
    running_specs += [
        (name, agg, _following_window) for name, agg in (after or {}).items()
    ]
    specs = running_specs + [
        (name, agg, _partition_window) for name, agg in (overall or {}).items()
    ]
    null = lit(None)
    if chunk is None:
        group_aggs = {
            name: agg.aggregate(agg.value).over(window(by, order))
            for name, agg, window in specs
        }
        return df.withColumns(
            {name: agg.merge(group_aggs[name], null) for name, agg, _ in specs}
        )

    chunked_df = df.withColumn("_chunk", chunk)
    chunk_keys = [*by, "_chunk"]
    local_aggs = {
        name: agg.aggregate(agg.value).over(window(chunk_keys, order))
        for name, agg, window in running_specs
    }
    summary_df = chunked_df.groupBy(*chunk_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg, _ in specs]
    )
    cross_chunk_aggs = [
        agg.aggregate(col(name)).over(window(by, ["_chunk"])).alias(f"_across_{name}")
        for name, agg, window in specs
    ]
    joined_df = lookup(
        chunked_df.withColumns(local_aggs),
        summary_df.select(*chunk_keys, *cross_chunk_aggs),
        chunk_keys,
    )
    merged_aggs = [
        agg.merge(
            col(f"_across_{name}"), col(name) if name in local_aggs else null
        ).alias(name)
        for name, agg, _ in specs
    ]
    return joined_df.select(*df.columns, *merged_aggs)


def magnitude_chunk(amount: Column) -> Column:
    """Bucket distinct amounts into log-scale chunks for ``with_running_aggregates``.

    Chunks are 0.1% wide, giving about 28,000 for amounts up to a trillion.
    """
    return floor(signum(amount) * log1p(F.abs(amount)) * 1_000)


def has_hot_group(
    df: DataFrame, by: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
) -> bool:
    """Check whether any group exceeds both ``hot_rows`` and twice the average partition size."""
    n_rows, max_group_size = (
        df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    return bool(n_rows) and max_group_size > max(
        hot_rows, 2 * n_rows / get_shuffle_partitions(df.sparkSession)
    )


def assign_range_chunks(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Range-partition rows into evenly sized chunks, for sort keys of any type.

    Returns the DataFrame and chunk column to pass to ``with_running_aggregates``. Range boundaries
    are sampled, so the result is materialized to keep them consistent across reads.
    """
    partitioned_df = materialize(df).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *by, *order
    )
    return materialize(partitioned_df.withColumn("_range", spark_partition_id())), col(
        "_range"
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    max_fetch_rows: int = MAX_FETCH_ROWS,
) -> DataFrame:
    """Add a 1-based row number by a unique ``order``, avoiding a single-partition sort.

    Inputs of up to ``max_fetch_rows`` rows are numbered on the driver. Larger inputs are
    range-partitioned, and only per-partition counts and starting IDs are collected. Range
    boundaries are sampled, so the partitions are materialized first.
    """
    df = materialize(df)
    first_rows = df.orderBy(*order).limit(max_fetch_rows + 1).toArrow()
    if len(first_rows) <= max_fetch_rows:
        row_numbers = pa.array(range(1, len(first_rows) + 1), pa.int64())
        return df.sparkSession.createDataFrame(
            first_rows.append_column(output_col, row_numbers)
        )

    partitioned_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    partitioned_df = materialize(partitioned_df.withColumns(id_cols))
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets, n_preceding = [], 0
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, n_preceding + 1 - first_id))
        n_preceding += n_rows
    offsets_df = broadcast(
        small_frame(df.sparkSession, offsets, "_range int, _shift long")
    )
    numbered_df = partitioned_df.join(offsets_df, "_range").withColumn(
        output_col, col("_id") + col("_shift")
    )
    return numbered_df.drop(*id_cols, "_shift")


def _preceding_window(by: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _following_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    # Spark recomputes an unbounded following frame for every row; reverse the sort to stay linear.
    return _preceding_window(by, [desc(name) for name in order])


def _partition_window(by: Sequence[str], _order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by)
