"""Incrementally ingest application files into the four linked tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat_ws,
    current_date,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from loanlens.integrity.applications import is_faulty, link_keys, screen
from loanlens.integrity.constraints import violation_struct
from loanlens.jobs.ingest import LOADED, load_outputs
from loanlens.operators.joins import anti_join, lookup
from loanlens.sources.applications import GIVEN_ID, LACKING, read_arrivals
from loanlens.sources.csv_files import SOURCE_FILE, stream_file_names
from loanlens.sources.scratch import materialize
from loanlens.sources.store import Store, Transaction
from loanlens.streaming.sink import write_to_store


def ingest_stream(
    store: Store, path: str, files_per_batch: int = 1_000, interval: str | None = None
) -> StreamingQuery:
    """Load each new file under ``path`` like ``jobs.ingest``, but append to the tables.

    Each file is parsed using its own header. A record's date comes from its ``delivered_on=<date>``
    partition, falling back to the load date. Every record is either loaded or quarantined with its
    rejection reasons. In addition to the batch load checks, a record is rejected if its file lacks
    a required column, or if its ``ApplicationId`` is missing, non-numeric or a duplicate of one
    already loaded. In files without that column, records are keyed by source file and row offset.
    """
    loaded_on = coalesce("delivered_on", current_date())

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        raw_df = read_arrivals(store.spark, [file for (file,) in batch_df.collect()])
        validated_df = screen(raw_df, all_remarks=True)
        indexed_df = materialize(
            validated_df.withColumn("place", monotonically_increasing_id())
        )
        flagged_df = _reject_duplicates(
            _with_record_key(indexed_df), transaction.before.get(LOADED)
        )
        keyed_df = materialize(
            link_keys(flagged_df, "record_key").drop("record_key", "place")
        )
        for name, df in load_outputs(keyed_df, loaded_on, datetime.now(UTC)).items():
            transaction.append(name, df)

    files_df = stream_file_names(store.spark, path, files_per_batch)
    return write_to_store(
        files_df, store, "applications", load_batch, interval=interval
    )


def _with_record_key(df: DataFrame) -> DataFrame:
    """Add the ``record_key`` used to derive IDs, and flag invalid IDs and missing columns."""
    # Each file is read by a single task, so its row indices are consecutive. A micro-batch has
    # few files, so their start offsets are small enough to broadcast.
    offsets_df = broadcast(df.groupBy(SOURCE_FILE).agg(F.min("place").alias("start")))
    raw_id = col(GIVEN_ID)
    id_error = when(raw_id == "", "missing").when(raw_id.isNotNull(), "bad_type")
    schema_errors = transform(
        LACKING, lambda name: violation_struct(name, lit(None), lit("omitted"))
    )
    fallback_key = concat_ws("#", SOURCE_FILE, col("place") - col("start"))
    return (
        df.join(offsets_df, SOURCE_FILE)
        .withColumn(
            "faults", when(size(LACKING) > 0, schema_errors).otherwise(col("faults"))
        )
        .withColumn(
            "faults", _with_id_fault(raw_id, when(isnull("application_id"), id_error))
        )
        .withColumn(
            "record_key", coalesce(col("application_id").cast("string"), fallback_key)
        )
        .drop(GIVEN_ID, LACKING, "start")
    )


def _reject_duplicates(df: DataFrame, loaded_df: DataFrame | None) -> DataFrame:
    """Flag valid records as duplicates, except the first for each ID that is not yet loaded."""
    is_valid = isnotnull("application_id") & ~is_faulty()
    position = struct(SOURCE_FILE, "place")
    first_seen_df = (
        df.filter(is_valid)
        .groupBy("application_id")
        .agg(F.min(position).alias("first"))
    )
    if loaded_df is not None:
        # IDs are sequential, so this range filter lets the scan skip nearly all earlier files.
        min_id, max_id = df.agg(
            F.min("application_id"), F.max("application_id")
        ).first()
        in_range_df = loaded_df.filter(col("application_id").between(min_id, max_id))
        first_seen_df = anti_join(first_seen_df, in_range_df, "application_id")
    duplicate_reason = when(is_valid & ~position.eqNullSafe(col("first")), "repeated")
    violations = _with_id_fault(col("application_id"), duplicate_reason)
    joined_df = lookup(df, first_seen_df, ["application_id"], "left")
    return joined_df.withColumn("faults", violations).drop("first")


def _with_id_fault(value: Column, reason: Column) -> Column:
    violations = array_append(
        "faults", violation_struct("application_id", value, reason)
    )
    return when(reason.isNull(), col("faults")).otherwise(violations)
