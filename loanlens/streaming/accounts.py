"""Apply out-of-order change data capture (CDC) events to the accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, least, when
from pyspark.sql.streaming import StreamingQuery

from loanlens.integrity import merging
from loanlens.integrity.changes import DELETE, INSERT, UPDATE, is_kind, parse_changes
from loanlens.schema import ACCOUNTS
from loanlens.sources.scratch import materialize
from loanlens.sources.store import DELETED, Store, Transaction
from loanlens.streaming.sink import write_to_store

_UPDATABLE_COLUMNS = (
    "customer_id",
    "account_type",
    "account_open_date",
    "account_status",
)


def follow_account_changes(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of account changes into the store's ``accounts``, without validating them.

    Each column takes its value from the latest change that sets it. An account exists once it is
    stored or inserted, and a delete is final regardless of its timestamp. State holds only min/max
    aggregates and flags per account, so arrival order and duplicate deliveries have no effect.
    """
    changes_df = parse_changes(feed, ["accounts"], [INSERT, UPDATE, DELETE])
    latest_df = merging.get_latest_assignments(
        changes_df.filter(
            isnotnull("row_key") & (is_kind(DELETE) | isnotnull("fields"))
        ),
        merging.timestamped_assignments(ACCOUNTS, _UPDATABLE_COLUMNS),
        F.min(when(is_kind(INSERT), col("changed_at"))).alias("inserted_at"),
        bool_or(is_kind(DELETE)).alias(DELETED),
    )

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        keys_df = batch_df.select(col("row_key").alias("account_id"))
        stored_df = transaction.before["accounts"].join(
            keys_df, "account_id", "left_semi"
        )
        merged_df = merging.apply_assignments(
            stored_df, batch_df, "account_id", "right"
        )
        merged_df = merged_df.withColumn(
            "created_at", least("created_at", "inserted_at")
        )
        upserts_df = merged_df.filter(isnotnull("created_at")).select(
            *ACCOUNTS.columns, DELETED
        )
        transaction.upsert("accounts", upserts_df, ["account_id"])

    return write_to_store(
        latest_df, store, "account_changes", merge_batch, "update", interval
    )
