"""Apply the change feed to a store, and keep derived columns and history up to date.

Rejected changes are written to ``refused_changes`` with their reasons. Every job here is
idempotent: rerunning it on the same feed has no further effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, struct, when

from loanlens.functions.columns import money_total
from loanlens.functions.credit import delinquency_flags, in_default
from loanlens.integrity import deletion, merging
from loanlens.integrity.changes import (
    CHANGE_ORDER,
    FEED_COLUMNS,
    INSERT,
    TARGET_ROW_KEY,
    is_kind,
)
from loanlens.integrity.history import loan_status_history
from loanlens.integrity.replay import replay
from loanlens.operators.joins import anti_join, find_matching_keys, lookup
from loanlens.operators.projection import union_by_name
from loanlens.schema import CUSTOMERS, LOANS, PAYMENTS, TABLES
from loanlens.sources.scratch import materialize, scratch_path
from loanlens.sources.store import Snapshot, Store, Transaction

REFUSED = "refused_changes"
CHANGE_LOG = "change_log"
PAYMENT_CHANGES = "payment_changes"
DELETED_ROWS = "deleted_rows"
STATUS_HISTORY = "loan_status_history"
EDITABLE_LOAN_COLUMNS = (
    "principal_amount",
    "outstanding_balance",
    "interest_rate",
    "loan_status",
    "next_payment_due_date",
)

_LATECOMER = "batch_id: closed"
_STALE = "changed_at: stale"


def fill_delinquency_flags(store: Store) -> DataFrame:
    """Recompute ``d30``, ``d60`` and ``d90`` of every observation from its days past due.

    Returns the written flags, with ``rule_default`` and whether the stored ``label_differs``.
    """
    days_past_due = col("days_past_due")
    with store.transaction() as transaction:
        flagged = transaction.before["delinquencies"].withColumns(
            delinquency_flags(days_past_due)
        )
        transaction.replace("delinquencies", flagged)
    return store["delinquencies"].select(
        "delinquency_id",
        *delinquency_flags(days_past_due),
        in_default(days_past_due).alias("rule_default"),
        (in_default(days_past_due) != col("default_flag")).alias("label_differs"),
    )


def append_payment_batches(store: Store, feed: DataFrame) -> None:
    """Append each batch of new payments atomically, and log the changes in ``payment_changes``.

    Changes that are already logged are skipped, so a growing feed can be reprocessed. A change
    that arrives after its batch was processed is rejected.
    """
    is_valid_batch = col("n_bad") == 0
    with store.transaction() as transaction:
        stored = transaction.before
        inserts = feed.filter((col("target_table") == PAYMENTS.name) & is_kind(INSERT))
        new_changes, late_changes = _split_new_and_late_changes(
            inserts, stored.get(PAYMENT_CHANGES)
        )
        validated = merging.validate_insert_batches(new_changes, PAYMENTS, stored)
        validated = union_by_name(validated, late_changes.withColumn("n_bad", lit(1)))
        log_entries = validated.select(
            "change_id",
            "batch_id",
            (size("reasons") > 0).alias("is_bad"),
            when(is_valid_batch, col("row_key")).alias("payment_id"),
        )
        transaction.append("payments", validated.filter(is_valid_batch).select("row.*"))
        transaction.append(PAYMENT_CHANGES, log_entries)
        transaction.append(
            REFUSED, validated.filter(~is_valid_batch).select(*FEED_COLUMNS, "reasons")
        )


def summarize_payment_batches(stored: Snapshot) -> DataFrame:
    """Return each payment batch's status, total, invalid and appended row counts, and amount."""
    payment_changes = stored[PAYMENT_CHANGES]
    payments = stored["payments"].select("payment_id", "payment_amount")
    payments = payments.join(payment_changes.dropna(), "payment_id", "left_semi")
    return (
        payment_changes.join(payments, "payment_id", "left")
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_bad").alias("n_bad"),
            when(count("payment_id") > 0, "appended")
            .otherwise("rejected")
            .alias("status"),
            count("payment_amount").alias("n_appended"),
            money_total("amount_appended", col("payment_amount")),
        )
    )


def update_loans(store: Store, feed: DataFrame) -> DataFrame:
    """Apply the feed's updates to ``EDITABLE_LOAN_COLUMNS`` without overwriting newer changes.

    Returns the loans as written, with the ``n_updates`` that this feed has for each.
    """
    counts_path = scratch_path(store.spark, "updates")
    with store.transaction() as transaction:
        loans = transaction.before["loans"]
        prior_versions = transaction.before.get(_versions("loans"))
        merge_result = merging.update_rows(
            loans, feed, LOANS, EDITABLE_LOAN_COLUMNS, prior_versions
        )
        _write_merge_result(transaction, "loans", merge_result)
        update_counts = materialize(
            merge_result.versions.select("row_key", "n_updates"), counts_path
        )
    loans_with_counts = store["loans"].join(
        update_counts.toDF("loan_id", "n_updates"), "loan_id", "left"
    )
    return loans_with_counts.fillna(0, ["n_updates"])


def upsert_customers(store: Store, feed: DataFrame) -> None:
    """Upsert customers into the master table without overwriting newer changes."""
    with store.transaction() as transaction:
        prior_versions = transaction.before.get(_versions("customers"))
        merge_result = merging.upsert_rows(
            transaction.before["customers"], feed, CUSTOMERS, prior_versions
        )
        _write_merge_result(transaction, "customers", merge_result)


def delete_rows(store: Store, feed: DataFrame) -> DataFrame:
    """Apply the feed's deletes to the tables present in the store and return the deleted rows.

    Deletes cascade to dependent rows, except predictions, whose run or loan key is set to null.
    Unaffected tables are not rewritten. ``deleted_rows`` holds the rows deleted by the latest run.
    """
    with store.transaction() as transaction:
        tables = transaction.before.pick(
            *[name for name in TABLES if name in transaction.before]
        )
        deleted = materialize(
            deletion.delete_cascade(tables, deletion.get_delete_requests(feed))
        )
        tables_with_deletes = {
            name for (name,) in deleted.select("table_name").distinct().collect()
        }
        for table in (TABLES[name] for name in tables):
            optional_parents = [field.parent for field in table.optional_keys]
            if tables_with_deletes.intersection([table.name, *optional_parents]):
                remaining = deletion.drop_deleted_rows(
                    tables[table.name], table, deleted
                )
                updated = deletion.delete_set_null(remaining, table, deleted)
                transaction.replace(table.name, updated.select(*table.columns))
        transaction.replace(DELETED_ROWS, deleted)
    return store[DELETED_ROWS]


def record_status_history(store: Store, feed: DataFrame) -> None:
    """Write ``loan_status_history`` from the stored loans and the updates not yet applied."""
    with store.transaction() as transaction:
        transaction.replace(
            STATUS_HISTORY, loan_status_history(transaction.before["loans"], feed)
        )


def replay_changes(store: Store, feed: DataFrame) -> None:
    """Apply the whole feed to the nine tables, and record every change in ``change_log``.

    Changes that are already logged are skipped, so a growing feed can be reprocessed. A
    late-arriving change is rejected if its batch was already processed, or if it is older than a
    change already applied to the same row.
    """
    with store.transaction() as transaction:
        change_log = transaction.before.get(CHANGE_LOG)
        new_changes, late_changes = _split_new_and_late_changes(feed, change_log)
        log_entries = late_changes.select(
            *FEED_COLUMNS, lit("refused").alias("outcome"), "reasons"
        )
        if not new_changes.isEmpty():
            result = replay(
                transaction.before.pick(*TABLES),
                _flag_stale_changes(new_changes, change_log),
            )
            for name, df in result.tables.items():
                transaction.replace(name, df)
            log_entries = union_by_name(result.log, log_entries)
        transaction.append(CHANGE_LOG, log_entries)


def _versions(table: str) -> str:
    return f"{table}_versions"


def _write_merge_result(
    transaction: Transaction, table: str, merge_result: merging.MergeResult
) -> None:
    transaction.replace(table, merge_result.rows)
    transaction.append(_versions(table), merge_result.versions)
    transaction.append_new(REFUSED, merge_result.refused, "change_id")


def _split_new_and_late_changes(
    feed: DataFrame, change_log: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split unlogged changes into those of new batches, and late arrivals with ``reasons``."""
    new_changes, late_changes = feed, feed.limit(0)
    if change_log is not None:
        unprocessed = materialize(anti_join(feed.distinct(), change_log, "change_id"))
        closed_batches = find_matching_keys(
            change_log, unprocessed, "batch_id"
        ).distinct()
        new_changes = lookup(unprocessed, closed_batches, ["batch_id"], "left_anti")
        late_changes = lookup(unprocessed, closed_batches, ["batch_id"], "left_semi")
    return new_changes, late_changes.withColumn("reasons", lit([_LATECOMER]))


def _flag_stale_changes(feed: DataFrame, change_log: DataFrame | None) -> DataFrame:
    if change_log is None:
        return feed
    version = struct(*CHANGE_ORDER)
    row_keys = feed.select(*TARGET_ROW_KEY).distinct()
    applied = lookup(
        change_log.filter(col("outcome") == "applied"),
        row_keys,
        TARGET_ROW_KEY,
        "left_semi",
    )
    latest_versions = applied.groupBy(*TARGET_ROW_KEY).agg(
        F.max(version).alias("newest")
    )
    rejection_reason = when(version < col("newest"), _STALE).alias("objection")
    return lookup(feed, latest_versions, TARGET_ROW_KEY, "left").select(
        *feed.columns, rejection_reason
    )
