"""Dry runs of the table maintenance jobs against a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from loanlens.jobs import maintenance, tables
from loanlens.plans.common import create_scratch_store
from loanlens.plans.quality import (
    CHANGE_CELLS_SQL,
    CHECK_NOT_NULL_SQL,
    CHECK_PRIMARY_KEYS_SQL,
    DISTINCT_CHANGES_SQL,
    STORED_KEYS_SQL,
)
from loanlens.schema import CUSTOMERS, LOANS, TABLES, Field, Table
from loanlens.sources.export import read_table

_CASCADING_TABLES = [
    name for name in TABLES if name not in ("model_runs", "predictions")
]


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "row_changes")


DELINQUENCY_FLAGS_SQL = """
    SELECT delinquency_id, days_past_due >= 30 AS d30, days_past_due >= 60 AS d60,
           days_past_due >= 90 AS d90, days_past_due > 90 AS rule_default,
           rule_default <> default_flag AS label_differs
    FROM delinquencies
"""


def delinquency_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the 30/60/90 days-past-due flags and compare the 90-day rule to the stored label."""
    return maintenance.fill_delinquency_flags(
        create_scratch_store(spark, data_dir, "delinquencies")
    )


APPEND_PAYMENT_BATCHES_SQL = f"""
    WITH judged AS (
        SELECT batch_id, try_cast(doc ->> 'payment_amount' AS DECIMAL(14,2)) AS amount,
               NOT EXISTS (FROM loans WHERE loan_id = (doc ->> 'loan_id')) OR change_id IN (
                   SELECT change_id FROM ({CHANGE_CELLS_SQL}) WHERE reason IS NOT NULL
                   UNION SELECT change_id FROM ({CHECK_NOT_NULL_SQL})
                   UNION SELECT change_id FROM ({CHECK_PRIMARY_KEYS_SQL})
               ) AS bad
        FROM ({DISTINCT_CHANGES_SQL}) WHERE target_table = 'payments' AND change_kind = 'insert'
    )
    SELECT batch_id, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad,
           if(n_bad = 0, 'appended', 'rejected') AS status, if(n_bad = 0, n_rows, 0) AS n_appended,
           if(n_bad = 0, sum(amount), 0)::DECIMAL(24,2) AS amount_appended
    FROM judged GROUP BY batch_id
"""


def append_payment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming payment batch atomically and return one summary row per batch."""
    store = create_scratch_store(spark, data_dir, "payments", "loans")
    maintenance.append_payment_batches(store, _read_change_feed(spark, data_dir))
    return maintenance.summarize_payment_batches(store.snapshot())


def latest_value_sql(field: Field) -> str:
    """Build a SQL aggregate for a column's latest update, or its stored value if never updated."""
    has_field = f"list_contains(json_keys(doc), '{field.name}')"
    return f"""
        if(bool_or({has_field}),
           (last(doc ->> '{field.name}' ORDER BY changed_at, change_id) FILTER ({has_field}))
               ::{field.data_type.simpleString()},
           any_value({field.name})) AS {field.name}
    """


UPDATE_LOANS_SQL = f"""
    WITH updates AS (
        FROM ({DISTINCT_CHANGES_SQL})
        WHERE target_table = 'loans' AND change_kind = 'update' AND doc IS NOT NULL
          AND change_id NOT IN (
              SELECT change_id FROM ({CHANGE_CELLS_SQL})
              WHERE column_name IN {maintenance.EDITABLE_LOAN_COLUMNS}
                AND (reason IS NOT NULL OR required AND named AND raw_value IS NULL)
          )
    )
    SELECT loan_id,
           {", ".join(latest_value_sql(LOANS.field(name)) for name in maintenance.EDITABLE_LOAN_COLUMNS)},
           count(change_id) AS n_updates,
           coalesce(max(changed_at), any_value(updated_at)) AS updated_at
    FROM loans LEFT JOIN updates ON row_key = loan_id GROUP BY loan_id
"""


def update_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming loan updates and set ``updated_at`` on each affected row."""
    store = create_scratch_store(spark, data_dir, "loans")
    loans = maintenance.update_loans(store, _read_change_feed(spark, data_dir))
    return loans.select(
        "loan_id", *maintenance.EDITABLE_LOAN_COLUMNS, "n_updates", "updated_at"
    )


UPSERT_CUSTOMERS_SQL = f"""
    WITH sound AS (
        FROM ({DISTINCT_CHANGES_SQL})
        WHERE target_table = 'customers' AND change_kind IN ('insert', 'update')
          AND doc IS NOT NULL AND row_key IS NOT NULL
          AND change_id NOT IN (SELECT change_id FROM ({CHANGE_CELLS_SQL}) WHERE reason IS NOT NULL)
    )
    SELECT coalesce(c.customer_id, row_key) AS customer_id,
           {", ".join(latest_value_sql(field) for field in CUSTOMERS.attributes[:-2])},
           coalesce(any_value(created_at), min(changed_at)) AS created_at,
           coalesce(max(changed_at), any_value(updated_at)) AS updated_at
    FROM customers c FULL JOIN sound ON row_key = c.customer_id GROUP BY 1
"""


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the change feed and return the resulting table."""
    store = create_scratch_store(spark, data_dir, "customers")
    maintenance.upsert_customers(store, _read_change_feed(spark, data_dir))
    return store["customers"]


_DELETED_ROWS_SQL = f"""
    WITH RECURSIVE children(parent_table, parent_id, child_table, child_id) AS (
        SELECT 'customers', customer_id, 'accounts', account_id FROM accounts
        UNION ALL
        SELECT 'customers', customer_id, 'credit_history', credit_history_id FROM credit_history
        UNION ALL SELECT 'accounts', account_id, 'loans', loan_id FROM loans
        UNION ALL SELECT 'loans', loan_id, 'payments', payment_id FROM payments
        UNION ALL SELECT 'loans', loan_id, 'delinquencies', delinquency_id FROM delinquencies
        UNION ALL SELECT 'loans', loan_id, 'feature_store', feature_id FROM feature_store
    ),
    reached AS (
        SELECT table_name, row_id, true AS named
        FROM ({STORED_KEYS_SQL}) JOIN row_changes ON target_table = table_name AND row_key = row_id
        WHERE change_kind = 'delete'
        UNION
        SELECT child_table, child_id, false
        FROM reached JOIN children ON parent_table = table_name AND parent_id = row_id
    )
    SELECT table_name, row_id, bool_or(named) AS requested FROM reached GROUP BY ALL
"""

DELETE_CASCADE_SQL = f"""
    FROM ({_DELETED_ROWS_SQL}) WHERE table_name NOT IN ('model_runs', 'predictions')
"""


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested deletes, cascade them to child tables and return the deleted rows."""
    store = create_scratch_store(spark, data_dir, *_CASCADING_TABLES)
    return maintenance.delete_rows(store, _read_change_feed(spark, data_dir))


DELETE_SET_NULL_SQL = f"""
    WITH deleted AS ({_DELETED_ROWS_SQL})
    SELECT prediction_id, if(r.row_id IS NULL, run_id, NULL) AS run_id,
           if(l.row_id IS NULL, loan_id, NULL) AS loan_id, snapshot_date, probability,
           r.row_id IS NOT NULL AS run_cleared, l.row_id IS NOT NULL AS loan_cleared
    FROM predictions
    LEFT JOIN deleted r ON r.table_name = 'model_runs' AND r.row_id = run_id
    LEFT JOIN deleted l ON l.table_name = 'loans' AND l.row_id = loan_id
"""


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested runs and loans and return the predictions after ON DELETE SET NULL."""
    parent_tables = ("customers", "accounts", "loans", "model_runs")
    store = create_scratch_store(spark, data_dir, *parent_tables, "predictions")
    has_fk_flags = [
        isnotnull(f"{name}_id").alias(f"had_{name}") for name in ("run", "loan")
    ]
    before = store["predictions"].select("prediction_id", *has_fk_flags)
    feed = _read_change_feed(spark, data_dir)
    maintenance.delete_rows(
        store, feed.filter(feed["target_table"].isin(*parent_tables))
    )
    return (
        store["predictions"]
        .join(before, "prediction_id")
        .selectExpr(
            *("prediction_id", "run_id", "loan_id", "snapshot_date", "probability"),
            "had_run AND run_id IS NULL AS run_cleared",
            "had_loan AND loan_id IS NULL AS loan_cleared",
        )
    )


LOAN_STATUS_HISTORY_SQL = f"""
    WITH events AS (
        SELECT loan_id, raw_value AS status, changed_at, change_id
        FROM ({CHANGE_CELLS_SQL}) JOIN loans ON loan_id = row_key
        WHERE change_kind = 'update' AND column_name = 'loan_status' AND named AND reason IS NULL
        UNION ALL SELECT loan_id, loan_status, NULL, NULL FROM loans
    ),
    spells AS (
        FROM events WINDOW w AS (PARTITION BY loan_id ORDER BY changed_at NULLS FIRST, change_id)
        QUALIFY changed_at IS NULL OR status IS DISTINCT FROM lag(status) OVER w
    )
    SELECT loan_id, (row_number() OVER w)::INT AS version, status AS loan_status,
           changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
           valid_to IS NULL AS is_current
    FROM spells WINDOW w AS (PARTITION BY loan_id ORDER BY changed_at NULLS FIRST, change_id)
"""


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each loan's status."""
    store = create_scratch_store(spark, data_dir, "loans")
    maintenance.record_status_history(store, _read_change_feed(spark, data_dir))
    return store[maintenance.STATUS_HISTORY]


def replay_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed on all nine tables batch by batch and return each change's outcome."""
    return _replay_feed(spark, data_dir, "row_changes")


def replay_back_office_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the back-office feed, whose order-dependent batches mix tables and change types."""
    return _replay_feed(spark, data_dir, "mixed_changes")


def _replay_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    store = create_scratch_store(spark, data_dir, *TABLES)
    maintenance.replay_changes(store, read_table(spark, data_dir, feed))
    return store[maintenance.CHANGE_LOG].selectExpr(
        "change_id",
        "batch_id",
        "target_table",
        "change_kind",
        "row_key",
        "outcome",
        "array_join(reasons, '; ') AS reasons",
    )


def _invalid_value_sql(field: Field) -> str:
    value = f"own.{field.name}"
    if field.kind == "uuid":
        uuid_pattern = "-".join(
            f"[0-9a-fA-F]{{{digits}}}" for digits in (8, 4, 4, 4, 12)
        )
        return f"NOT regexp_full_match({value}, '{uuid_pattern}')"
    if field.choices:
        return f"{value} NOT IN {field.choices}"
    if field.length:
        return f"length({value}) > {field.length}"
    return "false" if field.minimum is None else f"{value} < {field.minimum}"


def _missing_parent_sql(field: Field) -> str:
    return f"""
        CASE WHEN own.{field.name} IS NULL THEN NULL
             WHEN own.{field.name} NOT IN (SELECT row_id FROM judged_{field.parent}) THEN 'orphan'
             WHEN own.{field.name} IN (
                 SELECT row_id FROM judged_{field.parent} WHERE reason IS NOT NULL
             ) THEN 'parent_removed' END
    """


def _validated_rows_sql(table: Table) -> str:
    invalid_cases = " ".join(
        f"WHEN {_invalid_value_sql(field)} THEN '{field.name}'"
        for field in table.fields
    )
    parent_fk = table.owner
    return f"""
        judged_{table.name} AS (
            SELECT '{table.name}' AS table_name, {table.key} AS row_id, CASE {invalid_cases} END AS bad,
                   coalesce(bad, '{parent_fk.name if parent_fk else ""}') AS column_name,
                   if(bad IS NULL, {_missing_parent_sql(parent_fk) if parent_fk else "NULL"}, 'bad_value')
                       AS reason
            FROM {table.name} own
        )
    """


def _cleared_references_sql(field: Field) -> str:
    return f"""
        SELECT table_name, row_id, '{field.name}', 'cleared', {_missing_parent_sql(field)}
        FROM predictions own JOIN judged_predictions ON row_id = prediction_id WHERE bad IS NULL
    """


REPAIR_EXPORT_SQL = f"""
    WITH {", ".join(map(_validated_rows_sql, TABLES.values()))}
    FROM (
        SELECT table_name, row_id, column_name, 'removed' AS action, reason
        FROM ({" UNION ALL ".join(f"FROM judged_{name}" for name in TABLES)})
        UNION ALL {" UNION ALL ".join(map(_cleared_references_sql, TABLES["predictions"].optional_keys))}
    )
    WHERE reason IS NOT NULL
"""


def repair_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the schema on all nine tables and return the log of removed rows and nulled keys."""
    store = create_scratch_store(spark, data_dir, *TABLES)
    tables.repair_tables(store)
    return store[tables.REPAIR_LOG]
