"""Data quality: column defaults and constraint violations in stored rows and raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.functions.parsing import MISSING_TOKENS
from loanlens.integrity import changes, constraints, timeliness
from loanlens.jobs import ingest
from loanlens.plans.common import json_object_sql, create_scratch_store, sql_list
from loanlens.schema import TABLES, Field, Table
from loanlens.sources.export import read_export, read_table


def _field_definition_sql(table: Table, field: Field) -> str:
    precision, scale = field.digits or ("NULL", "NULL")
    default = f"'{field.default}'" if field.default else "NULL"
    return f"""(
        '{table.name}', '{field.name}', '{field.kind}', {field.name == table.key},
        {field.required}, {default}, {field.length or "NULL"}, {precision}, {scale},
        [{sql_list(field.choices)}], {field.minimum is not None})"""


_DECLARATIONS_SQL = ", ".join(
    _field_definition_sql(t, f) for t in TABLES.values() for f in t.fields
)

DISTINCT_CHANGES_SQL = (
    f"SELECT DISTINCT *, {json_object_sql('payload')} AS doc FROM row_changes"
)

# One row per parseable change and declared column, with the violated constraint, if any.
CHANGE_CELLS_SQL = rf"""
    SELECT *, CASE
        WHEN kind = 'uuid' AND NOT regexp_full_match(
                 raw_value, '(?i)[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')
          OR kind = 'boolean' AND lower(bare) NOT IN ('true', 'false')
          OR kind = 'int' AND NOT bare.regexp_full_match('[+-]?[0-9]+')
          OR kind = 'decimal' AND NOT bare.regexp_full_match('[+-]?[0-9]+(\.[0-9]+)?')
          OR kind = 'date' AND bare IS DISTINCT FROM try_cast(bare AS DATE)::VARCHAR
            THEN 'malformed'
        WHEN kind = 'int' AND bare IS NOT NULL AND try_cast(bare AS INT) IS NULL
          OR kind = 'decimal' AND bare IS NOT NULL
             AND coalesce(abs(number) >= pow(10, digits - places), true)
            THEN 'overflow'
        WHEN length(raw_value) > max_length THEN 'too_long'
        WHEN kind = 'enum' AND NOT list_contains(choices, raw_value) THEN 'bad_enum'
        WHEN non_negative AND number < 0 THEN 'negative'
    END AS reason
    FROM (
        SELECT *, is_key OR list_contains(json_keys(doc), column_name) AS named,
               if(is_key, row_key, doc ->> column_name) AS raw_value, trim(raw_value, ' ') AS bare,
               if(places = 2, try_cast(bare AS DECIMAL(30,2)), try_cast(bare AS DECIMAL(32,4)))
                   AS number
        FROM ({DISTINCT_CHANGES_SQL})
        JOIN (VALUES {_DECLARATIONS_SQL}) AS declared(
            target_table, column_name, kind, is_key, required, default_text, max_length, digits,
            places, choices, non_negative
        ) USING (target_table)
        WHERE doc IS NOT NULL
    )
"""

APPLY_DEFAULTS_SQL = f"""
    SELECT change_id, target_table, column_name, NOT named AS defaulted,
           CASE WHEN named THEN raw_value
                WHEN default_text = 'now'
                    THEN strftime(make_timestamp(epoch_us(changed_at)), '%Y-%m-%d %H:%M:%S')
                ELSE default_text END AS value_text
    FROM ({CHANGE_CELLS_SQL}) WHERE change_kind = 'insert' AND default_text IS NOT NULL
"""


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve defaults for columns omitted from incoming inserts, preserving explicit nulls."""
    return changes.resolve_insert_defaults(read_table(spark, data_dir, "row_changes"))


CHECK_TYPES_SQL = f"""
    SELECT change_id, target_table, column_name, raw_value, reason FROM ({CHANGE_CELLS_SQL})
    WHERE change_kind = 'insert' AND reason IN ('malformed', 'overflow', 'too_long')
"""


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that cannot be stored in their column's declared type."""
    return changes.check_changes(
        read_table(spark, data_dir, "row_changes"), constraints.TYPE_REASONS
    )


CHECK_NOT_NULL_SQL = f"""
    SELECT change_id, target_table, column_name, if(named, 'null', 'omitted') AS reason
    FROM ({CHANGE_CELLS_SQL})
    WHERE change_kind = 'insert' AND required AND NOT is_key AND raw_value IS NULL
      AND (named OR default_text IS NULL)
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations in incoming rows."""
    change_feed = read_table(spark, data_dir, "row_changes")
    return changes.check_changes(change_feed, constraints.NULL_REASONS).drop(
        "raw_value"
    )


CHECK_ENUMS_SQL = f"""
    SELECT 'change' AS origin, target_table AS table_name, change_id::VARCHAR AS record_id,
           column_name, raw_value
    FROM ({CHANGE_CELLS_SQL}) WHERE change_kind IN ('insert', 'update') AND reason = 'bad_enum'
    UNION ALL SELECT 'stored', 'customers', customer_id, 'gender', gender
    FROM customers WHERE gender NOT IN ('male', 'female', 'other')
    UNION ALL SELECT 'stored', 'loans', loan_id, 'loan_status', loan_status
    FROM loans WHERE loan_status NOT IN ('active', 'closed', 'defaulted', 'charged_off', 'past_due')
"""


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid gender and loan status enum values in stored and incoming rows."""
    return changes.check_stored_and_incoming(
        read_export(spark, data_dir, "customers", "loans"),
        read_table(spark, data_dir, "row_changes"),
        constraints.ENUM_REASONS,
    )


CHECK_RANGES_SQL = f"""
    SELECT 'change' AS origin, target_table AS table_name, change_id::VARCHAR AS record_id,
           column_name, number::DECIMAL(14,2) AS amount
    FROM ({CHANGE_CELLS_SQL}) WHERE change_kind IN ('insert', 'update') AND reason = 'negative'
    UNION ALL SELECT 'stored', 'loans', loan_id, 'principal_amount', principal_amount
    FROM loans WHERE principal_amount < 0
    UNION ALL SELECT 'stored', 'payments', payment_id, 'payment_amount', payment_amount
    FROM payments WHERE payment_amount < 0
"""


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative principal and payment amounts in stored and incoming rows."""
    violations = changes.check_stored_and_incoming(
        read_export(spark, data_dir, "loans", "payments"),
        read_table(spark, data_dir, "row_changes"),
        constraints.RANGE_REASONS,
    )
    amount = col("raw_value").cast("decimal(14,2)")
    return violations.withColumn("amount", amount).drop("raw_value")


STORED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {table.key} AS row_id FROM {name}"
    for name, table in TABLES.items()
)

CHECK_PRIMARY_KEYS_SQL = f"""
    SELECT change_id, target_table, row_key, CASE
        WHEN row_key IS NULL THEN 'null'
        WHEN row_id IS NOT NULL THEN 'stored'
        WHEN 1 < row_number() OVER (
            PARTITION BY target_table, row_key ORDER BY changed_at, change_id
        ) THEN 'repeated'
    END AS reason
    FROM ({DISTINCT_CHANGES_SQL})
    LEFT JOIN ({STORED_KEYS_SQL}) ON table_name = target_table AND row_id = row_key
    WHERE change_kind = 'insert' AND doc IS NOT NULL AND target_table IN ({sql_list(tuple(TABLES))})
    QUALIFY reason IS NOT NULL
"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts whose primary key is null, already stored or duplicated in the feed."""
    change_feed = read_table(spark, data_dir, "row_changes")
    return changes.check_insert_keys(change_feed, read_export(spark, data_dir, *TABLES))


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS child_table, {table.key} AS child_id, '{field.name}' AS column_name,
           '{field.parent}' AS parent_table, {field.name} AS missing_key
    FROM {name}
    WHERE {field.name} IS NOT NULL AND {field.name} NOT IN (SELECT {field.name} FROM {field.parent})
    """ for name, table in TABLES.items() for field in table.foreign_keys)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows in the stored tables across all eight foreign keys."""
    return constraints.check_foreign_keys(read_export(spark, data_dir, *TABLES)).select(
        col("table_name").alias("child_table"),
        col("row_id").alias("child_id"),
        "column_name",
        "parent_table",
        col("raw_value").alias("missing_key"),
    )


LATE_ARRIVALS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, date_trunc('month', {date_col})::DATE AS month, count(*) AS n_rows,
           count(*) FILTER (delay > 3) AS n_late, max(delay)::INT AS max_delay_days
    FROM (SELECT *, make_timestamp(epoch_us(created_at))::DATE - {date_col} AS delay FROM {name})
    GROUP BY ALL
    """ for name, date_col in timeliness.BUSINESS_DATES.items())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows stored more than three days after their business date, per table and month."""
    return timeliness.late_arrivals(
        read_export(spark, data_dir, *timeliness.BUSINESS_DATES)
    )


APPLICATION_CELLS_SQL = f"""
    SELECT application_id, delivered_on,
           if(COLUMNS(* EXCLUDE (application_id, delivered_on)) IN ({sql_list(MISSING_TOKENS)}),
              NULL, COLUMNS(* EXCLUDE (application_id, delivered_on)))
    FROM applications
"""

INGEST_REJECTS_SQL = rf"""
    SELECT application_id, column_name, raw_value, CASE column_name
        WHEN 'loan_amount' THEN CASE
            WHEN raw_value IS NULL THEN 'missing'
            WHEN NOT raw_value.regexp_full_match(' *[+-]?[0-9]+(\.[0-9]+)? *')
              OR try_cast(raw_value AS DECIMAL(14,2)) IS NULL THEN 'bad_type'
            WHEN try_cast(raw_value AS DECIMAL(14,2)) < 0 THEN 'negative' END
        WHEN 'age' THEN if(NOT raw_value.regexp_full_match(' *[0-9]{{1,3}} *'), 'bad_type', NULL)
        WHEN 'loan_duration' THEN if(
            NOT raw_value.regexp_full_match(' *[+-]?[0-9]+ *')
                OR raw_value IS NOT NULL AND try_cast(raw_value AS INT) IS NULL, 'bad_type', NULL)
        WHEN 'sex' THEN if(raw_value NOT IN ('male', 'female', 'other'), 'bad_enum', NULL)
        ELSE if(length(raw_value) > 100, 'too_long', NULL)
    END AS reason
    FROM ({APPLICATION_CELLS_SQL}) UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (age, sex, job, loan_amount, loan_duration, loan_purpose)
    )
    WHERE reason IS NOT NULL
"""


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine applications that fail schema validation and return each invalid value."""
    store = create_scratch_store(spark, data_dir)
    ingest.quarantine_applications(store, read_table(spark, data_dir, "applications"))
    return ingest.rejected_cells(store.snapshot())
