"""Shared constants and helpers for the predefined queries."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanlens.portfolio.facts import FACT_TABLES, build_counted_facts, build_loan_facts
from loanlens.sources.database import URL_SETTING, Database
from loanlens.sources.export import read_export
from loanlens.sources.scratch import scratch_path
from loanlens.sources.store import Store

# Default reporting date for queries.
REPORTING_DATE = date(2025, 6, 30)

FACTS_SQL = """
    SELECT delinquency_id, loan_id, job, gender, birth_date,
           principal_amount, term_months, product_type, default_flag
    FROM delinquencies
    JOIN loans USING (loan_id)
    JOIN accounts USING (account_id)
    JOIN customers USING (customer_id)
"""

LOAN_OUTCOMES_SQL = """
    SELECT loan_id, max(default_flag::INT) AS outcome
    FROM delinquencies WHERE default_flag IS NOT NULL GROUP BY loan_id
"""


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan facts from an export, one row per fact."""
    return build_loan_facts(**read_export(spark, data_dir, *FACT_TABLES))


def read_counted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export's facts aggregated by loan and default flag, with the count in ``n_facts``."""
    return build_counted_facts(**read_export(spark, data_dir, *FACT_TABLES))


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a store in scratch space, initialized with the given tables from an export."""
    store = Store(spark, scratch_path(spark, "store"))
    if tables:
        store.link_export(data_dir, tables)
    return store


def create_scratch_database(spark: SparkSession) -> Database:
    """Return a database with a unique table prefix that isolates trial runs from real tables.

    Connection settings come from the environment. If the URL is unset in local mode, an in-memory
    Derby database in the Spark process is used instead. This fallback is local-only because cluster
    executors cannot access it.
    """
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if is_local_mode and URL_SETTING not in os.environ:
        database = Database("jdbc:derby:memory:loanlens;create=true")
    else:
        database = Database.from_settings(os.environ)
    return replace(database, table_prefix=f"trial_{uuid4().hex}_")


def json_object_sql(column: str) -> str:
    """Build a SQL expression that returns the column's text if it is a JSON object, else null."""
    is_object = f"json_type({column}) = 'OBJECT'"
    return f"CASE WHEN json_valid({column}) THEN if({is_object}, {column}, NULL) END"


def sql_list(values: tuple[str, ...]) -> str:
    """Format ``values`` as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)
