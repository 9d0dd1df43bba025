"""Expose the credit database as Spark catalog tables and views for SQL users."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanlens.concurrency import run_concurrently
from loanlens.operators.profiling import count_rows_and_columns
from loanlens.portfolio.views import VIEW_DEFINITIONS
from loanlens.schema import TABLES, Table


def create_catalog(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its nine tables if missing, and create or replace its views."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )
    qualified_names = {name: _quote_identifier(database, name) for name in TABLES}
    for table in TABLES.values():
        columns = ", ".join(
            f"{c.name} {c.data_type.simpleString()}" for c in table.fields
        )
        comment = f"COMMENT {_quote_literal(table.comment)}" if table.comment else ""
        target = qualified_names[table.name]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {target} ({columns}) USING parquet {comment}"
        )
    for view, definition in VIEW_DEFINITIONS.items():
        query = definition.format(**qualified_names)
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database, view)} AS {query}"
        )


def load_catalog(
    spark: SparkSession, database: str, tables: Mapping[str, DataFrame]
) -> None:
    """Insert rows unmodified, matching columns by name and skipping keys that already exist."""

    def load_table(table: Table, df: DataFrame) -> None:
        target = _quote_identifier(database, table.name)
        new_df = df.join(spark.table(target), table.key, "left_anti")
        new_df.select(*table.columns).write.insertInto(target)

    run_concurrently(
        spark, [partial(load_table, TABLES[name], df) for name, df in tables.items()]
    )


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Return the column and row counts of every table and view in the database."""

    def list_objects(kind: str) -> list[str]:
        rows = spark.sql(f"SHOW {kind} IN {_quote_identifier(database)}").collect()
        return [name for _, name, is_temporary in rows if not is_temporary]

    counts_df = count_rows_and_columns(
        {
            name: spark.table(_quote_identifier(database, name))
            for name in list_objects("TABLES")
        }
    )
    kind = when(col("table_name").isin(list_objects("VIEWS")), "view").otherwise(
        "table"
    )
    return counts_df.select(
        col("table_name").alias("object_name"),
        kind.alias("object_kind"),
        "n_columns",
        "n_rows",
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
