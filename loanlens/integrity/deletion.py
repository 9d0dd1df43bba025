"""Deleting rows the way the foreign keys ask: children go too, or lose their pointer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from loanlens.integrity.changes import DELETE, TARGET_ROW_KEY, is_kind
from loanlens.schema import TABLES, Table, find_dependent_tables
from loanlens.sources.scratch import materialize


def get_delete_requests(feed: DataFrame) -> DataFrame:
    """The distinct rows that a change feed asks to delete, as ``table_name`` and ``row_id``."""
    requests = feed.filter(is_kind(DELETE) & isnotnull("row_key")).select(
        *TARGET_ROW_KEY
    )
    return requests.toDF("table_name", "row_id").distinct()


def delete_cascade(tables: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Every stored row that the requests remove: ``table_name``, ``row_id`` and ``requested``.

    A request for a row that is not stored removes nothing, not even orphans that point to it. Only
    key columns are read, and each table once.
    """
    requests = materialize(requests)
    deleted: dict[str, DataFrame] = {}
    for table in (table for table in TABLES.values() if table.name in tables):
        rows = _flag_matching_keys(
            tables[table.name],
            table.key,
            get_table_keys(requests, table.name),
            "requested",
        )
        doomed = col("requested")
        if (owner := table.owner) and owner.parent in deleted:
            rows = _flag_matching_keys(
                rows, owner.name, deleted[owner.parent].select("row_id"), "orphaned"
            )
            doomed |= col("orphaned")
        found = rows.filter(doomed).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            "requested",
        )
        # Written keys have a known size, so few of them are broadcast rather than the children
        # being shuffled.
        deleted[table.name] = (
            materialize(found) if find_dependent_tables([table.name]) else found
        )
    return reduce(DataFrame.union, deleted.values())


def drop_deleted_rows(rows: DataFrame, table: Table, deleted: DataFrame) -> DataFrame:
    """The rows of a table that are not among the ``deleted``."""
    return rows.join(
        get_table_keys(deleted, table.name).toDF(table.key), table.key, "left_anti"
    )


def delete_set_null(rows: DataFrame, table: Table, deleted: DataFrame) -> DataFrame:
    """Clear the optional foreign keys that point to a ``deleted`` row.

    Each such column ``<name>_id`` gets a flag ``<name>_cleared`` that tells where this happened.
    """
    columns, flags = rows.columns, []
    for field in table.optional_keys:
        flag = f"{field.name.removesuffix('_id')}_cleared"
        rows = _flag_matching_keys(
            rows, field.name, get_table_keys(deleted, field.parent), flag
        )
        rows = rows.withColumn(field.name, when(~col(flag), col(field.name)))
        flags.append(flag)
    return rows.select(*columns, *flags)


def get_table_keys(listed: DataFrame, table_name: str) -> DataFrame:
    """The ``row_id`` column of the listed rows that belong to one table."""
    return listed.filter(col("table_name") == table_name).select("row_id")


def _flag_matching_keys(
    rows: DataFrame, column: str, keys: DataFrame, flag: str
) -> DataFrame:
    matched = rows.join(keys, col(column) == col("row_id"), "left")
    return matched.withColumn(flag, isnotnull("row_id")).drop("row_id")
