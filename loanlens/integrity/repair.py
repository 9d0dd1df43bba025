"""Repair an inconsistent export to satisfy schema constraints, processing parent tables first."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from loanlens.integrity.constraints import violation_conditions
from loanlens.operators.projection import union_by_name
from loanlens.schema import TABLES, Field, Table
from loanlens.sources.scratch import materialize


@dataclass(frozen=True)
class RepairResult:
    """The repaired ``tables``, the rows ``removed`` from each, and a ``log`` of repair actions.

    Removed rows retain all their columns, plus the violating ``column_name`` and a ``reason``.
    """

    tables: dict[str, DataFrame]
    removed: dict[str, DataFrame]
    log: DataFrame


def repair_tables(tables: Mapping[str, DataFrame]) -> RepairResult:
    """Remove rows that violate schema constraints, cascading to dependent rows.

    A row is removed for the first reason that applies: ``bad_value``, ``orphan`` or
    ``parent_removed``. For the last two, an optional foreign key is set to null instead. Nulls are
    accepted, and the repair is idempotent.
    """
    validated: dict[str, DataFrame] = {}
    repaired, removed, log_entries = {}, {}, []
    for name, table in TABLES.items():
        df = validated[name] = materialize(_judge(tables[name], table, validated))
        removed[name] = df.filter(isnotnull("removal")).select(
            *table.columns, "removal.*"
        )
        log_entries.append(
            _to_log_entries(
                removed[name], table, col("column_name"), "removed", "reason"
            )
        )
        df = df.filter(isnull("removal"))
        for field in table.optional_keys:
            is_parent_missing = isnotnull(_loss_column_name(field))
            log_entries.append(
                _to_log_entries(
                    df.filter(is_parent_missing),
                    table,
                    field.name,
                    "cleared",
                    _loss_column_name(field),
                )
            )
            df = df.withColumn(field.name, when(~is_parent_missing, col(field.name)))
        repaired[name] = df.select(*table.columns)
    return RepairResult(repaired, removed, union_by_name(*log_entries))


def _loss_column_name(foreign_key: Field) -> str:
    return f"{foreign_key.name}_loss"


def _judge(
    df: DataFrame, table: Table, validated: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a violation reason per foreign key, and a ``removal`` struct for rows to be removed."""
    for field in table.foreign_keys:
        parent_status = when(isnotnull("removal"), "parent_removed").alias("fate")
        parents = validated[field.parent].select(
            col(TABLES[field.parent].key).alias("parent"), parent_status
        )
        is_orphan = isnull("parent") & isnotnull(field.name)
        violation_reason = when(is_orphan, "orphan").otherwise(col("fate"))
        df = df.join(parents, col(field.name) == col("parent"), "left")
        df = df.withColumn(_loss_column_name(field), violation_reason).drop(
            "parent", "fate"
        )

    def build_removal_struct(field: Field, reason: Column | str) -> Column:
        return struct(lit(field.name).alias("column_name"), lit(reason).alias("reason"))

    violations = [
        when(condition, build_removal_struct(field, "bad_value"))
        for field in table.fields
        for condition in violation_conditions(
            col(field.name), field, field.kind == "uuid"
        ).values()
    ]
    if cascade_fk := table.owner:
        violations.append(
            when(
                isnotnull(_loss_column_name(cascade_fk)),
                build_removal_struct(cascade_fk, col(_loss_column_name(cascade_fk))),
            )
        )
    return df.withColumn("removal", coalesce(*violations))


def _to_log_entries(
    df: DataFrame, table: Table, column: Column | str, action: str, reason_column: str
) -> DataFrame:
    log_entries = df.select(
        lit(table.name), table.key, lit(column), lit(action), reason_column
    )
    return log_entries.toDF("table_name", "row_id", "column_name", "action", "reason")
