"""Apply schema defaults and validate constraints on DataFrames.

Every check returns violations as ``table_name``, ``row_id``, ``column_name``, ``raw_value`` and
``reason``. Input columns may be typed or raw strings.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from loanlens.errors import ConstraintViolationError
from loanlens.functions.parsing import TYPE_PATTERNS, cast_as, matches_type_pattern
from loanlens.operators.joins import find_matching_keys
from loanlens.schema import NOW, TABLES, Field, Table

TYPE_REASONS = ("malformed", "overflow", "too_long")
NULL_REASONS = ("null", "omitted")
ENUM_REASONS = ("bad_enum",)
RANGE_REASONS = ("negative",)
ROW_REASONS = (*TYPE_REASONS, *NULL_REASONS, *ENUM_REASONS, *RANGE_REASONS)


def violation_conditions(
    value: Column, field: Field, is_string: bool = True
) -> dict[str, Column]:
    """Return a field's violation conditions, keyed by reason. Null values match none of them."""
    typed_value = cast_as(value, field)
    needs_format_check = is_string and field.kind in TYPE_PATTERNS
    well_formed = (
        matches_type_pattern(value, field.kind) if needs_format_check else lit(True)
    )
    cast_failed = value.isNotNull() & typed_value.isNull()
    rules = {}
    if field.kind in ("int", "decimal"):
        rules = {"malformed": ~well_formed, "overflow": cast_failed & well_formed}
    elif field.kind in TYPE_PATTERNS:
        rules = {"malformed": ~well_formed | cast_failed}
    if field.length is not None:
        rules["too_long"] = length(typed_value) > field.length
    if field.choices:
        rules["bad_enum"] = ~typed_value.isin(*field.choices)
    if field.minimum is not None:
        rules["negative"] = (typed_value < field.minimum) & well_formed
    return rules


def first_reason(rules: Mapping[str, Column]) -> Column:
    """Return the first reason whose condition is true, or null."""
    reasons = [when(condition, reason) for reason, condition in rules.items()]
    return coalesce(*reasons) if reasons else lit(None).cast("string")


def violation_struct(column: str | Column, value: Column, reason: Column) -> Column:
    """Build a struct of ``column_name``, ``raw_value`` and ``reason``."""
    raw_value = value.cast("string").alias("raw_value")
    return struct(lit(column).alias("column_name"), raw_value, reason.alias("reason"))


def default_value(field: Field, now: Column | datetime) -> Column:
    """Return a field's typed default value, or null if it has no default."""
    return cast_as(lit(now if field.default == NOW else field.default), field)


def apply_defaults(df: DataFrame, table: Table, now: Column | datetime) -> DataFrame:
    """Add missing columns that have a default. Explicit nulls are preserved."""
    input_columns = df.columns
    missing_fields = [
        field
        for field in table.fields
        if field.default and field.name not in input_columns
    ]
    return df.select(
        "*", *[default_value(field, now).alias(field.name) for field in missing_fields]
    )


def conform_to_schema(df: DataFrame, table: Table, now: Column | datetime) -> DataFrame:
    """Apply defaults to validated rows, then select and cast the table's columns in order."""
    with_defaults = apply_defaults(df, table, now)
    values = {
        name: col(name) if name in with_defaults.columns else lit(None)
        for name in table.columns
    }
    return with_defaults.select(
        *[cast_as(values[f.name], f).alias(f.name) for f in table.fields]
    )


def check_rows(
    df: DataFrame, table: Table, reasons: Collection[str] = ROW_REASONS
) -> DataFrame:
    """Find column constraint violations in a single scan, without a shuffle."""
    dtypes = dict(df.dtypes)
    conditions = [lit(False)]
    violation_structs = [violation_struct(table.key, lit(None), first_reason({}))]
    for field in table.fields:
        if field.name in dtypes:
            value = col(field.name)
            rules = violation_conditions(value, field, dtypes[field.name] == "string")
            if field.required:
                rules["null"] = value.isNull()
        else:
            value = lit(None)
            rules = (
                {"omitted": lit(True)} if field.required and not field.default else {}
            )
        rules = {
            reason: condition
            for reason, condition in rules.items()
            if reason in reasons
        }
        if rules:
            conditions.extend(rules.values())
            violation_structs.append(
                violation_struct(field.name, value, first_reason(rules))
            )
    row_id = col(table.key) if table.key in dtypes else lit(None).cast("string")
    violations = df.filter(reduce(or_, conditions)).select(
        lit(table.name).alias("table_name"),
        row_id.alias("row_id"),
        inline(array(*violation_structs)),
    )
    return violations.filter(isnotnull("reason"))


def check_types(df: DataFrame, table: Table) -> DataFrame:
    """Find values that are ``malformed``, ``overflow`` their type or are ``too_long``."""
    return check_rows(df, table, TYPE_REASONS)


def check_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Find required values that are ``null``, or ``omitted`` without a default."""
    return check_rows(df, table, NULL_REASONS)


def check_enums(df: DataFrame, table: Table) -> DataFrame:
    """Find invalid gender and loan status values. Matching is case- and whitespace-sensitive."""
    return check_rows(df, table, ENUM_REASONS)


def check_ranges(df: DataFrame, table: Table) -> DataFrame:
    """Find negative principal and payment amounts."""
    return check_rows(df, table, RANGE_REASONS)


def check_primary_key(
    df: DataFrame, table: Table, stored: DataFrame | None = None
) -> DataFrame:
    """Return one violation per key that is ``null``, already ``stored`` or ``repeated`` in ``df``."""
    key_counts = df.groupBy(table.key).count()
    rules = {"null": isnull(table.key)}
    if stored is not None:
        existing_keys = find_matching_keys(stored, df, table.key).withColumn(
            "stored", lit(True)
        )
        key_counts = key_counts.join(existing_keys, table.key, "left")
        rules["stored"] = col("stored")
    rules["repeated"] = col("count") > 1
    conflicts = key_counts.filter(reduce(or_, rules.values()))
    return _format_violations(conflicts, table, table.key, first_reason(rules))


def check_parents(
    df: DataFrame, table: Table, field: Field, parents: DataFrame
) -> DataFrame:
    """Return an ``orphan`` violation for each row whose non-null foreign key is not in ``parents``."""
    parent_keys = parents.select(col(TABLES[field.parent].key).alias(field.name))
    orphans = df.filter(isnotnull(field.name)).join(
        parent_keys, field.name, "left_anti"
    )
    return _format_violations(orphans, table, field.name, lit("orphan"))


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find all foreign key violations between the given tables, each with its ``parent_table``."""
    checks = [
        check_parents(
            tables[table.name], table, field, tables[field.parent]
        ).withColumn("parent_table", lit(field.parent))
        for table in TABLES.values()
        for field in table.foreign_keys
        if table.name in tables and field.parent in tables
    ]
    return reduce(DataFrame.union, checks)


def require_no_violations(*violations: DataFrame) -> None:
    """Raise ``ConstraintViolationError``, with a count per rule, if there are any violations."""
    grouped = reduce(DataFrame.union, violations).groupBy(
        "table_name", "column_name", "reason"
    )
    counts = sorted(grouped.count().collect())
    if counts:
        summary = "; ".join(
            f"{table}.{column}: {n} {reason}" for table, column, reason, n in counts
        )
        raise ConstraintViolationError(f"nothing was written, because of {summary}")


def _format_violations(
    df: DataFrame, table: Table, column: str, reason: Column
) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.key).cast("string").alias("row_id"),
        lit(column).alias("column_name"),
        col(column).cast("string").alias("raw_value"),
        reason.alias("reason"),
    )
