"""General-purpose column expressions shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    overlay,
    when,
)


def surrogate_key(table: str, *source_key: Column) -> Column:
    """Generate a deterministic, name-based UUID from ``table`` and the source key.

    Unlike random ids, it is stable across task retries and reloads, and lets a child row derive
    its foreign key without a join. Returns null if any part of the source key is null.
    """
    parts = [concat(lit("|"), part.cast("string")) for part in source_key]
    digest = md5(concat(lit(table), *parts))
    # Insert the hyphens and set the RFC 9562 variant and version digits, from right to left.
    for text, position, replace_len in (
        ("-", 21, 0),
        ("-8", 17, 1),
        ("-3", 13, 1),
        ("-", 9, 0),
    ):
        digest = overlay(digest, lit(text), position, replace_len)
    return digest


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    The optimizer inlines an expression into every filter that references it, so a document would
    be parsed once per predicate. It cannot inline the output of a generator.
    """
    return explode(array(expr))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def money_total(name: str, amount: Column | None = None) -> Column:
    """Sum ``amount`` (default: column ``name``) as a decimal aliased to ``name``; 0 if empty."""
    return (
        sum_or_zero(name if amount is None else amount)
        .cast("decimal(24,2)")
        .alias(name)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions per row, returning null if any condition is null."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def row_weight(weight_col: str | None) -> Column:
    """Return a row's frequency weight: ``weight_col`` if given, otherwise 1."""
    return col(weight_col) if weight_col else lit(1)
