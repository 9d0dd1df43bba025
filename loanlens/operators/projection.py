"""Column alignment by name. Names derived from data may contain dots or differ only in case."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def sanitize_column_names(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with positional column names, and a map of exact original names to columns."""
    aliases = [f"_{position}" for position in range(len(df.columns))]
    return df.toDF(*aliases), {
        name: col(alias) for name, alias in zip(df.columns, aliases)
    }


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names, leaving values unchanged."""
    return df.toDF(*[name.strip() for name in df.columns])


def align_columns(
    df: DataFrame, columns: Sequence[str], fill_value: float = 0
) -> DataFrame:
    """Select ``columns`` in order, using ``fill_value`` for missing columns and numeric nulls."""
    sanitized_df, cols_by_name = sanitize_column_names(df)
    aligned_cols = [
        cols_by_name.get(name, lit(fill_value)).alias(name) for name in columns
    ]
    return sanitized_df.fillna(fill_value).select(*aligned_cols)
