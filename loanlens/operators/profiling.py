"""Data profiling: table size, completeness, type inference, previews and min/max rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    struct,
    when,
)

from loanlens.functions.columns import sum_or_zero
from loanlens.functions.parsing import matches_type_pattern
from loanlens.operators.projection import sanitize_column_names

_TYPE_WIDENING_ORDER = ["bigint", "double", "string"]


def count_rows_and_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and columns of each table in a single job."""
    count_dfs = [
        table.agg(count("*").alias("n_rows")).select(
            lit(name).alias("table_name"),
            lit(len(table.columns)).alias("n_columns"),
            "n_rows",
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def profile_columns(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per column with its position, data type, row count and non-null count.

    ``weight`` names a column holding the number of records each row represents.
    """
    sanitized_df, cols_by_name = sanitize_column_names(df)
    row_weight = cols_by_name[weight] if weight else lit(1)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            sum_or_zero(row_weight).alias("n_rows"),
            sum_or_zero(when(cols_by_name[name].isNotNull(), row_weight)).alias(
                "n_non_null"
            ),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
        if name != weight
    ]
    return sanitized_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def infer_types(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits each string column, per group.

    Nulls are counted as missing, and an all-null column is inferred as double.
    """
    sanitized_df, cols_by_name = sanitize_column_names(df)
    value_cols = [name for name in df.columns if name not in by]
    value_map = map_from_arrays(
        lit(value_cols), array(*[cols_by_name[name] for name in value_cols])
    )
    unpivoted_df = sanitized_df.select(
        *[cols_by_name[name].alias(name) for name in by],
        explode(value_map).alias("column_name", "cell"),
    )
    cell = col("cell")
    type_rank = (
        when(matches_type_pattern(cell, "int") & cell.try_cast("bigint").isNotNull(), 0)
        .when(matches_type_pattern(cell, "double"), 1)
        .when(cell.isNotNull(), 2)
    )
    inferred_type = coalesce(
        get(lit(_TYPE_WIDENING_ORDER), F.max(type_rank)), lit("double")
    )
    return unpivoted_df.groupBy(*by, "column_name").agg(
        count("*").alias("n_rows"),
        count_if(cell.isNull()).alias("n_missing"),
        inferred_type.alias("inferred_type"),
        F.max(length(cell)).alias("max_length"),
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``, with a 1-based ``position`` column."""
    position = row_number().over(Window.orderBy(key))
    return df.orderBy(key).limit(n).select(position.alias("position"), "*")


def get_min_max_rows(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return the rows with the ``largest`` and ``smallest`` value, breaking ties by lowest key."""
    row, value = struct(*df.columns), col(column)
    extremes_df = df.filter(value.isNotNull()).agg(
        min_by(row, struct(-value, key)).alias("largest"),
        min_by(row, struct(value, key)).alias("smallest"),
    )
    extremes_map = create_map(lit("largest"), "largest", lit("smallest"), "smallest")
    unpivoted_df = extremes_df.select(explode(extremes_map).alias("extreme", "row"))
    return unpivoted_df.filter(isnotnull("row")).select("extreme", "row.*")
