"""Exact quantiles, quantile bands and box plot statistics.

Spark's exact ``percentile`` collects all of a group's values in one task. These operators work on
``value_counts`` instead and rank the distinct values with chunked running aggregates, so a frequent
value takes up one row and no task processes a whole group. Decimal input stays decimal throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from loanlens.errors import InputError
from loanlens.functions.columns import count_true, row_weight, sum_or_zero
from loanlens.operators.copies import repeat_rows
from loanlens.operators.joins import lookup, prepare_lookup
from loanlens.operators.ordered import (
    magnitude_chunk,
    with_running_aggregates,
    mergeable_sum,
)
from loanlens.sources.scratch import materialize

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
QUANTILE_SKETCH_ACCURACY = 10_000

# Returns the 0-based position of the p-quantile in n sorted values as (numerator, denominator).
PositionRule = Callable[[Column, Fraction], tuple[Column, int]]
BandEdges = list[Decimal | float]


def linear(n: Column, p: Fraction) -> tuple[Column, int]:
    """Locate a quantile by the standard linear rule, whose 1-based position is (n - 1) p + 1."""
    return (n - 1) * p.numerator, p.denominator


def hazen(n: Column, p: Fraction) -> tuple[Column, int]:
    """Locate a quantile by Hazen's rule, whose 1-based position is n p + 0.5, clamped to [1, n]."""
    return greatest(n * (2 * p.numerator) - p.denominator, lit(0)), 2 * p.denominator


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each distinct non-null ``value`` and its record count ``n``, per group."""
    non_null_df = df.filter(col(column).isNotNull())
    grouped = non_null_df.groupBy(*by, col(column).alias("value"))
    return grouped.agg(F.sum(row_weight(weight)).alias("n"))


def quantiles(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, Fraction],
    rule: PositionRule = linear,
) -> DataFrame:
    """Compute interpolated quantiles per group of ``value_counts``, one column per probability."""
    value = col("value")
    count_sum = mergeable_sum(col("n"))
    ranked_df = with_running_aggregates(
        counts,
        by,
        ["value"],
        magnitude_chunk(value),
        before={"n_below": count_sum},
        overall={"n_all": count_sum},
    )

    def interpolate(p: Fraction) -> Column:
        position, denominator = rule(col("n_all"), p)
        start_position = col("n_below") * denominator
        lower = F.max(when(start_position <= position, value))
        upper = F.max(when(start_position <= position + denominator, value))
        return (
            lower
            + (upper - lower) * F.max(position % denominator).cast("int") / denominator
        )

    return ranked_df.groupBy(*by).agg(
        *[interpolate(p).alias(name) for name, p in probabilities.items()]
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Approximate ``quantiles`` from raw rows in a single pass.

    Results are actual input values with a relative rank error of at most 0.01%.
    """
    expanded_df = repeat_rows(df.select(*by, column, weight), weight) if weight else df
    percentages = [float(p) for p in probabilities.values()]
    sketch = percentile_approx(column, percentages, QUANTILE_SKETCH_ACCURACY)
    return expanded_df.groupBy(*by).agg(
        *[sketch[i].alias(name) for i, name in enumerate(probabilities)]
    )


def compute_band_edges(
    counts: DataFrame, n_bands: int = 4, allow_ties: bool = False
) -> BandEdges:
    """Return equal-frequency band edges from minimum to maximum, or [] if there are no values."""
    probabilities = {f"edge_{i}": Fraction(i, n_bands) for i in range(n_bands + 1)}
    (row,) = quantiles(counts, [], probabilities).collect()
    edges = [edge for edge in row if edge is not None]
    if not allow_ties and any(lower == upper for lower, upper in pairwise(edges)):
        edges_str = ", ".join(str(float(edge)) for edge in edges)
        raise InputError(
            f"cannot form {n_bands} bands: the edges {edges_str} are not all different"
        )
    return edges


def assign_band(value: Column, edges: BandEdges) -> Column:
    """Return the 0-based band index of ``value``. Upper edges are inclusive."""
    return count_true(value > edge for edge in edges[1:-1])


def with_quantile_bands(
    df: DataFrame, column: str, labels: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Add ``band`` and ``band_label`` columns, with one equal-frequency band per label.

    Pass the column's ``value_counts`` as ``counts`` if they have a cheaper source than ``df``.
    """
    edges = compute_band_edges(
        value_counts(df, column) if counts is None else counts, len(labels)
    )
    banded_df = df.withColumn("band", assign_band(col(column), edges))
    return banded_df.withColumn("band_label", get(lit(list(labels)), "band"))


def box_stats(
    counts: DataFrame, by: Sequence[str], rule: PositionRule = linear
) -> DataFrame:
    """Compute size ``n``, quartiles, whiskers and outlier count per group of ``value_counts``."""
    return _aggregate_box_stats(
        counts, prepare_lookup(quantiles(counts, by, QUARTILES, rule), by), by
    )


def box_stats_hazen(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``box_stats`` with Hazen's quartile rule, which interactive charts use."""
    return box_stats(counts, by, hazen)


def approx_box_stats(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``box_stats`` from approximate quartiles in two passes, without shuffling ``df``."""
    # Sketch results depend on merge order, so materialize them to keep the quartiles consistent.
    quartiles = materialize(approx_quantiles(df, column, by, QUARTILES, weight))
    values_df = df.select(
        *by, col(column).alias("value"), row_weight(weight).alias("n")
    )
    return _aggregate_box_stats(values_df.filter(isnotnull("value")), quartiles, by)


def find_box_outliers(
    df: DataFrame, column: str, by: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Return rows strictly outside their group's IQR fences, adding ``side`` and ``fence``."""
    if quartiles is None:
        quartiles = quantiles(value_counts(df, column, by), by, QUARTILES)
    lower_fence, upper_fence = _iqr_fences()
    is_below = col(column) < lower_fence
    is_above = col(column) > upper_fence
    joined_df = lookup(df, prepare_lookup(quartiles.select(*by, "q1", "q3"), by), by)
    return joined_df.filter(is_below | is_above).select(
        *df.columns,
        when(is_below, "low").otherwise("high").alias("side"),
        when(is_below, lower_fence)
        .otherwise(upper_fence)
        .cast("double")
        .alias("fence"),
    )


def _iqr_fences() -> tuple[Column, Column]:
    margin = (col("q3") - col("q1")) * Decimal("1.5")
    return col("q1") - margin, col("q3") + margin


def _aggregate_box_stats(
    counts: DataFrame, quartiles: DataFrame, by: Sequence[str]
) -> DataFrame:
    is_inlier = col("value").between(*_iqr_fences())
    stats_df = (
        lookup(counts, quartiles, by)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            sum_or_zero(when(~is_inlier, col("n"))).alias("n_outliers"),
        )
    )
    return stats_df.select(
        *by, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
    )
