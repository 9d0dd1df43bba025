"""Default rates and principal at risk by category, amount band and segment.

Pass facts from ``build_loan_facts``, or from ``build_counted_facts`` with ``weight='n_facts'``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc_nulls_last,
    get,
    isnotnull,
    lit,
    try_divide,
    when,
)

from loanlens.functions.columns import money_total, row_weight, sum_or_zero
from loanlens.functions.credit import BAND_LABELS, outcome_label
from loanlens.operators import quantiles
from loanlens.operators.ordered import with_row_number
from loanlens.portfolio.facts import filter_labelled
from loanlens.sources.scratch import materialize

SEGMENTS = ("region", "job", "product_type")


def default_rate_by(
    facts: DataFrame, by: str = "job", weight: str | None = None
) -> DataFrame:
    """Compute total, labelled and defaulted fact counts and default rate per non-null category."""
    return (
        facts.filter(isnotnull(by)).groupBy(by).agg(*_default_rate_aggregates(weight))
    )


def sort_by_rate(rates: DataFrame, by: str = "job") -> DataFrame:
    """Rank and sort categories by descending default rate, breaking ties by name."""
    ranked = with_row_number(rates, [desc_nulls_last("default_rate"), by], "position")
    return ranked.withColumn("position", col("position").cast("int")).orderBy(
        "position"
    )


def default_rate_by_band(
    facts: DataFrame,
    column: str = "principal_amount",
    labels: Sequence[str] = BAND_LABELS,
    weight: str | None = None,
    allow_ties: bool = False,
) -> DataFrame:
    """Compute the default rate per equal-frequency band of a column, using exact quantile edges.

    Duplicate edges raise an error, or produce an empty band if ``allow_ties`` is set.
    """
    counts = materialize(
        quantiles.value_counts(facts, column, ["default_flag"], weight)
    )
    by_value = quantiles.value_counts(counts, "value", weight="n")
    edges = quantiles.compute_band_edges(by_value, len(labels), allow_ties)
    return _compute_band_rates(counts, "value", edges, labels)


def approx_default_rate_by_band(
    facts: DataFrame,
    column: str = "principal_amount",
    labels: Sequence[str] = BAND_LABELS,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``default_rate_by_band`` with approximate inner edges; per-band rates are exact."""
    fractions = {f"edge_{i}": Fraction(i, len(labels)) for i in range(len(labels) + 1)}
    values = materialize(
        facts.select(column, "default_flag", row_weight(weight).alias("n"))
    )
    (quantile_row,) = quantiles.approx_quantiles(
        values, column, [], fractions, "n"
    ).collect()
    edges = [edge for edge in quantile_row if edge is not None]
    return _compute_band_rates(values, column, edges, labels)


def principal_by_outcome(facts: DataFrame, weight: str | None = None) -> DataFrame:
    """Sum the principal of defaulted and non-defaulted facts, excluding interest."""
    n = row_weight(weight)
    outcome = outcome_label(col("default_flag")).alias("outcome")
    total = money_total("total_principal", col("principal_amount") * n)
    return (
        filter_labelled(facts)
        .groupBy("default_flag", outcome)
        .agg(F.sum(n).alias("n_facts"), total)
    )


def segment_risk_cube(
    facts: DataFrame, segments: Sequence[str] = SEGMENTS, weight: str | None = None
) -> DataFrame:
    """Compute fact and loan counts and the default rate per grouping set, named in ``grouped_by``.

    Each loan is in one finest-grain cell, so loan counts are additive and only the cells are cubed.
    """
    count_cols = ("n_facts", "n_labelled", "n_defaults")
    sums = [F.sum(name).alias(name) for name in count_cols]
    by_loan = facts.groupBy("loan_id", *segments).agg(*_default_rate_aggregates(weight))
    cells = by_loan.groupBy(*segments).agg(*sums, count("*").alias("n_loans"))
    grouping = concat_ws(",", *[when(F.grouping(name) == 0, name) for name in segments])
    cube = cells.cube(*segments).agg(
        *sums, F.sum("n_loans").alias("n_loans"), grouping.alias("by")
    )
    return cube.select(
        when(col("by") == "", "all").otherwise(col("by")).alias("grouped_by"),
        *segments,
        "n_facts",
        "n_loans",
        try_divide("n_defaults", "n_labelled").alias("default_rate"),
    )


def _default_rate_aggregates(weight: str | None) -> list[Column]:
    n = row_weight(weight)
    flag = col("default_flag")
    n_labelled = sum_or_zero(when(flag.isNotNull(), n))
    n_defaults = sum_or_zero(when(flag, n))
    return [
        F.sum(n).alias("n_facts"),
        n_labelled.alias("n_labelled"),
        n_defaults.alias("n_defaults"),
        try_divide(n_defaults, n_labelled).alias("default_rate"),
    ]


def _compute_band_rates(
    facts: DataFrame, column: str, edges: quantiles.BandEdges, labels: Sequence[str]
) -> DataFrame:
    """Compute the default rate per band, including empty bands, from facts weighted by ``n``."""
    band = col("id").cast("int")
    edge_array = lit(edges or [0.0])
    bands = facts.sparkSession.range(0, len(edges[1:]), numPartitions=1).select(
        band.alias("band"),
        get(lit(list(labels)), band).alias("band_label"),
        get(edge_array, band).alias("lower_edge"),
        get(edge_array, band + 1).alias("upper_edge"),
    )
    banded = facts.withColumn("band", quantiles.assign_band(col(column), edges))
    rates = bands.join(default_rate_by(banded, "band", "n"), "band", "left")
    return rates.fillna(0, ["n_facts", "n_defaults"]).drop("n_labelled")
