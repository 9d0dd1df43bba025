"""Histograms and Gaussian kernel density estimates (KDE) from ``quantiles.value_counts``."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from math import pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    sequence,
    when,
)

from loanlens.operators.joins import lookup, prepare_lookup

# Beyond this many bandwidths, the kernel underflows to 0 in double precision.
_KERNEL_RADIUS = 39
_MIN_DENSITY = 1e-300
# At this resolution, replacing a cell's values with their mean gives under 0.2% kernel error within
# eight bandwidths. Beyond that, the error is negligible for any realistic table size.
_CELLS_PER_BANDWIDTH = 64


def histogram(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Return the count ``n`` per equal-width bin from minimum to maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A single distinct
    value is centered in a range of width 1.
    """
    low, high = F.min("value"), F.max("value")
    margin = when(low == high, Decimal("0.5")).otherwise(0)
    extent = counts.agg(
        (low - margin).alias("low"), (high - low + margin * 2).alias("width")
    )

    # Subtracting the remainder makes the division exact, so rounding cannot change a value's bin.
    scaled = (col("value") - col("low")) * bins
    index = F.round((scaled - scaled % col("width")) / col("width")).cast("int")
    binned = lookup(counts, extent, []).select(
        least(index, lit(bins - 1)).alias("bin"), "low", "width", "n"
    )
    empty_bins = extent.filter(isnotnull("low")).select(
        _explode_range(bins), "low", "width", lit(0)
    )

    def bin_edge(bin_index: Column) -> Column:
        return (col("low") * bins + col("width") * bin_index).cast("double") / bins

    totals = (
        binned.union(empty_bins)
        .groupBy("bin", "low", "width")
        .agg(F.sum("n").alias("n"))
    )
    lower = bin_edge(col("bin"))
    upper = bin_edge(col("bin") + 1)
    return totals.select(
        "bin", lower.alias("lower_edge"), upper.alias("upper_edge"), "n"
    )


def histogram_kde(counts: DataFrame, bins: int = 50, n_points: int = 200) -> DataFrame:
    """Compute the KDE from minimum to maximum, as a density and scaled to ``histogram`` counts."""
    curve = _estimate_density(counts, [], n_points, cut=0, approximate=False)
    scaled = col("density") * col("n_all") * col("span") / bins
    return curve.select("point", "x", "density", scaled.alias("scaled_count"))


def kde_by_group(
    counts: DataFrame,
    by: Sequence[str],
    n_points: int = 200,
    cut: float = 3,
    approximate: bool = False,
) -> DataFrame:
    """Compute a unit-area KDE per group, extending ``cut`` bandwidths past each end of its range.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted.
    ``approximate`` first bins values into cells much narrower than the bandwidth, which makes the
    number of kernels independent of the number of distinct values.
    """
    curves = _estimate_density(counts, by, n_points, cut, approximate)
    return curves.select(*by, "point", "x", "bandwidth", "density")


def _estimate_density(
    counts: DataFrame, by: Sequence[str], n_points: int, cut: float, approximate: bool
) -> DataFrame:
    value = col("value")
    n = col("n")
    bandwidth = col("bandwidth")
    values = counts.withColumn("value", value.cast("double"))
    grids = prepare_lookup(_build_kde_grids(values, by, cut), by)
    values = lookup(values, grids, by)
    if approximate:
        cell = floor((value - col("start")) / bandwidth * _CELLS_PER_BANDWIDTH)
        values = values.groupBy(*grids.columns, cell).agg(
            (F.sum(value * n) / F.sum(n)).alias("value"), F.sum(n).alias("n")
        )

    step = col("span") / (n_points - 1)
    x = col("start") + col("point") * step

    def snap_to_grid(position: Column) -> Column:
        nearest = F.round((position - col("start")) / step)
        return greatest(least(nearest, lit(n_points - 1)), lit(0)).cast("int")

    radius = bandwidth * _KERNEL_RADIUS
    nearby_points = explode(
        sequence(snap_to_grid(value - radius), snap_to_grid(value + radius))
    )
    distance = (x - value) / bandwidth
    kernels = values.withColumn("point", nearby_points).select(
        *grids.columns, "point", (n * exp(distance * distance / -2)).alias("kernel")
    )
    grid_points = grids.select("*", _explode_range(n_points), lit(0.0))
    # Don't group by bandwidth: floating-point summation order may differ between the union's sides.
    grid_aggs = [F.max(name).alias(name) for name in grids.columns if name not in by]
    summed = kernels.union(grid_points).groupBy(*by, "point")
    summed = summed.agg(*grid_aggs, F.sum("kernel").alias("kernel"))
    density = col("kernel") / (col("n_all") * bandwidth * sqrt(2 * pi))
    thresholded_density = when(density >= _MIN_DENSITY, density).otherwise(0.0)
    return summed.withColumns({"x": x, "density": thresholded_density})


def _build_kde_grids(values: DataFrame, by: Sequence[str], cut: float) -> DataFrame:
    """Compute each group's size ``n_all``, ``bandwidth``, and grid ``start`` and ``span``."""
    value = col("value")
    n = col("n")
    n_all = col("n_all")
    means = values.groupBy(*by).agg((F.sum(value * n) / F.sum(n)).alias("mean"))
    # Two-pass variance is numerically stable when the values are large and close together.
    stats = (
        lookup(values, prepare_lookup(means, by), by)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n_all"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum(n * F.pow(value - col("mean"), 2)).alias("squares"),
        )
    )
    bandwidth = F.sqrt(col("squares") / (n_all - 1)) * F.pow(n_all, -0.2)
    return stats.filter(col("low") < col("high")).select(
        *by,
        n_all,
        bandwidth.alias("bandwidth"),
        (col("low") - bandwidth * cut).alias("start"),
        (col("high") - col("low") + bandwidth * (2 * cut)).alias("span"),
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def population_stability_index(actual: Column, expected: Column) -> Column:
    """Aggregate bin counts into the population stability index, with additive smoothing of 0.5.

    The index is the sum of (a - e) ln(a / e) over bin proportions. Both distributions sum to 1,
    so the totals cancel inside the logarithm and a single pass over the counts is enough.
    """
    actual, expected = actual + 0.5, expected + 0.5
    log_ratio = ln(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return greatest(psi, lit(0.0))
