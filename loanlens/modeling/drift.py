"""Score drift, request drift and information value, using the population stability index (PSI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    when,
)

from loanlens.functions.columns import row_weight, sum_or_zero
from loanlens.modeling.encoding import TARGET
from loanlens.modeling.requests import INPUT_COLUMNS
from loanlens.operators.distributions import population_stability_index
from loanlens.sources.literals import small_frame

BIN_WIDTHS = {"principal_amount": 1_000, "term_months": 12, "age": 10}


def compute_score_drift(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the score PSI for each non-null ``run_id`` and date against the run's first date."""
    score_bin = greatest(
        least(floor(col("probability") * n_bins), lit(n_bins - 1)), lit(0)
    )
    histograms = (
        predictions.filter(isnotnull("run_id"))
        .withColumn("bin", score_bin)
        .groupBy("run_id", "snapshot_date")
        .agg(
            count("*").alias("n_predictions"),
            (F.sum("probability").cast("double") / count("*")).alias(
                "mean_probability"
            ),
            array(*[count_if(col("bin") == i) for i in range(n_bins)]).alias("n"),
        )
    )
    run_window = Window.partitionBy("run_id").orderBy("snapshot_date")
    with_baseline = histograms.withColumns(
        {
            "baseline_date": first("snapshot_date").over(run_window),
            "n_first": first("n").over(run_window),
        }
    )
    group_cols = [
        "run_id",
        "snapshot_date",
        "baseline_date",
        "n_predictions",
        "mean_probability",
    ]
    bin_counts = with_baseline.select(*group_cols, inline(arrays_zip("n", "n_first")))
    return bin_counts.groupBy(*group_cols).agg(
        population_stability_index(col("n"), col("n_first")).alias("psi")
    )


def compute_request_drift(
    training: DataFrame, requests: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute the PSI of valid requests against the training data for each input.

    ``n_unseen`` counts the requests in bins with no training rows. ``weight`` names an optional
    count column in the training data.
    """
    combined = training.select(
        *INPUT_COLUMNS, row_weight(weight).alias("n"), lit(False).alias("asked")
    )
    combined = combined.union(requests.select(*INPUT_COLUMNS, lit(1), lit(True)))
    input_psi = _compute_input_psi(combined, col("asked"), col("n"))
    return input_psi.toDF(
        "feature", "n_training", "n_requests", "n_bins", "n_unseen", "psi"
    )


def compute_information_value(
    training: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute each input's information value: how well it separates defaulted from repaid rows.

    As a rule of thumb, an input below 0.02 is not predictive and one above 0.3 is strong.
    """
    input_psi = _compute_input_psi(training, col(TARGET) == 1, row_weight(weight)).drop(
        "n_unseen"
    )
    return input_psi.toDF(
        "feature", "n_repaid", "n_defaulted", "n_bins", "information_value"
    )


def _compute_input_psi(df: DataFrame, is_actual: Column, weight: Column) -> DataFrame:
    """Compute the PSI of the ``is_actual`` rows against the rest for each input, ignoring nulls."""
    bin_counts = (
        df.select(
            _explode_input_bins(), is_actual.alias("is_actual"), weight.alias("n")
        )
        .filter(isnotnull("bin"))
        .groupBy("feature", "bin")
        .agg(
            sum_or_zero(when(~col("is_actual"), col("n"))).alias("expected"),
            sum_or_zero(when(col("is_actual"), col("n"))).alias("actual"),
        )
    )
    expected = col("expected")
    actual = col("actual")
    has_both_populations = least(F.sum(expected), F.sum(actual)) > 0
    input_psi = bin_counts.groupBy("feature").agg(
        F.sum(expected).alias("n_expected"),
        F.sum(actual).alias("n_actual"),
        count("*").cast("int").alias("n_bins"),
        F.sum(when(expected == 0, actual)).alias("n_unseen"),
        when(has_both_populations, population_stability_index(actual, expected)).alias(
            "index"
        ),
    )
    features = small_frame(
        df.sparkSession, [(name,) for name in INPUT_COLUMNS], "feature string"
    )
    count_cols = ["n_expected", "n_actual", "n_bins", "n_unseen"]
    return features.join(input_psi, "feature", "left").fillna(0, count_cols)


def _explode_input_bins() -> Column:
    """Explode the six inputs into ``(feature, bin)`` rows, with one bin per categorical value."""

    def to_bin(name: str) -> Column:
        if name not in BIN_WIDTHS:
            return col(name)
        scaled = col(name).cast("double") / BIN_WIDTHS[name]
        # ``floor`` is limited to 64-bit integers, and doubles that large are already integral.
        return (
            when(F.abs(scaled) < 2.0**53, floor(scaled))
            .otherwise(scaled)
            .cast("string")
        )

    bins = map_from_arrays(
        lit(list(INPUT_COLUMNS)), array(*[to_bin(name) for name in INPUT_COLUMNS])
    )
    return explode(bins).alias("feature", "bin")
