"""Monitoring for deployed models, based on the prediction log.

Unless stated otherwise, predictions are not deduplicated and a null ``run_id`` is a separate run.
Logged probabilities have four decimal places, which bounds any window over a run's distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from loanlens.functions.columns import money_total, evaluate_once, sum_or_zero
from loanlens.functions.credit import age_from_birth_date, flag_to_int, verdict
from loanlens.functions.documents import (
    as_array,
    as_number,
    as_object,
    as_string,
    parse_json_object,
)
from loanlens.modeling.metrics import count_outcomes_by_probability
from loanlens.operators.isotonic import fit_isotonic_rates
from loanlens.operators.ordered import (
    get_latest_per_group,
    with_running_aggregates,
    mergeable_sum,
)
from loanlens.portfolio.facts import get_loan_outcomes

CUTOFFS = tuple(Decimal(percent).scaleb(-2) for percent in range(5, 100, 5))


def join_scores_to_outcomes(
    predictions: DataFrame, delinquencies: DataFrame
) -> DataFrame:
    """Count predictions as ``n`` per loan, run and probability, and join the ``actual`` outcome.

    Loans without an outcome are dropped. Pre-aggregating avoids join skew from frequently scored
    loans.
    """
    counts = _count_per_loan(predictions, "probability")
    return counts.join(
        get_loan_outcomes(delinquencies).toDF("loan_id", "actual"), "loan_id"
    )


def join_decisions_to_outcomes(
    predictions: DataFrame, delinquencies: DataFrame
) -> DataFrame:
    """Like ``join_scores_to_outcomes``, but count logged decisions by ``predicted`` class."""
    return _count_decisions(predictions).join(
        get_loan_outcomes(delinquencies).toDF("loan_id", "actual"), "loan_id"
    )


def _count_per_loan(predictions: DataFrame, *by: str | Column) -> DataFrame:
    return predictions.groupBy("loan_id", "run_id", *by).agg(count("*").alias("n"))


def _count_decisions(predictions: DataFrame, *by: str) -> DataFrame:
    label = col("predicted_label")
    decisions = predictions.filter(label.isNotNull())
    return _count_per_loan(decisions, flag_to_int(label).alias("predicted"), *by)


def sweep_thresholds(
    labelled_scores: DataFrame, loans: DataFrame, cutoffs: Sequence[Decimal] = CUTOFFS
) -> DataFrame:
    """Compute confusion counts and approved principal per run and cutoff.

    A probability above the cutoff counts as an alert.
    """
    defaulted = col("actual") == 1
    principal = col("principal_amount") * col("n")
    scores = count_outcomes_by_probability(
        labelled_scores.join(loans.select("loan_id", "principal_amount"), "loan_id"),
        ["run_id"],
        F.sum(when(defaulted, principal)).alias("bad_principal"),
        F.sum(when(~defaulted, principal)).alias("good_principal"),
    )
    is_alert = col("probability") > col("cutoff")
    n_bad = col("n_defaults")
    n_good = col("n_predictions") - col("n_defaults")
    return (
        scores.withColumn(
            "cutoff", explode(lit(list(cutoffs)).cast("array<decimal(3,2)>"))
        )
        .groupBy("run_id", "cutoff")
        .agg(
            sum_or_zero(when(is_alert, n_bad)).alias("tp"),
            sum_or_zero(when(is_alert, n_good)).alias("fp"),
            sum_or_zero(when(~is_alert, n_bad)).alias("fn"),
            sum_or_zero(when(~is_alert, n_good)).alias("tn"),
            money_total(
                "approved_bad_principal", when(~is_alert, col("bad_principal"))
            ),
            money_total(
                "approved_good_principal", when(~is_alert, col("good_principal"))
            ),
        )
    )


def compute_score_deciles(labelled_scores: DataFrame) -> DataFrame:
    """Compare predicted and observed default rates per run and risk decile (1 is the riskiest).

    Tied probabilities fall in the same decile. ``captured_share`` is the cumulative share of the
    run's defaults in this and all riskier deciles.
    """
    n = col("n_predictions")
    defaults = col("n_defaults")
    ranked = with_running_aggregates(
        count_outcomes_by_probability(labelled_scores, ["run_id"]),
        ["run_id"],
        ["probability"],
        None,
        after={"n_riskier": mergeable_sum(n)},
        overall={"n_all": mergeable_sum(n)},
    )
    decile = expr("CAST(10 * n_riskier DIV n_all + 1 AS INT)").alias("decile")
    deciles = ranked.groupBy("run_id", decile).agg(
        F.sum(n).alias("n_predictions"),
        F.sum(defaults).alias("n_defaults"),
        (F.sum(col("probability") * n).cast("double") / F.sum(n)).alias(
            "mean_probability"
        ),
    )
    window = Window.partitionBy("run_id")
    capture_rate = try_divide(
        F.sum(defaults).over(window.orderBy("decile")), F.sum(defaults).over(window)
    )
    return deciles.withColumns(
        {"default_rate": defaults / n, "captured_share": capture_rate}
    )


def calibrate_scores(labelled_scores: DataFrame) -> DataFrame:
    """Calibrate probabilities to observed default rates per non-null run by isotonic regression."""
    scores = count_outcomes_by_probability(
        labelled_scores.filter(isnotnull("run_id")), ["run_id"]
    )
    return fit_isotonic_rates(
        scores,
        ["run_id"],
        "probability",
        "n_defaults",
        "n_predictions",
        "calibrated_probability",
    )


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Compare scores and decisions for each pair of runs on the loans and dates they share.

    Predictions are deduplicated to the latest per run, loan and date, so repeated scoring does not
    multiply rows in the self-join.
    """
    join_keys = ["loan_id", "snapshot_date"]
    order_cols = ["created_at", "prediction_id"]
    valid = predictions.filter(isnotnull("run_id") & isnotnull("loan_id"))
    valid = valid.select(
        "run_id", *join_keys, *order_cols, "probability", "predicted_label"
    )
    latest = get_latest_per_group(valid, ["run_id", *join_keys], order_cols)
    latest = latest.select(*join_keys, "run_id", "probability", "predicted_label")

    run_a = latest.toDF(*join_keys, "run_a", "probability_a", "alert_a")
    run_b = latest.toDF(*join_keys, "run_b", "probability_b", "alert_b")
    abs_diff = F.abs(col("probability_a") - col("probability_b"))
    return (
        run_a.join(run_b, join_keys)
        .filter(col("run_a") < col("run_b"))
        .groupBy("run_a", "run_b")
        .agg(
            count("*").alias("n_pairs"),
            (F.sum(abs_diff).cast("double") / count("*")).alias("mean_abs_difference"),
            F.max(abs_diff).alias("max_abs_difference"),
            count_if(col("alert_a") & ~col("alert_b")).alias("only_a_alerts"),
            count_if(col("alert_b") & ~col("alert_a")).alias("only_b_alerts"),
        )
    )


def summarize_decision_overrides(
    predictions: DataFrame, delinquencies: DataFrame
) -> DataFrame:
    """Count total, correct and incorrect overrides of the model per run and final verdict.

    The model raises an alert if the probability exceeds the logged threshold. Logged probabilities
    are rounded, so one that equals the threshold is ambiguous and is excluded.
    """
    is_alert = col("predicted_label")
    probability = col("probability")
    is_override = when(is_alert, probability < col("threshold"))
    is_override = is_override.when(~is_alert, probability > col("threshold"))
    n, outcome = col("n"), col("outcome")
    return (
        _count_decisions(predictions.filter(is_override))
        .join(get_loan_outcomes(delinquencies), "loan_id", "left")
        .groupBy("run_id", verdict(col("predicted") == 1).alias("verdict"))
        .agg(
            F.sum(n).alias("n_overrides"),
            sum_or_zero(when(outcome == col("predicted"), n)).alias("n_right"),
            sum_or_zero(when(outcome != col("predicted"), n)).alias("n_wrong"),
        )
    )


def decision_rates_by_group(
    predictions: DataFrame, delinquencies: DataFrame, loans_with_customers: DataFrame
) -> DataFrame:
    """Compute alert, false positive and false negative rates per run, by gender and by age."""
    borrowers = loans_with_customers.select("loan_id", "gender", "birth_date")
    borrower_outcomes = borrowers.join(
        get_loan_outcomes(delinquencies), "loan_id", "left"
    )
    age = age_from_birth_date(col("birth_date"), col("snapshot_date"))
    age_group = (
        when(age < 30, "under_30").when(age < 50, "30_to_49").when(age >= 50, "50_plus")
    )
    groups = create_map(lit("gender"), "gender", lit("age"), age_group)
    n, predicted = col("n"), col("predicted")

    def error_rate(outcome: int) -> Column:
        class_count = when(col("outcome") == outcome, n)
        return F.sum(class_count * F.abs(predicted - outcome)) / F.sum(class_count)

    return (
        _count_decisions(predictions, "snapshot_date")
        .join(borrower_outcomes, "loan_id")
        .select("*", explode(groups).alias("attribute", "group_value"))
        .groupBy("run_id", "attribute", "group_value")
        .agg(
            F.sum(n).alias("n_predictions"),
            (F.sum(n * predicted) / F.sum(n)).alias("alert_rate"),
            error_rate(0).alias("false_positive_rate"),
            error_rate(1).alias("false_negative_rate"),
        )
    )


def summarize_explanations(predictions: DataFrame) -> DataFrame:
    """Summarize per run how often each feature appears, raises the score and contributes most."""

    def parse_entry(json_object: Column) -> Column:
        feature = as_string(json_object["feature"])
        value = as_number(json_object["value"])
        return struct(feature.alias("feature"), value.alias("value"))

    top = as_array(parse_json_object(col("explain_json"), ["top"])["top"])
    json_objects = transform(
        top, lambda element: as_object(element, ["feature", "value"])
    )
    entries = F.filter(
        transform(json_objects, parse_entry),
        lambda e: e["feature"].isNotNull() & e["value"].isNotNull(),
    )
    magnitudes = transform("entries", lambda e: F.abs(e["value"]))
    max_index = array_position(magnitudes, array_max(magnitudes)) - 1
    exploded = (
        predictions.filter(isnotnull("explain_json"))
        .select("run_id", evaluate_once(entries).alias("entries"))
        .withColumn("leader", max_index)
        .select("run_id", "leader", posexplode("entries").alias("place", "entry"))
    )
    return exploded.groupBy("run_id", "entry.feature").agg(
        count("*").alias("n_entries"),
        count_if(col("entry.value") > 0).alias("n_raising"),
        avg(F.abs("entry.value")).alias("mean_abs_value"),
        count_if(col("place") == col("leader")).alias("n_leading"),
    )
