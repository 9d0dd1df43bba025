"""Binary classification metrics, optionally grouped by keys such as the model run.

Scored rows have ``actual`` (0 or 1) and, as needed, ``predicted`` (0 or 1) and ``probability``. An
optional weight column ``n`` gives the number of predictions per row. Each metric pre-aggregates, so
later steps process one row per confusion matrix cell or distinct probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from loanlens.functions.columns import sum_or_zero
from loanlens.operators.ordered import with_running_aggregates, mergeable_sum

_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
_CLASS_METRICS = ("precision", "recall", "f1")
_PROBABILITY_CHUNKS = 10_000


def compute_confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp`` and ``accuracy``; default is the positive class."""
    n = _row_weight(scored)
    actual = col("actual")
    predicted = col("predicted")
    cells = {
        name: sum_or_zero(when((actual == outcome) & (predicted == decision), n))
        for name, (outcome, decision) in _CONFUSION_CELLS.items()
    }
    counts = [count.alias(name) for name, count in cells.items()]
    accuracy_expr = try_divide(cells["tn"] + cells["tp"], F.sum(n))
    return scored.groupBy(*by).agg(*counts, accuracy_expr.alias("accuracy"))


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return compute_confusion_counts(scored, by).select(*by, "accuracy")


def compute_summary_metrics(scored: DataFrame) -> DataFrame:
    """Extend ``compute_confusion_counts`` with precision, recall and F1 for the positive class."""
    metrics = _precision_recall_f1(col("tp"), col("fp"), col("fn"))
    return compute_confusion_counts(scored).withColumns(
        dict(zip(_CLASS_METRICS, metrics))
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` per ``actual`` and ``predicted`` class, including empty cells."""
    cells = [
        struct(lit(a).alias("actual"), lit(p).alias("predicted"), col(name).alias("n"))
        for name, (a, p) in _CONFUSION_CELLS.items()
    ]
    return compute_confusion_counts(scored, by).select(*by, inline(array(*cells)))


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages.

    Undefined ratios (0/0) are reported as 0.
    """
    tn, fp, fn, tp = (col(name) for name in _CONFUSION_CELLS)
    n_repaid, n_defaulted = tn + fp, fn + tp
    n_all = n_repaid + n_defaulted
    repaid = _precision_recall_f1(tn, fn, fp)
    defaulted = _precision_recall_f1(tp, fp, fn)
    metric_pairs = list(zip(repaid, defaulted))

    def build_row(label: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            metric.alias(name) for name, metric in zip(_CLASS_METRICS, metrics)
        ]
        return struct(lit(label).alias("label"), *metric_cols, support.alias("support"))

    report_rows = array(
        build_row("0", repaid, n_repaid),
        build_row("1", defaulted, n_defaulted),
        build_row("macro avg", [(r + d) / 2 for r, d in metric_pairs], n_all),
        build_row(
            "weighted avg",
            [
                _safe_divide(r * n_repaid + d * n_defaulted, n_all)
                for r, d in metric_pairs
            ],
            n_all,
        ),
    )
    return compute_confusion_counts(scored, by).select(
        *by, inline(report_rows), "accuracy"
    )


def count_outcomes_by_probability(
    scored: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``n_predictions``, ``n_defaults`` and any ``extra_aggs`` per probability."""
    n = _row_weight(scored)
    return scored.groupBy(*by, "probability").agg(
        F.sum(n).alias("n_predictions"),
        F.sum(n * col("actual")).alias("n_defaults"),
        *extra_aggs,
    )


def compute_ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic; null if a class is missing."""
    positives = col("n_defaults")
    negatives = col("n_predictions") - col("n_defaults")
    # Logged probabilities have four decimal places, so their distinct values fit in one task.
    is_low_cardinality = dict(scored.dtypes)["probability"] == "decimal(6,4)"
    ranked = with_running_aggregates(
        count_outcomes_by_probability(scored, by),
        by,
        ["probability"],
        None if is_low_cardinality else floor(col("probability") * _PROBABILITY_CHUNKS),
        before={
            "positives_below": mergeable_sum(positives),
            "negatives_below": mergeable_sum(negatives),
        },
        overall={
            "n_positive": mergeable_sum(positives),
            "n_negative": mergeable_sum(negatives),
        },
    )
    mann_whitney_u = F.sum(positives * (col("negatives_below") + negatives / 2))
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    positive_cdf = try_divide(col("positives_below") + positives, "n_positive")
    negative_cdf = try_divide(col("negatives_below") + negatives, "n_negative")
    return ranked.groupBy(*by, "n_positive", "n_negative").agg(
        try_divide(mann_whitney_u, n_pairs).alias("auc"),
        F.max(F.abs(positive_cdf - negative_cdf)).alias("ks"),
    )


def _row_weight(scored: DataFrame) -> Column:
    return col("n") if "n" in scored.columns else lit(1)


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        _safe_divide(tp, tp + fp),
        _safe_divide(tp, tp + fn),
        _safe_divide(tp * 2, tp * 2 + fp + fn),
    ]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
