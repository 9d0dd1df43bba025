"""Performance metrics for logged model runs, and feature and score drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling import drift, metrics, monitoring
from loanlens.modeling.encoding import get_labelled_rows
from loanlens.modeling.requests import INPUT_COLUMNS, get_valid_requests
from loanlens.plans.common import (
    LOAN_OUTCOMES_SQL,
    REPORTING_DATE,
    json_object_sql,
    read_counted_facts,
)
from loanlens.plans.features import LABELLED_FACTS_SQL, VALIDATE_REQUESTS_SQL
from loanlens.portfolio.facts import join_loans_to_customers
from loanlens.sources.export import read_export, read_table

_RUN = ["run_id"]
_INPUT_LIST = ", ".join(INPUT_COLUMNS)
_JUDGED_SQL = f"FROM predictions JOIN ({LOAN_OUTCOMES_SQL}) USING (loan_id)"


def _read_monitoring_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_export(spark, data_dir, "predictions", "delinquencies")


def _read_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.join_scores_to_outcomes(
        **_read_monitoring_tables(spark, data_dir)
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT run_id, actual, predicted,
           count(*) FILTER (outcome = actual AND predicted_label::INT = predicted) AS n
    FROM (
        SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
        FROM ({_JUDGED_SQL}) WHERE predicted_label IS NOT NULL
    )
    GROUP BY run_id, actual, predicted
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of predicted labels against loan outcomes."""
    return metrics.confusion_matrix(
        monitoring.join_decisions_to_outcomes(
            **_read_monitoring_tables(spark, data_dir)
        ),
        _RUN,
    )


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT run_id, k,
               coalesce(avg((outcome = k)::INT) FILTER (predicted_label::INT = k), 0) AS p,
               coalesce(avg((predicted_label::INT = k)::INT) FILTER (outcome = k), 0) AS r,
               if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, count(*) FILTER (outcome = k) AS n,
               avg((predicted_label::INT = outcome)::INT) AS accuracy
        FROM (SELECT *, unnest([0, 1]) AS k FROM ({_JUDGED_SQL}) WHERE predicted_label IS NOT NULL)
        GROUP BY run_id, k
    )
    SELECT run_id, k::VARCHAR AS label, p AS precision, r AS recall, f AS f1, n AS support, accuracy
    FROM classes
    UNION ALL
    SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy)
    FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
           sum(n)::BIGINT, max(accuracy)
    FROM classes GROUP BY run_id
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, support and accuracy for each run's logged decisions."""
    return metrics.classification_report(
        monitoring.join_decisions_to_outcomes(
            **_read_monitoring_tables(spark, data_dir)
        ),
        _RUN,
    )


RUN_RANKING_QUALITY_SQL = f"""
    WITH ranked AS (
        SELECT run_id, outcome, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
               sum(outcome) OVER up / nullif(sum(outcome) OVER run, 0)
                   - sum(1 - outcome) OVER up / nullif(sum(1 - outcome) OVER run, 0) AS gap
        FROM ({_JUDGED_SQL})
        WINDOW run AS (PARTITION BY run_id), up AS (PARTITION BY run_id ORDER BY probability)
    )
    SELECT run_id, sum(outcome)::BIGINT AS n_positive, sum(1 - outcome)::BIGINT AS n_negative,
           (sum(mid_rank * outcome) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc,
           max(abs(gap)) AS ks
    FROM ranked GROUP BY run_id
"""


def run_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and the Kolmogorov-Smirnov (KS) statistic for each run."""
    return metrics.compute_ranking_metrics(
        _read_scores_with_outcomes(spark, data_dir), _RUN
    )


THRESHOLD_SWEEP_SQL = f"""
    SELECT run_id, cutoff,
           count(*) FILTER (probability > cutoff AND outcome = 1) AS tp,
           count(*) FILTER (probability > cutoff AND outcome = 0) AS fp,
           count(*) FILTER (probability <= cutoff AND outcome = 1) AS fn,
           count(*) FILTER (probability <= cutoff AND outcome = 0) AS tn,
           sum(if(probability <= cutoff AND outcome = 1, principal_amount, 0))::DECIMAL(24,2)
               AS approved_bad_principal,
           sum(if(probability <= cutoff AND outcome = 0, principal_amount, 0))::DECIMAL(24,2)
               AS approved_good_principal
    FROM (
        SELECT *, (unnest(range(1, 20)) * 0.05)::DECIMAL(3,2) AS cutoff
        FROM ({_JUDGED_SQL}) JOIN loans USING (loan_id)
    )
    GROUP BY run_id, cutoff
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and approved principal by outcome for each run and threshold."""
    return monitoring.sweep_thresholds(
        _read_scores_with_outcomes(spark, data_dir),
        read_table(spark, data_dir, "loans"),
    )


SCORE_DECILES_SQL = f"""
    WITH ranked AS (
        SELECT *, (10 * (rank() OVER (PARTITION BY run_id ORDER BY probability DESC) - 1)
                   // count(*) OVER (PARTITION BY run_id) + 1)::INT AS decile
        FROM ({_JUDGED_SQL})
    )
    SELECT run_id, decile, count(*) AS n_predictions, sum(outcome)::BIGINT AS n_defaults,
           avg(probability::DOUBLE) AS mean_probability, avg(outcome) AS default_rate,
           sum(n_defaults) OVER (PARTITION BY run_id ORDER BY decile)
               / nullif(sum(n_defaults) OVER (PARTITION BY run_id), 0) AS captured_share
    FROM ranked GROUP BY run_id, decile
"""


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by run and risk decile."""
    return monitoring.compute_score_deciles(_read_scores_with_outcomes(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from class-balanced scores to observed default rates per run."""
    return monitoring.calibrate_scores(_read_scores_with_outcomes(spark, data_dir))


COMPARE_RUNS_SQL = """
    WITH last_scores AS (
        FROM predictions QUALIFY 1 = row_number() OVER (
            PARTITION BY run_id, loan_id, snapshot_date ORDER BY created_at DESC, prediction_id DESC
        )
    )
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_pairs,
           avg(abs(a.probability - b.probability)::DOUBLE) AS mean_abs_difference,
           max(abs(a.probability - b.probability))::DECIMAL(7,4) AS max_abs_difference,
           count(*) FILTER (a.predicted_label AND NOT b.predicted_label) AS only_a_alerts,
           count(*) FILTER (b.predicted_label AND NOT a.predicted_label) AS only_b_alerts
    FROM last_scores a JOIN last_scores b USING (loan_id, snapshot_date)
    WHERE a.run_id < b.run_id GROUP BY ALL
"""


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores and decisions for each pair of runs on the loan snapshots both scored."""
    return monitoring.compare_runs(read_table(spark, data_dir, "predictions"))


SCORE_DRIFT_SQL = """
    WITH shares AS (
        SELECT run_id, snapshot_date, bin, count(*) AS n_predictions,
               avg(probability::DOUBLE) AS mean_probability,
               (count(*) FILTER (greatest(least(floor(10 * probability), 9), 0) = bin) + 0.5)
                   / (count(*) + 5)::DOUBLE AS s,
               min(snapshot_date) OVER (PARTITION BY run_id) AS baseline_date,
               first(s) OVER (PARTITION BY run_id, bin ORDER BY snapshot_date) AS b
        FROM (SELECT *, unnest(range(10)) AS bin FROM predictions WHERE run_id IS NOT NULL)
        GROUP BY run_id, snapshot_date, bin
    )
    SELECT run_id, snapshot_date, baseline_date, n_predictions,
           max(mean_probability) AS mean_probability, sum((s - b) * ln(s / b)) AS psi
    FROM shares GROUP BY ALL
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score drift (PSI) per run and snapshot, relative to the run's first snapshot."""
    return drift.compute_score_drift(read_table(spark, data_dir, "predictions"))


def _input_psi_sql(applicants_sql: str) -> str:
    """Build SQL for each feature's population stability index (PSI).

    Rows where ``asked`` is true are compared with the baseline rows where it is false.
    """
    return f"""
        WITH binned AS (
            SELECT * REPLACE (floor(principal_amount::DOUBLE / 1000)::VARCHAR AS principal_amount,
                              floor(term_months / 12)::VARCHAR AS term_months,
                              floor(age / 10)::VARCHAR AS age)
            FROM ({applicants_sql})
        ),
        bins AS (
            SELECT feature, count(*) FILTER (NOT asked) AS n_t, count(*) FILTER (asked) AS n_r,
                   (n_t + 0.5)::DOUBLE / sum(n_t + 0.5) OVER (PARTITION BY feature) AS t,
                   (n_r + 0.5)::DOUBLE / sum(n_r + 0.5) OVER (PARTITION BY feature) AS r
            FROM binned UNPIVOT (bin FOR feature IN ({_INPUT_LIST})) GROUP BY feature, bin
        )
        SELECT feature, coalesce(sum(n_t), 0)::BIGINT AS n_training,
               coalesce(sum(n_r), 0)::BIGINT AS n_requests, count(t)::INT AS n_bins,
               sum(if(n_t = 0, n_r, 0))::BIGINT AS n_unseen,
               if(n_training > 0 AND n_requests > 0, sum((r - t) * ln(r / t)), NULL) AS psi
        FROM unnest({list(INPUT_COLUMNS)}) AS inputs(feature) LEFT JOIN bins USING (feature)
        GROUP BY feature
    """


INFORMATION_VALUE_SQL = f"""
    SELECT feature, n_training AS n_repaid, n_requests AS n_defaulted, n_bins,
           psi AS information_value
    FROM ({_input_psi_sql(f"SELECT default_flag AS asked, * FROM ({LABELLED_FACTS_SQL})")})
"""


def information_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the information value (IV) of each of the model's six input features."""
    labelled_df = get_labelled_rows(read_counted_facts(spark, data_dir), as_of)
    return drift.compute_information_value(labelled_df, weight="n_facts")


REQUEST_DRIFT_SQL = _input_psi_sql(f"""
    SELECT false AS asked, {_INPUT_LIST} FROM ({LABELLED_FACTS_SQL})
    UNION ALL SELECT true, {_INPUT_LIST} FROM ({VALIDATE_REQUESTS_SQL}) WHERE is_valid
""")


def request_drift(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute per-feature drift (PSI) between valid scoring requests and the training data."""
    return drift.compute_request_drift(
        get_labelled_rows(read_counted_facts(spark, data_dir), as_of),
        get_valid_requests(read_table(spark, data_dir, "score_requests")),
        weight="n_facts",
    )


DECISION_OVERRIDES_SQL = f"""
    SELECT run_id, if(predicted_label, 'alert', 'approved') AS verdict, count(*) AS n_overrides,
           count(*) FILTER (outcome = predicted_label::INT) AS n_right,
           count(*) FILTER (outcome <> predicted_label::INT) AS n_wrong
    FROM predictions LEFT JOIN ({LOAN_OUTCOMES_SQL}) USING (loan_id)
    WHERE probability <> threshold AND predicted_label <> (probability > threshold) GROUP BY ALL
"""


def decision_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's manual overrides and how many matched the loan outcome."""
    return monitoring.summarize_decision_overrides(
        **_read_monitoring_tables(spark, data_dir)
    )


DECISION_RATES_BY_GROUP_SQL = f"""
    SELECT run_id, attribute, group_value, count(*) AS n_predictions,
           avg(predicted_label::INT) AS alert_rate,
           avg(predicted_label::INT) FILTER (outcome = 0) AS false_positive_rate,
           avg(1 - predicted_label::INT) FILTER (outcome = 1) AS false_negative_rate
    FROM (
        SELECT run_id, predicted_label, outcome, year(snapshot_date) - year(birth_date) AS years,
               unnest(['gender', 'age']) AS attribute,
               unnest([gender, CASE WHEN years < 30 THEN 'under_30' WHEN years < 50 THEN '30_to_49'
                                    WHEN years >= 50 THEN '50_plus' END]) AS group_value
        FROM predictions JOIN loans USING (loan_id) JOIN accounts USING (account_id)
        JOIN customers USING (customer_id) LEFT JOIN ({LOAN_OUTCOMES_SQL}) USING (loan_id)
        WHERE predicted_label IS NOT NULL
    )
    GROUP BY ALL
"""


def decision_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's alert and error rates by gender and by age (both are model inputs)."""
    loans = join_loans_to_customers(
        **read_export(spark, data_dir, "loans", "accounts", "customers")
    )
    return monitoring.decision_rates_by_group(
        **_read_monitoring_tables(spark, data_dir), loans_with_customers=loans
    )


EXPLANATION_SUMMARY_SQL = f"""
    WITH elements AS (
        SELECT prediction_id, run_id, unnest(top) AS element, generate_subscripts(top, 1) AS place
        FROM (
            SELECT *, json_extract({json_object_sql("explain_json")}, '$.top[*]') AS top
            FROM predictions
        )
    ),
    entries AS (
        SELECT run_id, element ->> 'feature' AS feature, (element ->> 'value')::DOUBLE AS value,
               row_number() OVER (PARTITION BY prediction_id ORDER BY abs(value) DESC, place) AS k
        FROM elements
        WHERE json_type(element, '$.feature') = 'VARCHAR'
          AND json_type(element, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    )
    SELECT run_id, feature, count(*) AS n_entries, count(*) FILTER (value > 0) AS n_raising,
           avg(abs(value)) AS mean_abs_value, count(*) FILTER (k = 1) AS n_leading
    FROM entries GROUP BY ALL
"""


def explanation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature contributions logged with each run's predictions."""
    return monitoring.summarize_explanations(read_table(spark, data_dir, "predictions"))
