"""Model training and scoring queries. Each query fits the models it needs from the export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, lit, posexplode

from loanlens.errors import TrainingPreconditionError
from loanlens.functions.dates import utc_midnight
from loanlens.jobs import promotion, scoring, training
from loanlens.modeling import baseline, behaviour, explain, forest
from loanlens.modeling.registry import read_snapshot
from loanlens.modeling.requests import INPUT_COLUMNS, get_valid_requests
from loanlens.plans.common import REPORTING_DATE, read_facts, create_scratch_store
from loanlens.plans.features import default_within_horizon, point_in_time_features
from loanlens.portfolio.facts import FACT_TABLES
from loanlens.sources.export import read_table
from loanlens.sources.literals import small_frame
from loanlens.sources.store import Store

MODEL_NAME = "default_forest"
MODEL_VERSION = "3.0"

_METRICS = (
    "n_train long, n_test long, tn long, fp long, fn long, tp long, accuracy double"
)
_CONTEST = "loan_id string, outcome int, champion_probability decimal(6,4), challenger_probability double"
_DECISION = {
    "n_train": "long",
    "champion_auc": "double",
    "challenger_auc": "double",
    "promoted": "boolean",
}


def trained_store(spark: SparkSession, data_dir: str, *more_tables: str) -> Store:
    """Create a scratch store with the export's fact tables, a training set and a fitted model."""
    store = create_scratch_store(spark, data_dir, *FACT_TABLES, *more_tables)
    training.build_training_set(store, REPORTING_DATE)
    training.train_and_evaluate(store)
    return store


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the class-balanced random forest and return its stratified holdout scores."""
    return trained_store(spark, data_dir)[training.HOLDOUT_SCORES]


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's holdout precision, recall, F1 and accuracy, per class and averaged."""
    return trained_store(spark, data_dir)[training.HOLDOUT_REPORT]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    return forest.feature_importance(
        spark, scoring.load_current_model(trained_store(spark, data_dir))
    )


def log_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, log the run and return its record with metrics and the total run count."""
    store = trained_store(spark, data_dir, "model_runs")
    run_id = training.log_model_run(
        store, MODEL_NAME, MODEL_VERSION, utc_midnight(REPORTING_DATE)
    )
    runs = store["model_runs"]
    derived_cols = {
        "n_runs": runs.agg(count("*")).scalar(),
        "metrics": from_json("metrics", _METRICS),
    }
    logged_run = runs.filter(col("run_id") == run_id).withColumns(derived_cols)
    return logged_run.select(
        "model_name", "model_version", "run_date", "run_id", "n_runs", "metrics.*"
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score requests, returning the status, prediction and verdict for each."""
    store = trained_store(spark, data_dir)
    scoring.score_batch(store, read_table(spark, data_dir, "score_requests"))
    return scoring.request_results(
        store[scoring.SCORES], store[scoring.REJECTED]
    ).select(
        "request_id",
        "status",
        "probability_default",
        "prediction_label",
        "verdict",
        "probability_percent",
    )


def score_portfolio(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score the full loan portfolio under a new model run and return the logged predictions."""
    store = trained_store(spark, data_dir, "predictions")
    run_id = training.log_model_run(
        store, MODEL_NAME, MODEL_VERSION, utc_midnight(as_of)
    )
    scoring.score_portfolio(store, run_id, as_of)
    return read_snapshot(store["predictions"], as_of, run_id=run_id).select(
        "loan_id",
        "prediction_id",
        "run_id",
        "snapshot_date",
        "probability",
        "threshold",
        "predicted_label",
    )


def what_if_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each applicant with one input at a time set to the form's default value."""
    model = scoring.load_current_model(trained_store(spark, data_dir))
    applicants = get_valid_requests(read_table(spark, data_dir, "score_requests"))
    return explain.what_if(model, applicants).select(
        "request_id",
        "scenario",
        "principal_amount",
        "term_months",
        "job",
        "product_type",
        "probability_default",
        "probability_change",
        "label_changed",
    )


def score_proposed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each back-office edit to a loan or borrower independently with the saved model."""
    store = trained_store(spark, data_dir)
    scoring.score_proposed_edits(
        store, read_table(spark, data_dir, "mixed_changes"), REPORTING_DATE
    )
    results = scoring.request_results(
        store[scoring.EDIT_SCORES], store[scoring.REJECTED_EDITS]
    )
    score_cols = ("probability_before", "probability_after", "verdict")
    return results.select("change_id", "loan_id", "status", *INPUT_COLUMNS, *score_cols)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and return per-loan champion and challenger scores with the promotion decision."""
    store = create_scratch_store(
        spark, data_dir, *FACT_TABLES, "model_runs", "predictions"
    )
    try:
        run_date = utc_midnight(REPORTING_DATE)
        metrics = promotion.retrain_and_promote(
            store, MODEL_NAME, MODEL_VERSION, run_date
        )
        comparison = store[promotion.CONTEST]
    except TrainingPreconditionError:
        metrics, comparison = {}, small_frame(spark, [], _CONTEST)
    return comparison.withColumns(
        {name: lit(metrics.get(name)).cast(dtype) for name, dtype in _DECISION.items()}
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's score explanation and return the contributions of its six features."""
    store = trained_store(spark, data_dir)
    scoring.explain_requests(store, read_table(spark, data_dir, "score_requests"))
    contributions = store[scoring.EXPLANATIONS].select("*", posexplode("contributions"))
    return contributions.select(
        "request_id",
        "col.feature",
        col("col.value").alias("contribution"),
        (col("pos") + 1).alias("feature_rank"),
        "base_value",
        "probability_default",
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth with loan-grouped cross-validation and save the best model."""
    store = create_scratch_store(spark, data_dir, *FACT_TABLES)
    training.tune_forest(store, REPORTING_DATE)
    return store[training.DEPTH_TRIALS]


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training row with the class-balanced logistic regression baseline."""
    examples, _ = training.build_training_examples(
        read_facts(spark, data_dir), REPORTING_DATE
    )
    return baseline.fit_logistic_baseline(examples.drop("loan_id"))


def backtest_behaviour_model(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2024, 6, 30),
    test_on: date = date(2024, 12, 31),
) -> DataFrame:
    """Fit a random forest on earlier snapshots' behaviour features and score a later snapshot."""
    return behaviour.backtest_behaviour_model(
        point_in_time_features(spark, data_dir),
        default_within_horizon(spark, data_dir),
        read_table(spark, data_dir, "loans"),
        train_until,
        test_on,
    )
