"""Score requests and the loan portfolio with the saved model."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from loanlens.errors import InputError
from loanlens.functions.columns import surrogate_key
from loanlens.functions.credit import percentage, verdict
from loanlens.functions.dates import utc_midnight
from loanlens.integrity.constraints import conform_to_schema
from loanlens.jobs.promotion import RUN_IN_USE
from loanlens.jobs.training import MODEL
from loanlens.modeling.edits import extract_proposed_edits, score_edits
from loanlens.modeling.encoding import has_required_features, with_age
from loanlens.modeling.explain import (
    validate_scenarios,
    explain_scores,
    build_explanation_json,
    what_if,
)
from loanlens.modeling.forest import ALERT_THRESHOLD, DefaultModel, load_model
from loanlens.modeling.registry import read_snapshot
from loanlens.modeling.requests import (
    INPUT_COLUMNS,
    get_valid_requests,
    validate_requests,
)
from loanlens.portfolio.facts import join_loans_to_customers
from loanlens.schema import PREDICTIONS
from loanlens.sources.scratch import materialize
from loanlens.sources.store import Snapshot, Store, Transaction

SCORES = "scores"
REJECTED = "rejected_requests"
EXPLANATIONS = "explanations"
UNSCORED = "unscored_loans"
SCENARIO_SCORES = "scenario_scores"
EDIT_SCORES = "edit_scores"
REJECTED_EDITS = "rejected_edits"


def load_current_model(store: Store) -> DefaultModel:
    """Load the store's saved model, raising a clear error if it or its column list is missing."""
    return load_model(store.spark, store.snapshot().artifact_path(MODEL))


def score_requests(model: DefaultModel, validated: DataFrame) -> dict[str, DataFrame]:
    """Score valid requests and return ``scores`` and ``rejected_requests``, keyed by table name."""
    metadata_columns = ("request_id", "sent_at", "channel")
    scores = model.score(validated.filter("is_valid")).select(
        *metadata_columns,
        "probability_default",
        "prediction_label",
        verdict(col("prediction_label") == 1).alias("verdict"),
        percentage(col("probability_default"))
        .cast("decimal(5,2)")
        .alias("probability_percent"),
    )
    rejected = validated.filter(~col("is_valid")).select(
        *metadata_columns, "errors", "body"
    )
    return {SCORES: scores, REJECTED: rejected}


def score_batch(store: Store, requests: DataFrame) -> None:
    """Score a batch of requests, overwriting ``scores`` and ``rejected_requests``."""
    model = load_current_model(store)
    with store.transaction() as transaction:
        for name, df in score_requests(
            model, materialize(validate_requests(requests))
        ).items():
            transaction.replace(name, df)


def request_results(scores: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union scored and rejected requests, with a ``status`` column to distinguish them."""
    return scores.withColumn("status", lit("scored")).unionByName(
        rejected.withColumn("status", lit("rejected")), allowMissingColumns=True
    )


def explain_requests(store: Store, requests: DataFrame) -> None:
    """Overwrite ``explanations``: each valid request's score, contributions and ``explain_json``."""
    with store.transaction() as transaction:
        model_path = transaction.before.artifact_path(MODEL)
        transaction.replace(
            EXPLANATIONS, _with_explanations(get_valid_requests(requests), model_path)
        )


def score_scenarios(
    store: Store, requests: DataFrame, scenarios: Mapping[str, Mapping[str, object]]
) -> None:
    """Score each valid request under each scenario, overwriting ``scenario_scores``."""
    validate_scenarios(scenarios)
    model = load_current_model(store)
    with store.transaction() as transaction:
        scenario_scores = what_if(model, get_valid_requests(requests), scenarios)
        verdict_label = verdict(col("prediction_label") == 1)
        transaction.replace(
            SCENARIO_SCORES, scenario_scores.withColumn("verdict", verdict_label)
        )


def score_proposed_edits(store: Store, feed: DataFrame, as_of: date) -> None:
    """Score a feed's updates to model inputs with the saved model, without applying them.

    Overwrites ``edit_scores``, and ``rejected_edits`` with the updates that fail validation.
    """
    model = load_current_model(store)
    with store.transaction() as transaction:
        portfolio = join_loans_to_customers(
            **transaction.before.pick("loans", "accounts", "customers")
        )
        edits = materialize(extract_proposed_edits(feed, portfolio, as_of))
        rejected = edits.filter(size("errors") > 0).select(
            "change_id", "loan_id", "errors"
        )
        transaction.replace(EDIT_SCORES, score_edits(model, edits, as_of))
        transaction.replace(REJECTED_EDITS, rejected)


def log_predictions(
    transaction: Transaction,
    scored: DataFrame,
    run_id: str,
    snapshot_date: date,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Append scored loans to the prediction log, skipping those logged for that run and date.

    The threshold is applied before the probability is rounded. An ``explain_json`` column is kept.
    """
    if "predictions" in transaction.before:
        existing = read_snapshot(
            transaction.before["predictions"], snapshot_date, run_id=run_id
        )
        scored = scored.join(existing, "loan_id", "left_anti")
    run_id_col = lit(run_id)
    date_col = lit(snapshot_date)
    probability = col("probability_default")
    predictions = scored.drop("created_at").withColumns(
        {
            "prediction_id": surrogate_key(
                "predictions", run_id_col, date_col, col("loan_id")
            ),
            "run_id": run_id_col,
            "snapshot_date": date_col,
            "probability": probability,
            "threshold": lit(threshold),
            "predicted_label": probability > threshold,
        }
    )
    transaction.append(
        "predictions",
        conform_to_schema(predictions, PREDICTIONS, utc_midnight(snapshot_date)),
    )


def score_portfolio(
    store: Store, run_id: str | None, snapshot_date: date, explain: bool = False
) -> None:
    """Score every loan with a registered run's model and log the predictions under that date.

    ``run_id`` defaults to the active run. With ``explain``, each prediction also gets its
    ``explain_json``. Loans with a missing term or customer age are written to ``unscored_loans``.
    """
    with store.transaction() as transaction:
        stored = transaction.before
        run_id = run_id or stored.marks.get(RUN_IN_USE, "in use")
        model_path = _model_path(stored, run_id)
        portfolio = join_loans_to_customers(
            **stored.pick("loans", "accounts", "customers"), how="left"
        )
        portfolio = materialize(
            with_age(portfolio, snapshot_date).select("loan_id", *INPUT_COLUMNS)
        )
        scorable_loans = portfolio.filter(has_required_features())
        if explain:
            scored = _with_explanations(scorable_loans, model_path)
        else:
            scored = load_model(store.spark, model_path).score(scorable_loans)
        log_predictions(transaction, scored, run_id, snapshot_date)
        transaction.replace(UNSCORED, portfolio.filter(~has_required_features()))


def _with_explanations(applicants: DataFrame, model_path: str) -> DataFrame:
    explained = explain_scores(applicants, model_path).drop(*INPUT_COLUMNS)
    return explained.withColumn("explain_json", build_explanation_json())


def _model_path(stored: Snapshot, run_id: str) -> str:
    run = stored["model_runs"].filter(col("run_id") == run_id).first()
    if run is None or run.artifact_path is None:
        raise InputError(f"there is no run {run_id} with a saved model")
    return run.artifact_path
