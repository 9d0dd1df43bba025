"""Retrain the random forest, and promote it only if it outperforms the current champion."""

from __future__ import annotations

import json
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanlens.errors import TrainingPreconditionError
from loanlens.jobs.training import (
    MODEL,
    MODEL_METRICS,
    append_run,
    make_run_id,
    build_training_examples,
)
from loanlens.modeling.encoding import TARGET, has_required_features, with_age
from loanlens.modeling.forest import (
    ForestSettings,
    save_model,
    spread_for_scoring,
    train_forest,
)
from loanlens.modeling.metrics import compute_ranking_metrics
from loanlens.modeling.registry import get_runs_with_predictions
from loanlens.modeling.requests import INPUT_COLUMNS
from loanlens.modeling.training_file import KEY_COLUMN
from loanlens.operators.ordered import get_latest_per_group
from loanlens.operators.sampling import count_by_class
from loanlens.portfolio.facts import (
    FACT_TABLES,
    build_loan_facts,
    get_loan_outcomes,
    join_loans_to_customers,
)
from loanlens.sources.scratch import materialize
from loanlens.sources.store import Snapshot, Store

CONTEST = "champion_and_challenger"
RUN_IN_USE = "run_in_use"

_CHALLENGER = "challenger"
_CONTESTANTS = ("champion", "challenger")


def retrain_and_promote(
    store: Store,
    name: str,
    version: str,
    run_date: datetime,
    settings: ForestSettings = ForestSettings(),
) -> dict[str, Any]:
    """Train and register a challenger, promote it if its AUC is higher, and return the metrics.

    The champion is the latest run that has predictions. Both models are evaluated, in
    ``champion_and_challenger``, on the labelled loans that the champion has scored, and the
    challenger is trained on all other loans. Only a promoted challenger becomes the store's model
    and its ``run_in_use``. Everything is committed atomically, so a failure leaves the champion
    active. A retry that finds the run already registered returns its metrics.
    """
    run_id = make_run_id(name, version, run_date)
    as_of = run_date.date()
    if existing_run := store["model_runs"].filter(col("run_id") == run_id).first():
        return json.loads(existing_run.metrics)

    with store.transaction() as transaction:
        stored = transaction.before
        champion = get_runs_with_predictions(
            stored["model_runs"], stored["predictions"]
        ).first()
        if champion is None:
            raise TrainingPreconditionError(
                "no registered run has predictions, so there is no champion"
            )
        portfolio = join_loans_to_customers(
            **stored.pick("loans", "accounts", "customers")
        )
        portfolio = (
            with_age(portfolio, as_of)
            .filter(has_required_features())
            .select("loan_id", *INPUT_COLUMNS)
        )
        test_loans = materialize(
            _get_champion_predictions(stored, champion.run_id).join(
                portfolio, "loan_id"
            )
        )

        examples, columns = build_training_examples(
            build_loan_facts(**stored.pick(*FACT_TABLES)), as_of
        )
        examples = materialize(examples.join(test_loans, "loan_id", "left_anti"))
        class_counts = count_by_class(examples, TARGET)
        if len(class_counts) < 2:
            raise TrainingPreconditionError(
                "the loans outside the test do not have both classes"
            )
        model = train_forest(examples, columns, [KEY_COLUMN], settings, class_counts)

        challenger_probability = col("probability_default").alias(
            "challenger_probability"
        )
        scored = model.score(spread_for_scoring(test_loans))
        comparison = materialize(
            scored.select(
                "loan_id", "outcome", "champion_probability", challenger_probability
            )
        )
        run_metrics = {
            "n_train": sum(class_counts.values()),
            **_compare_models(comparison),
        }

        path = transaction.new_artifact(
            MODEL if run_metrics["promoted"] else _CHALLENGER
        )
        save_model(store.spark, model, path)
        append_run(transaction, name, version, run_date, run_metrics, path)
        transaction.replace(CONTEST, comparison)
        if run_metrics["promoted"]:
            transaction.marks |= {RUN_IN_USE: run_id, MODEL_METRICS: run_metrics}
        elif RUN_IN_USE not in stored.marks:
            transaction.marks[RUN_IN_USE] = champion.run_id
    return run_metrics


def _get_champion_predictions(stored: Snapshot, run_id: str) -> DataFrame:
    """Return the run's latest ``champion_probability`` for each loan that has an ``outcome``."""
    order_by = ["snapshot_date", "created_at", "prediction_id"]
    predictions = stored["predictions"].filter(col("run_id") == run_id)
    probability = col("probability").alias("champion_probability")
    latest = get_latest_per_group(
        predictions.select("loan_id", probability, *order_by), ["loan_id"], order_by
    )
    return latest.drop(*order_by).join(
        get_loan_outcomes(stored["delinquencies"]), "loan_id"
    )


def _compare_models(comparison: DataFrame) -> dict[str, Any]:
    score_columns = [
        col(f"{name}_probability").cast("double").alias(name) for name in _CONTESTANTS
    ]
    scores = comparison.select(col("outcome").alias("actual"), *score_columns)
    by_model = scores.unpivot("actual", _CONTESTANTS, "model", "probability")
    ranking_metrics = compute_ranking_metrics(by_model, ["model"])
    champion_auc, challenger_auc = map(
        dict(ranking_metrics.select("model", "auc").collect()).get, _CONTESTANTS
    )
    promoted = (
        None not in (champion_auc, challenger_auc) and challenger_auc > champion_auc
    )
    return {
        "champion_auc": champion_auc,
        "challenger_auc": challenger_auc,
        "promoted": promoted,
    }
