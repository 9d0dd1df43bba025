"""Train, evaluate, save and register a model from the stored tables."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import replace
from datetime import UTC, date, datetime
from uuid import NAMESPACE_OID, uuid5

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from loanlens.errors import TrainingPreconditionError
from loanlens.modeling import metrics
from loanlens.modeling.encoding import (
    TARGET,
    Vocabulary,
    has_required_features,
    get_labelled_rows,
    with_features,
)
from loanlens.modeling.forest import (
    ForestSettings,
    load_model,
    save_model,
    train_forest,
)
from loanlens.modeling.training_file import (
    KEY_COLUMN,
    read_training_set,
    split_features_label,
    write_training_set,
)
from loanlens.modeling.tuning import cross_validate_depths
from loanlens.operators.sampling import (
    count_by_class,
    allocate_holdout_sizes,
    stratified_split,
)
from loanlens.portfolio.facts import FACT_TABLES, build_loan_facts
from loanlens.schema import MODEL_RUNS
from loanlens.sources.literals import small_frame
from loanlens.sources.scratch import materialize
from loanlens.sources.store import Store, Transaction

TRAINING_SET = "training_set"
MODEL = "model"
UNLABELLED = "unlabelled_facts"
HOLDOUT_SCORES = "holdout_scores"
HOLDOUT_REPORT = "holdout_report"
HOLDOUT_CONFUSION = "holdout_confusion"
DEPTH_TRIALS = "depth_trials"
FILE_SCORES = "training_file_scores"
MODEL_METRICS = "model_metrics"


def build_training_set(store: Store, as_of: date) -> dict[str, int]:
    """Rebuild the training file from the current facts; return its shape and unlabelled row count.

    Facts without a label are written to ``unlabelled_facts``.
    """
    with store.transaction() as transaction:
        facts = materialize(build_loan_facts(**transaction.before.pick(*FACT_TABLES)))
        labelled = get_labelled_rows(facts, as_of)
        path = transaction.new_artifact(TRAINING_SET)
        header = write_training_set(labelled, Vocabulary.fit(labelled), path)
        transaction.replace(UNLABELLED, facts.filter(isnull("default_flag")))
        n_facts, n_labelled = facts.agg(F.count("*"), F.count("default_flag")).first()
    return {
        "n_rows": n_labelled,
        "n_columns": len(header),
        "n_unlabelled": n_facts - n_labelled,
    }


def train_and_evaluate(
    store: Store,
    settings: ForestSettings = ForestSettings(),
    test_size: float = 0.2,
    without: Collection[str] = (),
) -> dict[str, float]:
    """Replace the model with one fitted to the training file and return its hold-out metrics.

    The stratified hold-out is scored with the reloaded model, so the metrics describe the saved
    artifact. Its scores, per-class report and confusion matrix are stored alongside the model. List
    inputs such as ``gender`` in ``without`` to exclude them from the features.
    """
    with store.transaction() as transaction:
        path = transaction.before.artifact_path(TRAINING_SET)
        examples, columns = split_features_label(
            read_training_set(store.spark, path), without
        )
        _fit_and_test(transaction, materialize(examples), columns, settings, test_size)
    return transaction.marks[MODEL_METRICS]


def train_from_tables(
    store: Store,
    as_of: date,
    settings: ForestSettings = ForestSettings(),
    test_size: float = 0.2,
) -> dict[str, float]:
    """Train and evaluate without the training file, whose width grows with category cardinality.

    The facts are materialized once, as Parquet, and give the same model as ``train_and_evaluate``.
    """
    with store.transaction() as transaction:
        facts = build_loan_facts(**transaction.before.pick(*FACT_TABLES))
        examples, columns = build_training_examples(facts, as_of)
        _fit_and_test(
            transaction, examples.drop("loan_id"), columns, settings, test_size
        )
    return transaction.marks[MODEL_METRICS]


def train_from_file(
    store: Store,
    path: str,
    settings: ForestSettings = ForestSettings(),
    test_size: float = 0.2,
    without: Collection[str] = (),
) -> dict[str, float]:
    """Train and evaluate on any numeric CSV file with a 0/1 ``target``; no key column is required.

    Every other column is a feature, and duplicate records are kept. Each complete record is written
    to ``training_file_scores`` with its ``values``, its ``split`` and its score.
    """
    with store.transaction() as transaction:
        examples, columns = split_features_label(
            read_training_set(store.spark, path), without
        )
        examples = materialize(examples).withColumn(
            "values", vector_to_array(col("features"))
        )
        class_counts = count_by_class(examples, TARGET)
        holdout_counts = allocate_holdout_sizes(class_counts, test_size)
        if (
            sum(count > holdout_counts[label] for label, count in class_counts.items())
            < 2
        ):
            raise TrainingPreconditionError(
                f"the training records of {path} do not have both classes"
            )
        scores = _fit_and_test(transaction, examples, columns, settings, test_size)
        transaction.replace(FILE_SCORES, scores)
    return transaction.marks[MODEL_METRICS]


def _fit_and_test(
    transaction: Transaction,
    examples: DataFrame,
    columns: list[str],
    settings: ForestSettings,
    test_size: float,
) -> DataFrame:
    """Fit and save the model with its hold-out reports; return all examples, split and scored."""
    spark = examples.sparkSession
    class_counts = count_by_class(examples, TARGET)
    split_examples = stratified_split(
        examples, TARGET, KEY_COLUMN, test_size, settings.seed, class_counts
    )
    holdout_counts = allocate_holdout_sizes(class_counts, test_size)
    train_counts = {
        label: count - holdout_counts[label] for label, count in class_counts.items()
    }

    path = transaction.new_artifact(MODEL)
    model = train_forest(
        split_examples.filter("split = 'train'"),
        columns,
        [KEY_COLUMN],
        settings,
        train_counts,
    )
    save_model(spark, model, path)

    scores = load_model(spark, path).predict(split_examples.drop("class_test_rows"))
    transaction.marks[MODEL_METRICS] = {
        "n_train": sum(train_counts.values()),
        "n_test": sum(holdout_counts.values()),
        **_record_holdout(transaction, scores.filter("split = 'test'").drop("split")),
    }
    return scores


def _record_holdout(transaction: Transaction, scores: DataFrame) -> dict[str, float]:
    """Write the hold-out scores and reports, and return the summary metrics."""
    scores = materialize(scores)
    predictions = scores.withColumnsRenamed(
        {TARGET: "actual", "prediction_label": "predicted"}
    )
    transaction.replace(HOLDOUT_SCORES, scores)
    transaction.replace(HOLDOUT_REPORT, metrics.classification_report(predictions))
    transaction.replace(HOLDOUT_CONFUSION, metrics.confusion_matrix(predictions))
    return metrics.compute_summary_metrics(predictions).first().asDict()


def build_training_examples(
    facts: DataFrame, as_of: date
) -> tuple[DataFrame, list[str]]:
    """Return the complete training rows and the feature names, without writing a training file.

    The rows have key, ``loan_id``, ``target`` and ``features``, and are cheap to read repeatedly.
    """
    labelled = materialize(get_labelled_rows(facts, as_of))
    columns = Vocabulary.fit(labelled).column_names()
    examples = with_features(labelled.filter(has_required_features()), columns)
    return examples.select(KEY_COLUMN, "loan_id", TARGET, "features"), columns


def tune_forest(
    store: Store, as_of: date, settings: ForestSettings = ForestSettings()
) -> None:
    """Cross-validate tree depth, write ``depth_trials`` and save the best model, refit on all rows."""
    with store.transaction() as transaction:
        facts = build_loan_facts(**transaction.before.pick(*FACT_TABLES))
        examples, columns = build_training_examples(facts, as_of)
        trials = cross_validate_depths(examples, columns, settings=settings)
        best_trial = trials.filter("is_best").drop("is_best").first()
        model = train_forest(
            examples,
            columns,
            [KEY_COLUMN],
            replace(settings, max_depth=best_trial.max_depth),
        )
        save_model(store.spark, model, transaction.new_artifact(MODEL))
        transaction.replace(DEPTH_TRIALS, trials)
        transaction.marks[MODEL_METRICS] = best_trial.asDict()


def log_model_run(store: Store, name: str, version: str, run_date: datetime) -> str:
    """Register the current model and its metrics in ``model_runs`` and return the run ID.

    The ID is derived from the name, version and run date, so retries are idempotent.
    """
    with store.transaction() as transaction:
        model_path = transaction.before.artifact_path(MODEL)
        run_metrics = transaction.before.marks[MODEL_METRICS]
        return append_run(transaction, name, version, run_date, run_metrics, model_path)


def make_run_id(name: str, version: str, run_date: datetime) -> str:
    """Return a deterministic run ID that is stable across retries."""
    run_key = json.dumps([name, version, run_date.astimezone(UTC).isoformat()])
    return str(uuid5(NAMESPACE_OID, run_key))


def append_run(
    transaction: Transaction,
    name: str,
    version: str,
    run_date: datetime,
    run_metrics: dict,
    model_path: str,
) -> str:
    """Add a run with its metrics and model path to ``model_runs`` if absent, and return its ID."""
    run_id = make_run_id(name, version, run_date)
    run = (run_id, name, version, run_date, json.dumps(run_metrics), model_path)
    run_df = small_frame(transaction.before.store.spark, [run], MODEL_RUNS.struct)
    transaction.append_new("model_runs", run_df, "run_id")
    return run_id
