"""Queries over the feature store, the model run table and the prediction log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from loanlens.functions.columns import count_true, evaluate_once
from loanlens.functions.credit import percentage, verdict
from loanlens.functions.documents import as_number, parse_json_object
from loanlens.operators.ordered import get_latest_per_group
from loanlens.operators.projection import align_columns


def read_snapshot(
    table: DataFrame,
    snapshot_date: date,
    loans: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Read one date of the feature store or prediction log, optionally filtered by loans or run.

    Both tables are stored partitioned by date, so partition pruning skips all other dates.
    """
    snapshot = table.filter(col("snapshot_date") == snapshot_date)
    if run_id is not None:
        snapshot = snapshot.filter(col("run_id") == run_id)
    return snapshot if loans is None else snapshot.join(loans, "loan_id", "left_semi")


def parse_stored_features(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse feature documents and align them to a model's columns.

    Values that are missing or not JSON numbers are filled with 0 and counted in ``n_filled``.
    """
    documents = snapshot.withColumn(
        "document", evaluate_once(parse_json_object(col("feature_json"), columns))
    )
    features = {name: as_number(col("document")[name]) for name in columns}
    n_filled = count_true(value.isNull() for value in features.values())
    parsed = documents.select(
        "feature_id",
        "loan_id",
        n_filled.alias("n_filled"),
        *[value.alias(name) for name, value in features.items()],
    )
    return align_columns(parsed, ["feature_id", "loan_id", *columns, "n_filled"])


def get_latest_documents(feature_store: DataFrame) -> DataFrame:
    """Return the latest row per loan and date, with the version count in ``n_versions``."""
    n_versions = count("*").alias("n_versions")
    return get_latest_per_group(
        feature_store,
        ["loan_id", "snapshot_date"],
        ["created_at", "feature_id"],
        n_versions,
    )


def get_runs_with_predictions(
    model_runs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the runs with at least one logged prediction, newest first."""
    logged_runs = model_runs.join(predictions.select("run_id").distinct(), "run_id")
    return logged_runs.orderBy(desc("run_date"), desc("run_id"))


def get_latest_run_predictions(
    model_runs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return predictions from the latest run that has any, with run metadata and verdicts.

    The run is collected first so its ID can be pushed down to the log scan as a literal filter.
    """
    accuracy = as_number(parse_json_object(col("metrics"), ["accuracy"])["accuracy"])
    runs = get_runs_with_predictions(model_runs, predictions).select(
        "run_id", "model_name", "model_version", accuracy.alias("run_accuracy")
    )
    latest_run = runs.first() or dict.fromkeys(runs.columns)
    return predictions.filter(col("run_id") == lit(latest_run["run_id"])).select(
        "prediction_id",
        *[
            lit(latest_run[name]).cast(data_type).alias(name)
            for name, data_type in runs.dtypes
        ],
        "loan_id",
        "snapshot_date",
        percentage(col("probability"))
        .cast("decimal(6,2)")
        .alias("probability_percent"),
        verdict(col("predicted_label")).alias("verdict"),
    )
