"""Write and compact the feature store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, json_object_keys, lit, size

from loanlens.functions.columns import surrogate_key
from loanlens.functions.dates import utc_midnight
from loanlens.functions.documents import to_json_object
from loanlens.integrity.constraints import conform_to_schema
from loanlens.modeling.encoding import feature, with_age
from loanlens.modeling.registry import get_latest_documents, read_snapshot
from loanlens.portfolio.facts import join_loans_to_customers
from loanlens.schema import FEATURE_STORE
from loanlens.sources.store import Store, Transaction

MODEL_INPUT_TYPES = {
    "principal_amount": "decimal(14,2)",
    "term_months": "int",
    "product_type": "string",
    "job": "string",
    "age": "int",
    "gender_numeric": "int",
}


def write_feature_snapshot(
    transaction: Transaction,
    loans: DataFrame,
    feature_columns: Sequence[str],
    snapshot_date: date,
) -> None:
    """Write features (one row per loan) as JSON documents, overwriting only that date partition."""
    documents = loans.select(
        surrogate_key("feature_store", col("loan_id"), lit(snapshot_date)).alias(
            "feature_id"
        ),
        "loan_id",
        lit(snapshot_date).alias("snapshot_date"),
        to_json_object(*feature_columns).alias("feature_json"),
    )
    conformed = conform_to_schema(documents, FEATURE_STORE, utc_midnight(snapshot_date))
    transaction.replace_partition("feature_store", snapshot_date, conformed)


def snapshot_model_inputs(store: Store, snapshot_date: date) -> None:
    """Snapshot the default model's inputs for every loan whose account and customer exist."""
    with store.transaction() as transaction:
        loans = join_loans_to_customers(
            **transaction.before.pick("loans", "accounts", "customers")
        )
        inputs = with_age(loans, snapshot_date).withColumn(
            "gender_numeric", feature("gender_numeric")
        )
        write_feature_snapshot(
            transaction, inputs, list(MODEL_INPUT_TYPES), snapshot_date
        )


def stored_model_inputs(store: Store, snapshot_date: date) -> DataFrame:
    """Read the output of ``snapshot_model_inputs``, with each document's ``n_fields``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MODEL_INPUT_TYPES.items()
    )
    documents = read_snapshot(store["feature_store"], snapshot_date)
    parsed = documents.withColumn("inputs", from_json("feature_json", schema))
    n_fields = size(json_object_keys("feature_json")).alias("n_fields")
    return parsed.select("loan_id", "feature_id", "snapshot_date", "inputs.*", n_fields)


def compact_feature_store(store: Store) -> DataFrame:
    """Deduplicate the feature store, keeping the latest document per loan and date.

    Returns the written rows with the ``n_versions`` that each loan and date had before compaction.
    """
    with store.transaction() as transaction:
        latest = get_latest_documents(transaction.before["feature_store"])
        transaction.replace("feature_store", latest.select(*FEATURE_STORE.columns))
    version_counts = latest.select("loan_id", "snapshot_date", "n_versions")
    return store["feature_store"].join(version_counts, ["loan_id", "snapshot_date"])
