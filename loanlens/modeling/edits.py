"""What-if scoring of proposed loan or borrower edits, each in isolation and without persisting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit, map_keys, size, struct, when

from loanlens.functions.credit import verdict
from loanlens.integrity import changes, merging
from loanlens.integrity.changes import UPDATE, names
from loanlens.modeling.encoding import has_required_features, with_age
from loanlens.modeling.forest import DefaultModel, spread_for_scoring
from loanlens.modeling.requests import INPUT_COLUMNS
from loanlens.operators.joins import plan_hot_key_slices, spread_over_grid
from loanlens.operators.projection import union_by_name
from loanlens.schema import CUSTOMERS, LOANS, Table
from loanlens.sources.scratch import materialize

# Source columns of the model's inputs, by table.
EDITABLE_COLUMNS = {
    LOANS: ("principal_amount", "term_months", "product_type"),
    CUSTOMERS: ("birth_date", "gender", "job"),
}
# Nullable in the schema, but required to score a loan.
_REQUIRED_COLUMNS = ("term_months", "birth_date")


def extract_proposed_edits(
    change_feed: DataFrame, loan_book: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per update that sets a model input and per loan affected by that update.

    ``loan_book`` holds loans joined to their customers; loans that cannot be scored are ignored.
    Each row has the ``stored`` and ``edited`` versions of the loan, and any validation ``errors``
    that prevent the edit from being scored.
    """
    loan_book = materialize(with_age(loan_book, as_of).filter(has_required_features()))
    return union_by_name(
        *[
            _extract_table_edits(change_feed, loan_book, table)
            for table in EDITABLE_COLUMNS
        ]
    )


def score_edits(model: DefaultModel, edits: DataFrame, as_of: date) -> DataFrame:
    """Score the valid edits from ``extract_proposed_edits``.

    Returns the edited inputs, the default probabilities before and after, and the new verdict.
    """
    df = spread_for_scoring(edits.filter(size("errors") == 0))
    passthrough_cols = ["change_id", "loan_id", "edited"]
    for version, score_col in (
        ("stored", "probability_before"),
        ("edited", "probability_after"),
    ):
        scored = model.score(
            with_age(df.select(*passthrough_cols, f"{version}.*"), as_of)
        )
        df = scored.withColumnRenamed("probability_default", score_col)
        passthrough_cols = [*passthrough_cols, score_col]
    return df.select(
        "change_id",
        "loan_id",
        *INPUT_COLUMNS,
        "probability_before",
        "probability_after",
        verdict(col("prediction_label") == 1).alias("verdict"),
    )


def _extract_table_edits(
    change_feed: DataFrame, loan_book: DataFrame, table: Table
) -> DataFrame:
    editable_cols = EDITABLE_COLUMNS[table]
    violations = F.filter(
        changes.change_violations([table.name]),
        lambda v: v["column_name"].isin(*editable_cols),
    )
    null_checks = {
        name: when(names(name) & changes.payload_value(name).isNull(), "null")
        for name in _REQUIRED_COLUMNS
        if name in editable_cols
    }
    values = {
        name: merging.typed_payload_value(table.field(name)) for name in editable_cols
    }
    assignments = [
        merging.assignment(values[name], names(name)).alias(name)
        for name in editable_cols
    ]
    updates = changes.parse_changes(change_feed.distinct(), [table.name], [UPDATE])
    edits = materialize(
        updates.filter(
            arrays_overlap(map_keys("fields"), lit(list(editable_cols)))
        ).select(
            "change_id",
            col("row_key").alias(table.key),
            struct(*assignments).alias("proposed"),
            changes.rejection_reasons(violations, **null_checks).alias("errors"),
        )
    )
    # Salt hot keys on both sides of the join: one customer may have many edits and many loans.
    edits, loans = spread_over_grid(
        edits, loan_book, table.key, plan_hot_key_slices(edits, loan_book, table.key)
    )
    stored = edited = struct(
        *[name for columns in EDITABLE_COLUMNS.values() for name in columns]
    )
    for name in editable_cols:
        assignment = col("proposed")[name]
        value = when(assignment.isNull(), col(name)).otherwise(assignment["value"])
        edited = edited.withField(name, value)
    return edits.join(loans, [table.key, "_cell"]).select(
        "change_id", "loan_id", "errors", stored.alias("stored"), edited.alias("edited")
    )
