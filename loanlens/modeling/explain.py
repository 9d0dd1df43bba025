"""Feature contributions and what-if analysis for applicant scores."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from loanlens.errors import InputError
from loanlens.functions.documents import to_json_object
from loanlens.modeling.encoding import input_of
from loanlens.modeling.forest import DefaultModel, load_model, spread_for_scoring
from loanlens.modeling.requests import INPUT_COLUMNS
from loanlens.sources.scratch import materialize

# Each scenario resets one input to its default value on the application form.
FORM_SCENARIOS = {
    "unchanged": {},
    "amount_5000": {"principal_amount": 5000.0},
    "term_24": {"term_months": 24},
    "job_skilled": {"job": "skilled"},
    "product_car": {"product_type": "car"},
}

_VALUE_TYPES = dict.fromkeys(INPUT_COLUMNS, (str,)) | {
    "principal_amount": (int, float),
    "term_months": (int,),
    "age": (int,),
}


def what_if(
    model: DefaultModel,
    applicants: DataFrame,
    scenarios: Mapping[str, Mapping[str, object]] = FORM_SCENARIOS,
) -> DataFrame:
    """Score each applicant under each ``scenario`` and compare with their baseline score.

    The baseline is computed once and reused when a scenario leaves the inputs unchanged.
    """
    baseline_cols = {
        "probability_default": "own_probability",
        "prediction_label": "own_label",
    }
    baseline = materialize(
        model.score(spread_for_scoring(applicants)).withColumnsRenamed(baseline_cols)
    )
    variants = baseline.withColumn("own_inputs", struct(*INPUT_COLUMNS))
    variants = variants.withColumn("scenario", explode(lit(list(scenarios))))
    for scenario, inputs in scenarios.items():
        applies = col("scenario") == scenario
        variants = variants.withColumns(
            {
                name: when(applies, value).otherwise(col(name))
                for name, value in inputs.items()
            }
        )
    is_unchanged = struct(*INPUT_COLUMNS) == col("own_inputs")
    unchanged = variants.filter(is_unchanged).withColumns(
        {name: col(source) for name, source in baseline_cols.items()}
    )
    differences = {
        "probability_change": col("probability_default") - col("own_probability"),
        "label_changed": col("prediction_label") != col("own_label"),
    }
    scored = model.score(variants.filter(~is_unchanged)).unionByName(unchanged)
    return scored.withColumns(differences).drop("own_inputs", *baseline_cols.values())


def validate_scenarios(scenarios: object) -> None:
    """Raise ``InputError`` unless ``scenarios`` maps names to correctly typed input overrides."""
    if not scenarios or not isinstance(scenarios, Mapping):
        raise InputError("give at least one scenario, as {name: {input: value}}")
    for scenario, inputs in scenarios.items():
        if not isinstance(inputs, Mapping):
            raise InputError(f"scenario '{scenario}' must map inputs to values")
        for name, value in inputs.items():
            if type(value) not in _VALUE_TYPES.get(name, ()):
                raise InputError(
                    f"scenario '{scenario}' cannot set '{name}' to {value!r}"
                )


def explain_scores(applicants: DataFrame, model_path: str) -> DataFrame:
    """Score applicants with a saved model and attribute each score to the six inputs.

    Along a tree's decision path, each change in the node default rate is attributed to the split
    feature, so ``base_value`` plus the ``contributions`` equals the score. ``contributions`` is an
    array of (``feature``, ``value``) structs, sorted by descending absolute value.

    Contributions depend only on the leaf, so the forest predicts leaf indices in the JVM and Python
    only sums rows of a lookup table that scales with the model size.
    """
    spark = applicants.sparkSession
    model = load_model(spark, model_path)
    base_value, leaf_offsets, leaf_contributions = _compute_leaf_contributions(
        spark, model, model_path
    )

    @arrow_udf("array<double>")
    def sum_contributions(leaves: pa.Array) -> pa.Array:
        rows = leaves.flatten().to_numpy().reshape(-1, len(leaf_offsets)) + leaf_offsets
        totals = sum(leaf_contributions[tree_rows] for tree_rows in rows.T)
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * totals.shape[1], totals.ravel()
        )

    def to_sortable_struct(value: Column, position: Column) -> Column:
        name = get(lit(list(INPUT_COLUMNS)), position)
        return struct(
            -F.abs(value), position, name.alias("feature"), value.alias("value")
        )

    model.forest.setLeafCol("leaves")
    leaves = vector_to_array(col("leaves")).cast("array<int>")
    scored = model.score(spread_for_scoring(applicants)).withColumn(
        "credits", sum_contributions(leaves)
    )
    contributions = transform(
        sort_array(transform("credits", to_sortable_struct)),
        lambda entry: struct(
            entry["feature"].alias("feature"), entry["value"].alias("value")
        ),
    )
    explained = scored.withColumns(
        {"base_value": lit(base_value), "contributions": contributions}
    )
    return explained.drop("leaves", "credits")


def build_explanation_json(n_features: int = 3) -> Column:
    """Serialize the top ``contributions`` in the prediction log's ``explain_json`` format."""
    return to_json_object(F.slice("contributions", 1, n_features).alias("top"))


def _compute_leaf_contributions(
    spark: SparkSession, model: DefaultModel, model_path: str
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean root default rate, per-tree row offsets and per-leaf contribution matrix.

    Saved nodes are numbered in preorder, which matches the order of the forest's leaf indices.
    """
    nodes = (
        spark.read.parquet(f"{model_path}/forest/data")
        .selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild",
            "nodeData.rightChild",
            "nodeData.split.featureIndex",
            "try_divide(nodeData.impurityStats[1],"
            " nodeData.impurityStats[0] + nodeData.impurityStats[1]) AS share",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    _, ids, left, right, split_features, rates = (
        column.to_numpy() for column in nodes.columns
    )
    input_index = [INPUT_COLUMNS.index(input_of(name)) for name in model.columns]
    is_root, is_leaf = ids == 0, left < 0

    contributions = np.zeros((len(ids), len(INPUT_COLUMNS)))
    for node in np.flatnonzero(~is_leaf):
        root = node - ids[node]
        for child in (root + left[node], root + right[node]):
            contributions[child] = contributions[node]
            contributions[child, input_index[split_features[node]]] += (
                rates[child] - rates[node]
            )

    # A tree with an empty bootstrap sample has no default rate and is excluded from the average.
    root_rates = rates[is_root & ~np.isnan(rates)]
    leaf_offsets = (np.cumsum(is_leaf) - is_leaf)[is_root]
    return (
        float(root_rates.mean()),
        leaf_offsets,
        contributions[is_leaf] / len(root_rates),
    )
