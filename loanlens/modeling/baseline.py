"""Class-balanced logistic regression, used as an interpretable baseline for the random forest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanlens.modeling.encoding import TARGET
from loanlens.operators.sampling import (
    compute_balanced_weights,
    count_by_class,
    lookup_by_class,
)


def fit_logistic_baseline(examples: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit to convergence and add each example's ``probability_default``.

    The model minimises the weighted mean log loss on standardised features plus ``penalty`` times
    the sum of squared coefficients. There are no rows unless both classes occur. ``examples`` is
    read several times and should be materialized.
    """
    class_counts = count_by_class(examples, TARGET)
    if len(class_counts) < 2:
        return (
            examples.limit(0)
            .withColumn("probability_default", lit(0.0))
            .drop("features")
        )
    scaler = _fit_std_scaler(examples, sum(class_counts.values()))

    # Identical examples contribute the same loss term, so deduplicate them and weight by count.
    weight = col("count") * lookup_by_class(
        TARGET, compute_balanced_weights(class_counts)
    )
    distinct_examples = examples.groupBy("features", TARGET).count()
    model = LogisticRegression(
        featuresCol="scaled",
        labelCol=TARGET,
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=1_000,
        tol=1e-14,
    ).fit(scaler.transform(distinct_examples).withColumn("weight", weight))

    passthrough_cols = [name for name in examples.columns if name != "features"]
    scored = model.transform(scaler.transform(examples))
    return scored.select(
        *passthrough_cols,
        vector_to_array(col("probability"))[1].alias("probability_default"),
    )


def _fit_std_scaler(examples: DataFrame, n_rows: int) -> ElementwiseProduct:
    """Fit a scaler that divides ``features`` by their population standard deviation.

    Constant features become 0. Features are not centred, which keeps them sparse; the unpenalised
    intercept absorbs the means.
    """
    variances = examples.agg(Summarizer.variance(col("features"))).first()[0]
    scales = [
        (variance * (n_rows - 1) / n_rows) ** -0.5 if variance else 0.0
        for variance in variances
    ]
    return ElementwiseProduct(
        scalingVec=scales, inputCol="features", outputCol="scaled"
    )
