"""Feature encoding for loan applicants.

Training and scoring only need to share the ordered list of column names. A name such as
``job_retired`` determines how the column is computed, so both encode an applicant identically.

Jobs and products are free text with unbounded cardinality. Each row is encoded from the indices of
its own two levels, so query plans never need an expression or a column per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    repeat,
    struct,
    when,
)

from loanlens.errors import InputError
from loanlens.functions.columns import count_true, row_weight
from loanlens.functions.credit import age_from_birth_date, encode_gender, flag_to_int
from loanlens.operators.joins import lookup
from loanlens.operators.ordered import with_row_number
from loanlens.operators.projection import union_by_name
from loanlens.portfolio.facts import filter_labelled
from loanlens.sources.literals import small_frame

TARGET = "target"
NUMERIC_FEATURES = ("principal_amount", "term_months", "age", "gender_numeric")
CATEGORICAL_INPUTS = ("job", "product_type")


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of categorical levels and the number of one-hot indicators they produce.

    ``levels`` has columns ``source_field``, ``level``, ``n_facts`` and ``indicator``. ``indicator``
    is a zero-based index ordered by input and code point. It is null for each input's first level,
    which is the reference category.
    """

    levels: DataFrame
    n_indicators: int

    @classmethod
    def fit(cls, df: DataFrame, weight: str | None = None) -> Vocabulary:
        """Build a vocabulary of the non-null levels in a single pass over ``df``."""
        input_map = map_from_arrays(
            lit(list(CATEGORICAL_INPUTS)), array(*CATEGORICAL_INPUTS)
        )
        key_cols = ["source_field", "level"]
        values = df.select(
            explode(input_map).alias(*key_cols), row_weight(weight).alias("n")
        ).dropna()
        level_counts = values.groupBy(*key_cols).agg(F.sum("n").alias("n_facts"))
        numbered = with_row_number(level_counts, key_cols, "number")
        row_number = col("number")
        input_stats = (
            numbered.groupBy("source_field")
            .agg(F.min(row_number), count("*"))
            .collect()
        )
        reference_rows = [first_row for _, first_row, _ in input_stats]
        indicator = when(
            ~row_number.isin(reference_rows),
            row_number - 1 - count_true(row_number > n for n in reference_rows),
        )
        levels = numbered.select(
            *level_counts.columns, indicator.cast("int").alias("indicator")
        )
        return cls(levels, sum(n_levels - 1 for _, _, n_levels in input_stats))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by ``save``."""
        levels = spark.read.parquet(path)
        return cls(levels, levels.dropna().count())

    def save(self, path: str) -> None:
        """Write the levels as Parquet to a new directory."""
        self.levels.write.parquet(path)

    def describe(self) -> DataFrame:
        """List each feature's ``position``, plus the source field, level and count of indicators."""
        numeric_features = list(enumerate(NUMERIC_FEATURES))
        indicators = self.levels.dropna().select(
            (col("indicator") + len(numeric_features)).alias("position"),
            concat_ws("_", "source_field", "level").alias("column_name"),
            *self.levels.drop("indicator").columns,
        )
        spark = self.levels.sparkSession
        return union_by_name(
            small_frame(spark, numeric_features, "position int, column_name string"),
            indicators,
        )

    def column_names(self) -> list[str]:
        """Collect the ordered feature names to the driver, for a file header or a model."""
        return [row.column_name for row in sorted(self.describe().collect())]


def with_age(facts: DataFrame, as_of: date) -> DataFrame:
    """Derive ``age`` from ``birth_date`` for stored facts or loans; requests supply it directly."""
    return facts.withColumn("age", age_from_birth_date(col("birth_date"), as_of))


def get_labelled_rows(facts: DataFrame, as_of: date) -> DataFrame:
    """Return the facts with a known outcome, adding ``age`` and ``target``."""
    return with_age(filter_labelled(facts), as_of).withColumn(
        TARGET, flag_to_int(col("default_flag"))
    )


def has_required_features() -> Column:
    """Check that a row has the numeric inputs required for training and scoring."""
    return isnotnull("principal_amount") & isnotnull("term_months") & isnotnull("age")


def input_of(column: str) -> str:
    """Return the name of the input column that a feature is derived from."""
    if column == "gender_numeric":
        return "gender"
    return next(
        (name for name in CATEGORICAL_INPUTS if column.startswith(f"{name}_")), column
    )


def feature(column: str) -> Column:
    """Return the expression that computes the named numeric feature from an applicant's inputs."""
    return encode_gender(col("gender")) if column == "gender_numeric" else col(column)


def with_features(applicants: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the given columns, in order, into a sparse ``features`` vector."""
    if missing_inputs := set(map(input_of, columns)).difference(applicants.columns):
        raise InputError(
            f"the model reads '{min(missing_inputs)}', which these rows do not have"
        )
    indicator_cols = [name for name in columns if input_of(name) in CATEGORICAL_INPUTS]
    numeric_cols = [
        name for name in columns if input_of(name) not in CATEGORICAL_INPUTS
    ]
    assembler_cols = [f"_{name}" for name in numeric_cols]
    df = applicants.select(
        "*", *[feature(name).alias(f"_{name}") for name in numeric_cols]
    )
    if indicator_cols:
        inputs = sorted(set(map(input_of, indicator_cols)))
        tokens = array_compact(
            array(*[concat(lit(f"{name}_"), name) for name in inputs])
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            indicator_cols, "_names", "_indicators"
        )
        df = vectorizer.transform(df.withColumn("_names", tokens))
        assembler_cols = [*assembler_cols, "_indicators"]
    df = VectorAssembler(inputCols=assembler_cols, outputCol="features").transform(df)

    index_by_name = {
        name: index for index, name in enumerate([*numeric_cols, *indicator_cols])
    }
    if list(index_by_name) != list(columns):
        indices = [index_by_name[name] for name in columns]
        slicer = VectorSlicer(
            inputCol="_assembled", outputCol="features", indices=indices
        )
        df = slicer.transform(df.withColumnRenamed("features", "_assembled"))
    return df.select(*applicants.columns, "features")


def one_hot_encode(
    df: DataFrame, vocabulary: Vocabulary, separator: str = ""
) -> DataFrame:
    """Replace the categorical inputs with ``indicators``, a one-hot string of 0s and 1s.

    Each digit is prefixed with ``separator``. Null and unseen values are encoded as all zeros and
    counted in ``n_unseen``.
    """
    for name in CATEGORICAL_INPUTS:
        input_levels = vocabulary.levels.filter(col("source_field") == name)
        level_lookup = input_levels.select(
            col("level").alias(name), struct("indicator").alias(f"_{name}")
        )
        df = lookup(df, level_lookup, [name], "left")
    lookup_cols = [f"_{name}" for name in CATEGORICAL_INPUTS]
    # Emit a run of zeros followed by a 1 for each input, then pad with trailing zeros.
    segments, n_written = [], lit(0)
    for indicator in (col(name)["indicator"] for name in lookup_cols):
        zeros = repeat(lit(f"{separator}0"), indicator - n_written)
        segments.append(concat(zeros, lit(f"{separator}1")))
        n_written = coalesce(indicator + 1, n_written)
    segments.append(repeat(lit(f"{separator}0"), vocabulary.n_indicators - n_written))
    encoded_cols = {
        "indicators": concat_ws("", *segments),
        "n_unseen": count_true(map(isnull, lookup_cols)),
    }
    return df.withColumns(encoded_cols).drop(*CATEGORICAL_INPUTS, *lookup_cols)


def select_training_columns(
    df: DataFrame, vocabulary: Vocabulary, key_col: str
) -> DataFrame:
    """Format ``get_labelled_rows`` output for training: key, numeric features, target, indicators."""
    numeric_cols = [feature(name).alias(name) for name in NUMERIC_FEATURES]
    return one_hot_encode(df, vocabulary, separator=",").select(
        key_col, *numeric_cols, TARGET, "indicators"
    )


def encode_requests(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode valid requests as model features, with the indicators as a single string of digits.

    ``n_unseen`` counts the categorical inputs whose value did not occur in training.
    """
    numeric_cols = [feature(name).alias(name) for name in NUMERIC_FEATURES]
    return one_hot_encode(requests, vocabulary).select(
        "request_id", *numeric_cols, "indicators", "n_unseen"
    )
