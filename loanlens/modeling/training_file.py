"""Read and write training files: wide CSVs with a header that pass features between jobs or tools.

A file can have thousands of columns, so each record is handled as one line of text rather than one
Spark column per cell. Cells are numeric and keys are percent-encoded, so records have no embedded
commas or line breaks. Unlike general CSV, this makes large files splittable across tasks.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    isnotnull,
    lit,
    locate,
    lower,
    monotonically_increasing_id,
    nanvl,
    raise_error,
    replace,
    size,
    transform,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from loanlens.errors import InputError
from loanlens.functions.columns import evaluate_once
from loanlens.functions.parsing import null_if_missing
from loanlens.modeling.encoding import (
    NUMERIC_FEATURES,
    TARGET,
    Vocabulary,
    input_of,
    select_training_columns,
)
from loanlens.operators.joins import lookup
from loanlens.sources.files import FileSystem
from loanlens.sources.literals import small_frame

KEY_COLUMN = "delinquency_id"

_LEADING_COLUMNS = (KEY_COLUMN, *NUMERIC_FEATURES, TARGET)
# The lower 33 bits of monotonically_increasing_id hold the row number within a partition.
_ROWS_PER_PARTITION = 1 << 33
# Treat a header quote as unterminated if it is still open after this many characters.
_MAX_HEADER_LENGTH = 1 << 26


@dataclass(frozen=True)
class TrainingSet:
    """A training file's exact column names and its unparsed ``records`` in a ``line`` column."""

    columns: list[str]
    records: DataFrame


def write_training_set(df: DataFrame, vocabulary: Vocabulary, path: str) -> list[str]:
    """Write the output of ``get_labelled_rows`` to a new directory and return the column names.

    Each file starts with the header.
    """
    header = [*_LEADING_COLUMNS, *vocabulary.column_names()[len(NUMERIC_FEATURES) :]]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(header)
    header_text = buffer.getvalue().removesuffix("\r\n") + "\n"

    numbers = [
        coalesce(col(name).cast("string"), lit("")) for name in _LEADING_COLUMNS[1:]
    ]
    is_first = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    line = concat(
        when(is_first, header_text).otherwise(""),
        concat_ws(",", url_encode(KEY_COLUMN), *numbers),
        "indicators",
    )
    lines = select_training_columns(df, vocabulary, KEY_COLUMN).select(
        line.alias("line")
    )
    lines.write.option("maxRecordsPerFile", 0).text(path)
    # Write a header-only file so an empty training set retains its schema.
    FileSystem(df.sparkSession.sparkContext, path).create_text(
        f"{path}/header.csv", header_text
    )
    return header


def read_training_set(spark: SparkSession, path: str) -> TrainingSet:
    """Read a file or a directory of files with the same header. Requires a ``target`` column."""
    lines = spark.read.text(path, lineSep="\n")
    header_lines = _take_header_lines(lines.filter("_metadata.file_block_start = 0"))
    columns = next(csv.reader(f"{line}\n" for line in header_lines), [])
    if TARGET not in columns:
        raise InputError(f"the training file at {path} has no '{TARGET}' column")
    records = lines.filter(~col("value").isin(*header_lines, "", "\r"))
    return TrainingSet(columns, records.toDF("line"))


def split_features_label(
    training_set: TrainingSet, excluded_inputs: Collection[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Return complete records as key, ``target`` and ``features``, plus the ordered feature names.

    All other columns are features unless derived from ``excluded_inputs``. True and false parse as
    1 and 0; any other cell that is neither numeric nor missing fails the job. Missing keys are
    generated from row positions, so materialize the result before reading it more than once.
    """
    columns = training_set.columns
    excluded = (KEY_COLUMN, TARGET, *excluded_inputs)
    feature_names = [name for name in columns if input_of(name) not in excluded]
    if not feature_names:
        raise InputError("the training set has no features")
    excluded_indices = [
        i for i, name in enumerate(columns) if input_of(name) in excluded
    ]

    cells = col("cells")
    split = F.split(replace("line", lit('"')), ",")
    length_check = assert_true(
        size(cells) == len(columns), "a record does not match the header"
    )
    key = (
        try_url_decode(cells[columns.index(KEY_COLUMN)])
        if KEY_COLUMN in columns
        else lit(None)
    )
    values = transform(
        F.filter(cells, lambda _, i: ~i.isin(excluded_indices)), _parse_number
    )
    parsed = (
        training_set.records.select(evaluate_once(split).alias("cells"))
        .filter(length_check.isNull())
        .withColumn(
            KEY_COLUMN, coalesce(key, monotonically_increasing_id().cast("string"))
        )
        .withColumn(TARGET, _parse_number(cells[columns.index(TARGET)]))
        .select(KEY_COLUMN, TARGET, evaluate_once(values).alias("values"))
    )
    complete = parsed.filter(isnotnull(TARGET) & forall("values", isnotnull))
    target_error = raise_error(f"a {TARGET} is neither 0 nor 1")
    target = when(col(TARGET).isin(0, 1), col(TARGET).cast("int")).otherwise(
        target_error
    )
    features = array_to_vector(col("values")).alias("features")
    return complete.select(KEY_COLUMN, target.alias(TARGET), features), feature_names


def collapse_indicator_columns(training_set: TrainingSet) -> DataFrame:
    """Convert the output of ``write_training_set`` to a fixed, data-independent schema.

    One-hot indicators are collapsed into a bit string, alongside the names of those that are set.
    """
    indicators = training_set.columns[len(_LEADING_COLUMNS) :]
    n_jobs = sum(input_of(name) == "job" for name in indicators)
    cells = F.split("line", ",", len(_LEADING_COLUMNS) + 1)
    indicator_csv = coalesce(get("cells", len(_LEADING_COLUMNS)), lit(""))
    types = ["decimal(14,2)", *["int"] * len(NUMERIC_FEATURES)]
    df = training_set.records.select(cells.alias("cells")).select(
        url_decode(get("cells", 0)).alias(KEY_COLUMN),
        *[
            get("cells", i).try_cast(data_type).alias(_LEADING_COLUMNS[i])
            for i, data_type in enumerate(types, start=1)
        ],
        replace(indicator_csv, lit(",")).alias("digits"),
    )
    indexed_names = list(enumerate(indicators, start=1))
    first_set_bit = locate("1", "digits")
    for name, position in (
        ("job_column", when(first_set_bit <= n_jobs, first_set_bit)),
        ("product_column", locate("1", "digits", n_jobs + 1)),
    ):
        name_lookup = small_frame(
            df.sparkSession, indexed_names, f"digit int, {name} string"
        )
        df = lookup(
            df.withColumn("digit", position), name_lookup, ["digit"], "left"
        ).drop("digit")
    return df.withColumn("indicators", col("digits")).drop("digits")


def _take_header_lines(lines: DataFrame) -> list[str]:
    """Collect the header, which spans multiple lines if a quoted name contains a line break."""
    n_lines = 1
    while True:
        first_lines = [row.value for row in lines.head(n_lines)]
        for end, n_quotes in enumerate(
            accumulate(line.count('"') for line in first_lines), start=1
        ):
            if n_quotes % 2 == 0:
                return first_lines[:end]
        if (
            len(first_lines) < n_lines
            or sum(map(len, first_lines)) > _MAX_HEADER_LENGTH
        ):
            return []
        n_lines *= 8


def _parse_number(cell: Column) -> Column:
    trimmed = btrim(cell, lit(" \r"))
    flag = when(lower(trimmed) == "true", 1.0).when(lower(trimmed) == "false", 0.0)
    number = coalesce(
        cell.try_cast("double"), flag, null_if_missing(trimmed).cast("double")
    )
    return nanvl(number, lit(None).cast("double"))
