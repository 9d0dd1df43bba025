"""Parse six typed inputs from JSON scoring requests and check the application form's limits.

Apart from deduplication, every transformation here is a projection, so batch and streaming jobs
share the same code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, rint, when

from loanlens.functions.columns import concat_matching_names, count_true, evaluate_once
from loanlens.functions.documents import as_number, as_string, parse_json_object
from loanlens.operators.copies import deduplicate_by_key
from loanlens.schema import GENDERS

INPUT_COLUMNS = (
    "principal_amount",
    "term_months",
    "age",
    "gender",
    "job",
    "product_type",
)

# Values allowed by the application form: inclusive numeric ranges and categorical choices.
FORM_RANGES = {
    "principal_amount": (250, 20_000),
    "term_months": (4, 72),
    "age": (18, 75),
}
FORM_CHOICES = {
    "gender": GENDERS,
    "job": ("skilled", "unskilled", "management-self-employed"),
    "product_type": (
        "car",
        "radio/TV",
        "furniture/equipment",
        "education",
        "business",
        "other",
    ),
}


def validate_requests(raw_requests: DataFrame) -> DataFrame:
    """Deduplicate and parse requests, adding ``INPUT_COLUMNS``, ``errors`` and ``is_valid``.

    Numbers may be quoted, and term and age must be integers. Invalid inputs are set to null and
    listed in ``errors``, which is ``body`` if the message is not a JSON object. The raw body is
    kept only for invalid requests, for debugging.
    """
    message = col("message")
    inputs = {name: as_number(message[name], allow_quoted=True) for name in FORM_RANGES}
    inputs |= {name: as_string(message[name]) for name in FORM_CHOICES}
    invalid_inputs = concat_matching_names(
        {name: isnull(name) for name in INPUT_COLUMNS}
    )
    return (
        deduplicate_by_key(raw_requests, "request_id")
        .withColumn(
            "message", evaluate_once(parse_json_object(col("body"), INPUT_COLUMNS))
        )
        .withColumns(inputs)
        .withColumns(
            {name: _try_cast_exact_int(col(name)) for name in ("term_months", "age")}
        )
        .withColumn("errors", when(message.isNull(), "body").otherwise(invalid_inputs))
        .withColumn("is_valid", col("errors") == "")
        .withColumn("body", when(~col("is_valid"), col("body")))
        .drop("message")
    )


def get_valid_requests(raw_requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and ``INPUT_COLUMNS`` for each distinct valid request."""
    return (
        validate_requests(raw_requests)
        .filter("is_valid")
        .select("request_id", *INPUT_COLUMNS)
    )


def check_request_domain(
    requests: DataFrame,
    ranges: Mapping[str, tuple[float, float]] = FORM_RANGES,
    choices: Mapping[str, Sequence[str]] = FORM_CHOICES,
) -> DataFrame:
    """List inputs outside the form's limits in ``warnings`` and count them in ``n_warnings``."""
    violations = {name: ~col(name).between(*bounds) for name, bounds in ranges.items()}
    violations |= {name: ~col(name).isin(*allowed) for name, allowed in choices.items()}
    return requests.withColumns(
        {
            "warnings": concat_matching_names(violations),
            "n_warnings": count_true(violations.values()),
        }
    )


def _try_cast_exact_int(number: Column) -> Column:
    return when(number == rint(number), number.try_cast("int"))
