"""Test column expressions against hand-computed values and JSON parsers against ``json``."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from uuid import UUID

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, map_keys, sort_array, struct, try_element_at

from loanlens.functions import credit, dates, documents, parsing
from loanlens.functions.columns import surrogate_key
from loanlens.schema import DELINQUENCIES, LOANS
from tests.builders import AS_OF


@pytest.fixture
def apply(frame):
    """``apply(function, values, type)`` maps a column function over Python values."""

    def run(function, values, data_type="string"):
        df = frame([(value,) for value in values], f"value {data_type}")
        return df.select(function(col("value"))).toArrow().column(0).to_pylist()

    return run


def test_age_conversions_use_year_only(apply):
    birth_dates = apply(
        lambda age: credit.birth_date_from_age(age, AS_OF), [30, None], "int"
    )
    assert birth_dates == [date(1995, 1, 1), None]
    ages = apply(
        lambda day: credit.age_from_birth_date(day, AS_OF), [date(1995, 12, 31)], "date"
    )
    assert ages == [30]


def test_risk_and_gender_encoding_require_exact_match(apply):
    assert apply(credit.risk_to_flag, ["Risk", "No Risk", "risk", None]) == [
        True,
        False,
        None,
        None,
    ]
    assert apply(credit.encode_gender, ["male", "Male", "other", None]) == [1, 0, 0, 0]


def test_flag_conversions_preserve_nulls(apply):
    flags = [True, False, None]
    assert apply(credit.flag_to_int, flags, "boolean") == [1, 0, None]
    assert apply(credit.verdict, flags, "boolean") == ["alert", "approved", None]
    assert apply(credit.outcome_label, flags, "boolean") == [
        "Pérdida (Default)",
        "Ganancia (Pagado)",
        None,
    ]


def test_exactly_90_days_past_due_sets_d90_but_not_default(apply):
    days = [29, 30, 90, 91, None]
    assert apply(credit.arrears_state, days, "int") == [
        "current",
        "d30",
        "d60",
        "default",
        None,
    ]
    assert apply(credit.in_default, days, "int") == [False, False, False, True, None]
    d90 = apply(
        lambda days_past_due: credit.delinquency_flags(days_past_due)["d90"],
        days,
        "int",
    )
    assert d90 == [False, False, True, True, None]


def test_surrogate_keys_are_deterministic_uuids_namespaced_by_table(apply):
    first, repeated, other = apply(
        lambda key: surrogate_key("loans", key), ["1", "1", "2"]
    )
    assert first == repeated != other
    assert str(UUID(first)) == first and UUID(first).version == 3
    assert apply(lambda key: surrogate_key("accounts", key), ["1"]) != [first]


def test_utc_functions_ignore_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    pre_epoch = [datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)]
    assert apply(dates.utc_date, pre_epoch, "timestamp") == [date(1969, 12, 31)]
    assert apply(dates.utc_hour, pre_epoch, "timestamp") == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]
    assert apply(dates.utc_clock, pre_epoch, "timestamp") == [
        datetime(1969, 12, 31, 23, 59, 59)
    ]


@pytest.mark.parametrize(
    ("field", "readable", "unreadable"),
    [
        (
            LOANS.field("principal_amount"),
            {
                " 1.005 ": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "4" * 60: Decimal("0.44"),
            },
            ["1e3", ".5", "5.", "1\n", "999999999999.995", "9" * 60],
        ),
        (
            LOANS.field("term_months"),
            {" +007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "\t1"],
        ),
        (
            LOANS.field("origination_date"),
            {"2024-02-29 ": date(2024, 2, 29)},
            ["2025-02-29", "2025", "0000-01-01"],
        ),
        (DELINQUENCIES.field("d30"), {" TRUE ": True, "false": False}, ["y", "1", ""]),
    ],
    ids=["decimal", "int", "date", "boolean"],
)
def test_parse_as_casts_valid_text_and_nulls_invalid_text(
    apply, field, readable, unreadable
):
    parsed = apply(lambda text: parsing.parse_as(text, field), [*readable, *unreadable])
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_read_text_map_preserves_json_text_of_non_string_values(apply):
    text = '{"a": 12345678.50, "b": 0.0005, "c": true, "d": {"x": [1]}, "e": ": 1.5", "a2": 7}'
    (entries,) = apply(documents.read_text_map, [text])
    assert [value for _, value in entries] == [
        "12345678.50",
        "0.0005",
        "true",
        '{"x":[1]}',
        ": 1.5",
        "7",
    ]


def generate_json_documents() -> list[str]:
    """Generate synthetic JSON documents, most of them deliberately corrupted."""
    strings = st.text(alphabet='ab "\\\n{}[]:,1é😀', max_size=5)
    values = st.recursive(
        st.none() | st.booleans() | st.integers(-9, 9) | st.floats(-1e9, 1e9) | strings,
        lambda inner: st.lists(inner, max_size=2)
        | st.dictionaries(strings, inner, max_size=2),
        max_leaves=3,
    )
    members = st.lists(
        st.tuples(st.sampled_from(["a", "b", "A", " a", "seal"]), values), max_size=4
    )
    noise = st.sampled_from(
        ["", "", "", "", '"', "\\", "}", "]", ",", " ", "\n", "x", "0", ",{}"]
    )
    texts = [
        '{"a":1},null] x',
        '{"a":1},{"seal":1}]}',
        '{}],"items":[{},{"a":1}',
        '{"a": {x}}',
    ]
    texts += ['{"a":NaN}', '{"a":"\\u0022 "}', " {} ", "7"]

    @settings(max_examples=1_500, derandomize=True, database=None, deadline=None)
    @given(members, noise, st.integers(0, 60))
    def collect(pairs, inserted, position):
        written = [f"{json.dumps(name)}: {json.dumps(value)}" for name, value in pairs]
        text = "{" + ",".join(written) + "}"
        texts.append(text[:position] + inserted + text[position:])

    collect()
    return texts


def python_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_parsers_match_stdlib_json(apply):
    def parse(text):
        parsed = documents.parse_json_object(text, ["a", "b"])
        text_map = documents.read_text_map(text)
        return struct(
            parsed.isNotNull().alias("is_object"),
            documents.as_string(parsed["a"]).alias("string"),
            documents.as_number(parsed["a"]).alias("number"),
            sort_array(map_keys(text_map)).alias("names"),
            try_element_at(text_map, lit("a")).alias("text"),
        )

    def replace_surrogates(text):
        return text.encode(errors="replace").decode()

    texts = generate_json_documents()
    for text, actual in zip(texts, apply(parse, texts)):
        expected = python_object(text)
        a = (expected or {}).get("a")
        assert actual["is_object"] == (expected is not None), text
        assert actual["names"] == (None if expected is None else sorted(expected)), text
        assert actual["string"] == (
            replace_surrogates(a) if isinstance(a, str) else None
        ), text
        assert actual["number"] == (a if type(a) in (int, float) else None), text
        if a is None or isinstance(a, str):
            assert actual["text"] == actual["string"], text
