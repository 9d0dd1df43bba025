"""Test DataFrame column defaults, constraint checks, and the validated append that uses them."""

from __future__ import annotations

from datetime import date

import pytest
from loanlens.integrity import constraints
from loanlens.schema import CUSTOMERS, DELINQUENCIES, LOANS, find_dependent_tables
from tests.builders import NOON, uid
from tests.support import assert_same_rows, records

NEW_LOAN_SCHEMA = "loan_id string, account_id string, principal_amount string"


def collect_violation_reasons(violations_df):
    return sorted((row.column_name, row.reason) for row in violations_df.collect())


def test_defaults_apply_only_to_omitted_columns(frame):
    result_df = constraints.apply_defaults(
        frame([(None,)], "default_flag boolean"), DELINQUENCIES, NOON
    )
    assert records(result_df) == [
        {
            "default_flag": None,
            "days_past_due": 0,
            "d30": False,
            "d60": False,
            "d90": False,
            "created_at": NOON,
        }
    ]


def test_each_check_reports_its_own_violation_type(frame):
    schema = f"{NEW_LOAN_SCHEMA}, term_months string, product_type string, loan_status string"
    loans_df = frame(
        [
            (uid(1), uid(1), "0", " 12 ", "😀" * 100, None),
            ("L-2", None, "-0.01", "2147483648", "x" * 101, "Active"),
        ],
        schema,
    )
    assert collect_violation_reasons(constraints.check_types(loans_df, LOANS)) == [
        ("loan_id", "malformed"),
        ("product_type", "too_long"),
        ("term_months", "overflow"),
    ]
    assert collect_violation_reasons(constraints.check_not_null(loans_df, LOANS)) == [
        ("account_id", "null")
    ]
    assert collect_violation_reasons(constraints.check_enums(loans_df, LOANS)) == [
        ("loan_status", "bad_enum")
    ]
    assert collect_violation_reasons(constraints.check_ranges(loans_df, LOANS)) == [
        ("principal_amount", "negative")
    ]
    violations_df = constraints.check_not_null(loans_df.drop("account_id"), LOANS)
    assert collect_violation_reasons(violations_df) == [("account_id", "omitted")] * 2


def test_typed_columns_are_checked_by_value(frame):
    loans_df = frame(
        [(1e7, 12), (1e12, 2**31)], "principal_amount double, term_months long"
    )
    assert collect_violation_reasons(constraints.check_types(loans_df, LOANS)) == [
        ("principal_amount", "overflow"),
        ("term_months", "overflow"),
    ]


def test_primary_key_check_reports_null_existing_and_duplicate_keys(frame, table):
    keys_df = frame(
        [(None,), (uid(1),), (uid(2),), (uid(2),), (uid(3),)], "customer_id string"
    )
    violations_df = constraints.check_primary_key(
        keys_df, CUSTOMERS, table("customers", {})
    )
    assert_same_rows(
        violations_df.select("row_id", "reason").collect(),
        [(None, "null"), (uid(1), "stored"), (uid(2), "repeated")],
    )


def test_dependent_tables_follow_foreign_keys_transitively():
    assert find_dependent_tables(["accounts"]) == [
        "loans",
        "payments",
        "delinquencies",
        "feature_store",
        "predictions",
    ]
    assert find_dependent_tables(["payments"]) == []
