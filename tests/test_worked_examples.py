"""Check reports on a three-loan portfolio against hand-calculated values.

Loan 1 defaults in April and cures in May. Loan 2 is delinquent but never defaults. Loan 3 has no
payments or delinquency records. Loans 1 and 2 belong to one customer, loan 3 to another.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from math import log

import pytest

from loanlens.plans import features, monitoring, portfolio, quality
from tests.builders import uid, write_export

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2025, month, 1) for month in range(1, 6))


def dated(column, month_day, stored=None):
    created_at = datetime.fromisoformat(f"2025-{stored or month_day}").replace(
        tzinfo=UTC
    )
    return {column: f"2025-{month_day}", "created_at": created_at}


def make_loan(account_id, principal, balance, rate, term_months):
    return {
        "account_id": uid(account_id),
        "product_type": "car",
        "origination_date": "2025-01-15",
        "principal_amount": principal,
        "outstanding_balance": balance,
        "interest_rate": rate,
        "term_months": term_months,
    }


def make_payment(month_day, amount, balance, stored=None):
    amounts = {"payment_amount": amount, "balance_after": balance}
    return {"loan_id": uid(1), **amounts, **dated("payment_date", month_day, stored)}


def make_observation(loan_id, month_day, days_past_due):
    state = {"days_past_due": days_past_due, "default_flag": loan_id == 1}
    return {"loan_id": uid(loan_id), **state, **dated("as_of_date", month_day)}


def make_prediction(loan_id, month_day, probability, is_alert):
    decision = {
        "probability": probability,
        "threshold": "0.5",
        "predicted_label": is_alert,
    }
    return {
        "run_id": uid(1),
        "loan_id": uid(loan_id),
        **decision,
        **dated("snapshot_date", month_day),
    }


LOAN_BOOK = {
    "customers": [{"region": "north"}] * 2,
    "accounts": [{"customer_id": uid(1)}, {"customer_id": uid(2)}],
    "loans": [
        make_loan(1, 1_200, 600, "0", 12),
        make_loan(1, 2_010, 150, "0.12", 2),
        make_loan(2, 300, 250, None, 3),
    ],
    "payments": [
        make_payment("02-10", 100, 1_100),
        make_payment("02-20", 100, 1_000, stored="04-01"),
        make_payment("05-05", 400, 600),
    ],
    "credit_history": [
        {"customer_id": uid(1), "score_value": 700, **dated("report_date", "01-01")},
        {
            "customer_id": uid(1),
            "score_value": 500,
            **dated("report_date", "03-30", "04-02"),
        },
    ],
    "delinquencies": [
        make_observation(1, "02-28", 30),
        make_observation(1, "03-31", 61),
        make_observation(1, "04-30", 91),
        make_observation(1, "05-31", 0),
        make_observation(2, "02-28", 35),
        make_observation(2, "03-31", 0),
        make_observation(2, "06-30", 30),
    ],
    "feature_store": [{"loan_id": uid(1), **dated("snapshot_date", "03-31")}],
    "predictions": [
        make_prediction(1, "03-31", "0.9", False),
        make_prediction(1, "06-30", "0.25", True),
        make_prediction(2, "06-30", "0.1", True),
        make_prediction(2, "07-31", "0.9", True),
    ],
}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    export = write_export(tmp_path_factory.mktemp("book"), LOAN_BOOK)
    return lambda query, predicate="true": sorted(
        query(spark, export).filter(predicate).collect()
    )


def test_repayment_progress(ask):
    # 2,010 at 1% per month: 2,030.10 less a 1,020.10 installment is 1,010, accruing to 1,020.10.
    assert ask(portfolio.repayment_progress) == [
        (uid(1), 100, 5, 600, 1.2),
        (uid(2), pytest.approx(1_020.10), 2, 0, 0),
    ]


def test_loss_given_default(ask):
    assert ask(portfolio.loss_given_default) == [("car", 1, 1_000, 400, 0.6)]


def test_debt_concentration(ask):
    assert ask(portfolio.debt_concentration) == [
        ("north", 2, 1_000, 0.75, 0.75**2 + 0.25**2)
    ]


def test_expected_loss(ask):
    assert ask(portfolio.expected_loss) == [
        ("north", "car", 3, 2, 1_000, 250, 150 + 15)
    ]


def test_month_end_balances(ask):
    assert [row[1:] for row in ask(portfolio.month_end_balances)] == [
        (FEBRUARY, 2, 200, 200, 1_000),
        (MARCH, 0, 0, 200, 1_000),
        (APRIL, 0, 0, 200, 1_000),
        (MAY, 1, 400, 600, 600),
    ]


def test_roll_rates(ask):
    assert ask(portfolio.roll_rates) == [
        (MARCH, "d30", "current", 1, 0.5),
        (MARCH, "d30", "d60", 1, 0.5),
        (APRIL, "d60", "default", 1, 1),
        (MAY, "default", "current", 1, 1),
    ]


def test_default_chain_forecast(ask):
    assert ask(portfolio.default_chain_forecast, "horizon_months IN (1, 36)") == [
        ("current", 1, 0, 0, 0),
        ("current", 36, 0, 0, 0),
        ("d30", 1, 0, 1, 0),
        ("d30", 36, 0.5, 1, 0.5),
        ("d60", 1, 1, 0, 0),
        ("d60", 36, 1, 0, 0),
    ]


def test_arrears_episodes(ask):
    first_date = date(2025, 2, 28)
    last_date = date(2025, 6, 30)
    assert ask(portfolio.arrears_episodes) == [
        (uid(1), 1, first_date, date(2025, 4, 30), 3, 91, date(2025, 5, 31)),
        (uid(2), 1, first_date, first_date, 1, 35, date(2025, 3, 31)),
        (uid(2), 2, last_date, last_date, 1, 30, None),
    ]


def test_vintage_default_curves(ask):
    assert ask(portfolio.vintage_default_curves) == [
        *[(JANUARY, months_on_book, 3, 0, 0, 0) for months_on_book in (0, 1, 2)],
        *[
            (JANUARY, months_on_book, 3, 1, 1_200, 1 / 3)
            for months_on_book in (3, 4, 5)
        ],
    ]


def test_point_in_time_features_exclude_late_arriving_records(ask):
    assert ask(features.point_in_time_features) == [
        (uid(1), date(2025, 3, 31), 1, 100, 18 + 31, 61, 700)
    ]


def test_late_arrivals(ask):
    assert ask(quality.late_arrivals, "max_delay_days > 0") == [
        ("credit_history", MARCH, 1, 0, 3),
        ("payments", FEBRUARY, 2, 1, 8 + 31 + 1),
    ]


def test_decision_overrides(ask):
    assert ask(monitoring.decision_overrides) == [
        (uid(1), "alert", 2, 1, 1),
        (uid(1), "approved", 1, 0, 1),
    ]


def test_information_value(ask):
    # With additive smoothing of 0.5 per bin, the shares are 4.5/5 and 0.5/5 vs. 0.5/4 and 3.5/4.
    expected_iv = (0.9 - 0.125) * log(0.9 / 0.125) + (0.1 - 0.875) * log(0.1 / 0.875)
    feature_filter = "feature IN ('job', 'product_type', 'term_months')"
    assert ask(monitoring.information_value, feature_filter) == [
        ("job", 0, 0, 0, None),
        ("product_type", 3, 4, 1, pytest.approx(0)),
        ("term_months", 3, 4, 2, pytest.approx(expected_iv)),
    ]
