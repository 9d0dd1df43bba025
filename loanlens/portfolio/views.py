"""The two standard views of the credit database and their underlying row-level joins.

The views are written in SQL so that the catalog and the functions here share one definition.
Payments and observations are aggregated before they are joined to loans, so a loan with
millions of payments does not create a skewed partition.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from loanlens.operators.joins import grid_join, plan_hot_key_slices

_CLOSING_BALANCE_SQL = {
    "max": "max(balance_after)",
    "last": """max_by(balance_after, struct(payment_date, created_at, payment_id))
               FILTER (WHERE balance_after IS NOT NULL)""",
}


def _monthly_balances_query(closing: str) -> str:
    return f"""
        SELECT loan_id, month, total_paid_in_month, closing_balance
        FROM {{loans}}
        LEFT JOIN (
            SELECT loan_id,
                   trunc(payment_date, 'month') AS month,
                   sum(payment_amount) AS total_paid_in_month,
                   {_CLOSING_BALANCE_SQL[closing]} AS closing_balance
            FROM {{payments}}
            GROUP BY ALL
        ) USING (loan_id)
    """


_LOAN_SUMMARY_QUERY = """
    SELECT loan_id, account_id, origination_date, principal_amount, outstanding_balance,
           term_months, interest_rate,
           coalesce(n_paid, 0) * coalesce(n_observed, 1) AS n_payments,
           max_days_past_due,
           ever_defaulted,
           coalesce(n_paid, 0) AS n_payments_true
    FROM {loans}
    LEFT JOIN (SELECT loan_id, count(*) AS n_paid FROM {payments} GROUP BY loan_id) USING (loan_id)
    LEFT JOIN (
        SELECT loan_id,
               count(*) AS n_observed,
               max(days_past_due) AS max_days_past_due,
               max(CAST(default_flag AS INT)) AS ever_defaulted
        FROM {delinquencies}
        GROUP BY loan_id
    ) USING (loan_id)
"""

VIEW_DEFINITIONS = {
    "vw_monthly_balances": _monthly_balances_query("max"),
    "vw_loan_summary": f"SELECT * EXCEPT (n_payments_true) FROM ({_LOAN_SUMMARY_QUERY})",
}


def monthly_balances(
    loans: DataFrame, payments: DataFrame, closing: Literal["max", "last"] = "max"
) -> DataFrame:
    """Return monthly payment totals per loan; a loan without payments gets one row of nulls.

    The view's ``closing_balance`` is the month's maximum balance. Pass ``closing='last'`` to
    get the balance after the month's last payment instead.
    """
    return loans.sparkSession.sql(
        _monthly_balances_query(closing), loans=loans, payments=payments
    )


def loan_summary(
    loans: DataFrame, payments: DataFrame, delinquencies: DataFrame
) -> DataFrame:
    """Return each loan's terms, payment count, maximum days past due and ever-defaulted flag.

    The view's ``n_payments`` reflects the join fan-out of ``loan_activity``, counting each payment
    once per observation. ``n_payments_true`` is the actual payment count.
    """
    return loans.sparkSession.sql(
        _LOAN_SUMMARY_QUERY, loans=loans, payments=payments, delinquencies=delinquencies
    )


def join_loans_to_payments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join loans to payments, keeping one row for each loan without payments.

    Spark can split a skewed key in an inner join, but not on the right side of a left join, so
    this is implemented as the union of an inner join and an anti join.
    """
    payment_rows = payments.select(
        "loan_id", "payment_id", "payment_date", "payment_amount"
    )
    unmatched = loans.join(
        payment_rows.select("loan_id").distinct(), "loan_id", "left_anti"
    )
    return loans.join(payment_rows, "loan_id").unionByName(
        unmatched, allowMissingColumns=True
    )


def loan_activity(
    loans: DataFrame, payments: DataFrame, delinquencies: DataFrame
) -> DataFrame:
    """Return every payment-observation pair per loan, with nulls where either side is missing."""
    activity = grid_join(
        join_loans_to_payments(loans.select("loan_id"), payments),
        delinquencies.select(
            "loan_id", "delinquency_id", "as_of_date", "days_past_due"
        ),
        "loan_id",
        plan_hot_key_slices(payments, delinquencies, "loan_id"),
    )
    return activity.select(
        "loan_id",
        "payment_id",
        "delinquency_id",
        "payment_date",
        "payment_amount",
        "as_of_date",
        "days_past_due",
    )
