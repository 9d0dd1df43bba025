"""Fact tables for analysis and training: delinquency observations joined to loans and customers.

Each observation is one fact. Observations without a matching loan, account or customer are
dropped. All four source tables grow with the business, so no join uses a broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnotnull, lit, struct

FACT_TABLES = ("loans", "accounts", "customers", "delinquencies")
FACT_COLUMNS = (
    "job",
    "gender",
    "birth_date",
    "principal_amount",
    "term_months",
    "product_type",
    "default_flag",
)


def join_loans_to_customers(
    loans: DataFrame, accounts: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich loans with the customer's ID, job, gender, birth date and region."""
    account_holders = accounts.select("account_id", "customer_id").join(
        customers.select("customer_id", "job", "gender", "birth_date", "region"),
        "customer_id",
    )
    return loans.join(account_holders, "account_id", how)


def build_loan_facts(
    loans: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    delinquencies: DataFrame,
) -> DataFrame:
    """Return one row per observation with ``delinquency_id``, ``loan_id`` and ``FACT_COLUMNS``."""
    observations = delinquencies.select("delinquency_id", "loan_id", "default_flag")
    facts = observations.join(
        join_loans_to_customers(loans, accounts, customers), "loan_id"
    )
    return facts.select("delinquency_id", "loan_id", *FACT_COLUMNS)


def build_counted_facts(
    loans: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    delinquencies: DataFrame,
) -> DataFrame:
    """Return facts aggregated by loan and default flag, with the count ``n_facts`` and ``region``.

    Prefer this as the input to aggregations: observations are pre-aggregated before the shuffle,
    so the joins process one row per loan regardless of its observation count.
    """
    flag = col("default_flag")
    flag_counts = [
        struct(
            lit(value).cast("boolean").alias("default_flag"),
            count_if(flag.eqNullSafe(value)).alias("n_facts"),
        )
        for value in (True, False, None)
    ]
    by_loan = delinquencies.groupBy("loan_id").agg(array(*flag_counts).alias("tallies"))
    facts = by_loan.join(join_loans_to_customers(loans, accounts, customers), "loan_id")
    by_flag = facts.select("*", inline("tallies")).filter(col("n_facts") > 0)
    return by_flag.select("loan_id", "region", *FACT_COLUMNS, "n_facts")


def filter_labelled(facts: DataFrame) -> DataFrame:
    """Return the facts with a non-null ``default_flag``."""
    return facts.filter(isnotnull("default_flag"))


def get_loan_outcomes(delinquencies: DataFrame) -> DataFrame:
    """Return each labelled loan's ``outcome``: 1 if any observation flags a default, else 0."""
    outcome = F.max(col("default_flag").cast("int")).alias("outcome")
    return filter_labelled(delinquencies).groupBy("loan_id").agg(outcome)
