"""Credit exposure by customer and resolved borrower, concentration risk and expected loss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    lower,
    trim,
    when,
)

from loanlens.functions.columns import money_total, sum_or_zero
from loanlens.operators.components import connected_components
from loanlens.operators.joins import lookup
from loanlens.operators.ordered import (
    as_of_join,
    get_latest_per_group,
    magnitude_chunk,
    with_running_aggregates,
    mergeable_sum,
)
from loanlens.portfolio.facts import get_loan_outcomes, join_loans_to_customers
from loanlens.sources.scratch import materialize

REPORT_ORDER = ("report_date", "created_at", "credit_history_id")


def customer_exposure(
    customers: DataFrame,
    accounts: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    delinquencies: DataFrame,
) -> DataFrame:
    """Summarize each customer's accounts, loans, payments and arrears, with a regional debt rank.

    Each level is aggregated before it is joined to its parent, which keeps every join one-to-one
    and avoids double counting.
    """
    paid = payments.groupBy("loan_id").agg(F.sum("payment_amount").alias("total_paid"))
    arrears = delinquencies.groupBy("loan_id").agg(
        F.max("days_past_due").alias("max_days_past_due"),
        F.max(col("default_flag").cast("int")).alias("n_defaulted_loans"),
    )
    loan_amounts = loans.select(
        "loan_id",
        "account_id",
        lit(1).alias("n_loans"),
        col("principal_amount").alias("total_principal"),
        col("outstanding_balance").alias("total_outstanding"),
    )
    totals = [
        sum_or_zero("n_loans").alias("n_loans"),
        *[
            money_total(name)
            for name in ("total_principal", "total_outstanding", "total_paid")
        ],
        F.max("max_days_past_due").alias("max_days_past_due"),
        sum_or_zero("n_defaulted_loans").alias("n_defaulted_loans"),
    ]
    by_loan = loan_amounts.join(paid, "loan_id", "left").join(
        arrears, "loan_id", "left"
    )
    by_account = accounts.join(
        by_loan.groupBy("account_id").agg(*totals), "account_id", "left"
    )
    by_customer = by_account.groupBy("customer_id").agg(
        count("*").alias("n_accounts"), *totals
    )
    exposure = customers.select("customer_id", "region").join(
        by_customer, "customer_id", "left"
    )
    zero_fill_cols = [
        name for name in by_customer.columns if name.startswith(("n_", "total_"))
    ]
    return _with_region_rank(materialize(exposure.fillna(0, zero_fill_cols)))


def _with_region_rank(exposure: DataFrame) -> DataFrame:
    """Add ``region_rank``, ranking distinct totals to avoid skew from zero-balance customers."""
    ranks = with_running_aggregates(
        exposure.groupBy("region", "total_outstanding").count(),
        ["region"],
        ["total_outstanding"],
        magnitude_chunk(col("total_outstanding")),
        after={"n_above": mergeable_sum(col("count"))},
    ).select("region", "total_outstanding", (col("n_above") + 1).alias("region_rank"))
    return lookup(exposure, ranks, ["region", "total_outstanding"])


def debt_concentration(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Measure the concentration of outstanding debt across customers in each region.

    ``herfindahl_index`` is the sum of the debtors' squared shares. Its inverse is the number of
    equally sized debtors that would give the same concentration risk.
    """
    open_loans = loans.filter(col("outstanding_balance") > 0)
    by_account = open_loans.groupBy("account_id").agg(
        F.sum("outstanding_balance").alias("debt")
    )
    debts = (
        accounts.join(by_account, "account_id")
        .groupBy("customer_id")
        .agg(money_total("debt"))
    )
    debt = col("debt").cast("double")
    total = F.sum("debt").cast("double")
    return (
        customers.join(debts, "customer_id")
        .groupBy("region")
        .agg(
            count("*").alias("n_debtors"),
            money_total("outstanding", col("debt")),
            (F.max(debt) / total).alias("largest_share"),
            (F.sum(debt * debt) / (total * total)).alias("herfindahl_index"),
        )
    )


def linked_customers(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Resolve each customer to a borrower and add its customer count, loan count and total debt.

    Records are linked transitively when they share an external customer ID, or a name and birth
    date. ``borrower_id`` is the smallest customer ID in the connected component.
    """
    roots = connected_components(_build_identity_edges(customers)).toDF(
        "customer_id", "root"
    )
    by_account = loans.groupBy("account_id").agg(
        count("*").alias("n_loans"),
        F.sum("outstanding_balance").alias("total_outstanding"),
    )
    totals = [sum_or_zero("n_loans").alias("n_loans"), money_total("total_outstanding")]
    debts = accounts.join(by_account, "account_id").groupBy("customer_id").agg(*totals)
    borrower_mapping = customers.join(roots, "customer_id", "left").select(
        "customer_id", coalesce("root", "customer_id").alias("borrower_id")
    )
    borrowers = (
        borrower_mapping.join(debts, "customer_id", "left")
        .groupBy("borrower_id")
        .agg(count("*").alias("n_customers"), *totals)
    )
    return lookup(borrower_mapping, borrowers, ["borrower_id"])


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link customers to the smallest customer ID per shared match key, avoiding all-pairs edges."""

    def is_not_blank(name: str) -> Column:
        return trim(name) != ""

    external_key = when(
        is_not_blank("external_customer_id"), array("external_customer_id")
    )
    name_dob_key = when(
        is_not_blank("first_name")
        & is_not_blank("last_name")
        & isnotnull("birth_date"),
        array(
            lower(trim("first_name")),
            lower(trim("last_name")),
            col("birth_date").cast("string"),
        ),
    )
    match_keys = explode(array_compact(array(external_key, name_dob_key))).alias(
        "identity"
    )
    customer_keys = customers.select("customer_id", match_keys)
    key_stats = customer_keys.groupBy("identity").agg(
        F.min("customer_id").alias("first_holder"), count("*").alias("n_holders")
    )
    shared_keys = key_stats.filter(col("n_holders") > 1)
    return lookup(customer_keys, shared_keys, ["identity"]).select(
        "customer_id", "first_holder"
    )


def expected_loss(
    loans: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    predictions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Sum open balances weighted by their latest default probability, by region and product."""
    history = predictions.filter(col("snapshot_date") <= as_of)
    order = ["snapshot_date", "created_at", "prediction_id"]
    scores = get_latest_per_group(
        history.select("loan_id", "probability", *order), ["loan_id"], order
    )
    balance = col("outstanding_balance")
    probability = col("probability")
    return (
        join_loans_to_customers(loans.filter(balance > 0), accounts, customers, "left")
        .join(scores.select("loan_id", "probability"), "loan_id", "left")
        .withColumn("unscored_outstanding", when(probability.isNull(), balance))
        .groupBy("region", "product_type")
        .agg(
            count("*").alias("n_loans"),
            count(probability).alias("n_scored"),
            F.sum(balance).alias("outstanding"),
            money_total("unscored_outstanding"),
            sum_or_zero(probability * balance).alias("expected_loss"),
        )
    )


def default_rate_by_bureau_score(
    loans: DataFrame,
    accounts: DataFrame,
    credit_history: DataFrame,
    delinquencies: DataFrame,
    band_width: int = 50,
) -> DataFrame:
    """Compute default rates by source and band of the customer's bureau score as of origination.

    Loans without such a score are grouped into one row with a null source and band.
    """
    originations = (
        loans.filter(isnotnull("origination_date"))
        .join(accounts.select("account_id", "customer_id"), "account_id", "left")
        .join(get_loan_outcomes(delinquencies), "loan_id")
        .groupBy("customer_id", "origination_date")
        .agg(count("*").alias("n_loans"), F.sum("outcome").alias("n_defaulted"))
    )
    scored = as_of_join(
        originations,
        credit_history.filter(isnotnull("score_value")),
        key="customer_id",
        on="origination_date",
        known_on=col("report_date"),
        order=REPORT_ORDER,
        columns=["score_source", "score_value"],
    )
    band = (floor(col("score_value") / band_width) * band_width).cast("int")
    rates = scored.groupBy("score_source", band.alias("score_band")).agg(
        F.sum("n_loans").alias("n_loans"), F.sum("n_defaulted").alias("n_defaulted")
    )
    return rates.withColumn("default_rate", col("n_defaulted") / col("n_loans"))
