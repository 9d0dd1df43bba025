"""Repayment progress against the amortization schedule, and post-default recovery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from loanlens.functions.columns import money_total, sum_or_zero
from loanlens.functions.dates import months_apart
from loanlens.portfolio.arrears import get_first_default_dates
from loanlens.portfolio.ledger import last_balance


def monthly_instalment(
    principal: Column, annual_rate: Column, months: Column
) -> Column:
    """Compute the fixed monthly payment that fully amortizes a loan over its term."""
    monthly_rate = annual_rate.cast("double") / 12
    amount = principal.cast("double")
    annuity = amount * monthly_rate / (1 - F.pow(1 + monthly_rate, -months))
    return when(monthly_rate == 0, amount / months).otherwise(annuity)


def repayment_progress(loans: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Compare each loan's payments up to ``as_of`` with its schedule of fixed monthly instalments.

    The first instalment is due in the month after origination. ``paid_share`` exceeds 1 for a loan
    ahead of schedule and is null while nothing is due. Loans with a missing or invalid origination
    date, rate or term are excluded.
    """
    term = col("term_months")
    rate = col("interest_rate")
    start_date = col("origination_date")
    paid = payments.filter(col("payment_date") <= as_of).groupBy("loan_id")
    paid = paid.agg(F.sum("payment_amount").alias("paid_to_date"))
    schedules = loans.filter((start_date <= as_of) & (term > 0) & (rate >= 0)).select(
        "loan_id",
        monthly_instalment(col("principal_amount"), rate, term).alias("instalment"),
        least(months_apart(start_date, lit(as_of)), term).alias("n_due"),
    )
    progress = schedules.join(paid, "loan_id", "left").fillna(0, ["paid_to_date"])
    amount_due = col("instalment") * col("n_due")
    return progress.withColumn("paid_share", try_divide("paid_to_date", amount_due))


def loss_given_default(
    loans: DataFrame, payments: DataFrame, delinquencies: DataFrame
) -> DataFrame:
    """Compute exposure at first observed default, recoveries and loss rate by product.

    ``exposure`` is the ledger balance as of the default date, falling back to the principal and
    floored at zero. Each loan's recovery is capped at it; ``loss_rate`` is the unrecovered share.
    """
    daily_payments = payments.groupBy("loan_id", "payment_date").agg(
        F.sum("payment_amount").alias("paid"), last_balance().alias("last")
    )
    is_post_default = col("payment_date") > col("defaulted_on")
    ledger_balance = F.max(when(~is_post_default, col("last")))["balance_after"]
    exposure = greatest(coalesce(ledger_balance, "principal_amount"), lit(0))
    recovered = least(sum_or_zero(when(is_post_default, col("paid"))), exposure)
    totals = (
        loans.join(get_first_default_dates(delinquencies), "loan_id")
        .join(daily_payments, "loan_id", "left")
        .groupBy("loan_id", "product_type", "principal_amount")
        .agg(exposure.alias("exposure"), recovered.alias("recovered"))
        .groupBy("product_type")
        .agg(
            count("*").alias("n_defaulted"),
            money_total("exposure"),
            money_total("recovered"),
        )
    )
    loss = (col("exposure") - col("recovered")).cast("double")
    return totals.withColumn("loss_rate", try_divide(loss, "exposure"))
