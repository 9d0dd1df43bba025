"""Payment ledger analytics: month-end balances, reconciliation and paying customer counts.

Payments are aggregated before any join or window to avoid skew from loans with many payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from loanlens.functions.columns import money_total
from loanlens.functions.dates import month_start, months_apart
from loanlens.portfolio.facts import join_loans_to_customers

# 2^14 registers: a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def month_end_balances(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each loan's monthly payment totals and closing balance, from first payment to last.

    The balance and cumulative amount paid are forward-filled for months without a payment.
    """
    monthly_payments = (
        payments.groupBy("loan_id", month_start(col("payment_date")).alias("month"))
        .agg(
            count("*").alias("n_payments"),
            F.sum("payment_amount").alias("total_paid"),
            last_balance().alias("last"),
        )
        .join(loans, "loan_id", "left_semi")
    )
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    months_to_next_payment = months_apart(col("month"), lead("month").over(loan_window))
    running = monthly_payments.withColumns(
        {
            "paid_to_date": F.sum("total_paid").over(loan_window).cast("decimal(24,2)"),
            "closing_balance": last("last.balance_after", ignorenulls=True).over(
                loan_window
            ),
            "n_months": coalesce(months_to_next_payment, lit(1)),
        }
    )
    filled = running.withColumn("later", explode(sequence(lit(0), col("n_months") - 1)))
    has_payment = col("later") == 0
    return filled.select(
        "loan_id",
        add_months("month", "later").alias("month"),
        when(has_payment, col("n_payments")).otherwise(0).alias("n_payments"),
        when(has_payment, col("total_paid")).otherwise(0).alias("total_paid"),
        "paid_to_date",
        "closing_balance",
    )


def reconcile_balances(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Find loans with duplicate payments or a ledger mismatch in balance or last payment date.

    A loan's payments are duplicates if they have the same date, amount and method.
    """
    postings = payments.groupBy(
        "loan_id", "payment_date", "payment_amount", "payment_method"
    ).agg((count("*") - 1).alias("n_repeated"), last_balance().alias("last"))
    ledger = postings.groupBy("loan_id").agg(
        F.max("last")["balance_after"].alias("ledger_balance"),
        F.max("payment_date").alias("ledger_date"),
        F.sum("n_repeated").alias("n_repeated"),
    )
    balance = col("ledger_balance")
    balance_matches = balance.isNull() | equal_null(balance, "outstanding_balance")
    compared = loans.join(ledger, "loan_id").select(
        "loan_id",
        "outstanding_balance",
        "ledger_balance",
        "ledger_date",
        (~balance_matches).alias("balance_differs"),
        (~equal_null("ledger_date", "last_payment_date")).alias("date_differs"),
        "n_repeated",
    )
    return compared.filter("balance_differs OR date_differs OR n_repeated > 0")


def paying_customers(
    payments: DataFrame, loans: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate monthly and cumulative distinct payers by region, with monthly payment totals.

    HyperLogLog sketches are built within each task, then merged by month and across months, which
    avoids shuffling lists of customer IDs.
    """
    month = month_start(col("payment_date")).alias("month")
    monthly_payments = payments.groupBy("loan_id", month).agg(
        count("*").alias("n_payments"), F.sum("payment_amount").alias("total_paid")
    )
    by_region_month = (
        monthly_payments.join(
            join_loans_to_customers(loans, accounts, customers), "loan_id"
        )
        .groupBy("region", "month")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            money_total("total_paid"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("payers"),
        )
    )
    running_sketch = hll_union_agg("payers").over(
        Window.partitionBy("region").orderBy("month")
    )
    estimates = {
        "paying_customers": hll_sketch_estimate("payers"),
        "customers_to_date": hll_sketch_estimate(running_sketch),
    }
    return by_region_month.withColumns(estimates).drop("payers")


def last_balance() -> Column:
    """Aggregate to the latest payment with a non-null balance, as a struct that sorts by time."""
    posting = struct("payment_date", "created_at", "payment_id", "balance_after")
    return F.max(when(isnotnull("balance_after"), posting))
