"""Loan portfolio reports over time: balances, arrears, exposure and expected loss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans.common import LOAN_OUTCOMES_SQL, REPORTING_DATE
from loanlens.portfolio import arrears, exposure, ledger, repayment, views
from loanlens.sources.export import read_export, read_table

MONTHLY_BALANCES_SQL = """
    SELECT loan_id, date_trunc('month', payment_date)::DATE AS month,
           sum(payment_amount)::DECIMAL(24,2) AS total_paid_in_month,
           max(balance_after) AS closing_balance
    FROM loans LEFT JOIN payments USING (loan_id) GROUP BY ALL
"""


def monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly balance view: total payments and maximum balance per loan and month."""
    return views.monthly_balances(**read_export(spark, data_dir, "loans", "payments"))


LOAN_SUMMARY_SQL = """
    SELECT loan_id, account_id, origination_date, principal_amount, outstanding_balance,
           term_months, interest_rate, count(payment_id) AS n_payments,
           max(days_past_due) AS max_days_past_due, max(default_flag::INT) AS ever_defaulted,
           count(DISTINCT payment_id) AS n_payments_true
    FROM loans LEFT JOIN payments USING (loan_id) LEFT JOIN delinquencies USING (loan_id)
    GROUP BY ALL
"""


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan behaviour view: terms, payment count, max days past due and default flag."""
    return views.loan_summary(
        **read_export(spark, data_dir, "loans", "payments", "delinquencies")
    )


LOAN_ACTIVITY_SQL = """
    SELECT loan_id, payment_id, delinquency_id, payment_date, payment_amount, as_of_date,
           days_past_due
    FROM loans LEFT JOIN payments USING (loan_id) LEFT JOIN delinquencies USING (loan_id)
"""


def loan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for ``loan_summary``: every payment-delinquency pair per loan."""
    return views.loan_activity(
        **read_export(spark, data_dir, "loans", "payments", "delinquencies")
    )


_LAST_BALANCE_SQL = """
    last(balance_after ORDER BY payment_date, p.created_at, payment_id)
        FILTER (balance_after IS NOT NULL)
"""

MONTH_END_BALANCES_SQL = f"""
    WITH months AS (
        SELECT loan_id, unnest(generate_series(
            date_trunc('month', min(payment_date)), max(payment_date), INTERVAL 1 MONTH
        ))::DATE AS month
        FROM payments JOIN loans USING (loan_id) GROUP BY loan_id
    )
    SELECT loan_id, month, count(*) FILTER (payment_date >= month) AS n_payments,
           sum(if(payment_date >= month, payment_amount, 0))::DECIMAL(24,2) AS total_paid,
           sum(payment_amount)::DECIMAL(24,2) AS paid_to_date,
           {_LAST_BALANCE_SQL} AS closing_balance
    FROM months JOIN payments p USING (loan_id)
    WHERE payment_date <= last_day(month) GROUP BY loan_id, month
"""


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's month-end balances, forward-filling months without a payment."""
    return ledger.month_end_balances(
        **read_export(spark, data_dir, "loans", "payments")
    )


BALANCE_RECONCILIATION_SQL = f"""
    WITH ledger AS (
        SELECT loan_id, {_LAST_BALANCE_SQL} AS ledger_balance, max(payment_date) AS ledger_date,
               count(*) - count(DISTINCT (payment_date, payment_amount, payment_method))
                   AS n_repeated
        FROM payments p GROUP BY loan_id
    )
    SELECT loan_id, outstanding_balance, ledger_balance, ledger_date,
           ledger_balance IS NOT NULL AND outstanding_balance IS DISTINCT FROM ledger_balance
               AS balance_differs,
           last_payment_date IS DISTINCT FROM ledger_date AS date_differs, n_repeated
    FROM loans JOIN ledger USING (loan_id)
    WHERE balance_differs OR date_differs OR n_repeated > 0
"""


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that do not reconcile with the payment ledger or have duplicate payments."""
    return ledger.reconcile_balances(
        **read_export(spark, data_dir, "loans", "payments")
    )


def approx_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of paying customers per region."""
    tables = read_export(spark, data_dir, "payments", "loans", "accounts", "customers")
    return ledger.paying_customers(**tables)


_SCHEDULES_SQL = f"""
    SELECT loan_id,
           principal_amount / list_sum(
               [pow(1 + interest_rate::DOUBLE / 12, -k) FOR k IN generate_series(1, term_months)]
           ) AS instalment,
           least(datediff('month', origination_date, DATE '{REPORTING_DATE}'), term_months)::INT
               AS n_due,
           (SELECT coalesce(sum(payment_amount), 0)::DECIMAL(24,2) FROM payments
            WHERE loan_id = l.loan_id AND payment_date <= '{REPORTING_DATE}') AS paid_to_date
    FROM loans l
    WHERE origination_date <= '{REPORTING_DATE}' AND term_months > 0 AND interest_rate >= 0
"""

REPAYMENT_PROGRESS_SQL = f"""
    SELECT *, paid_to_date / nullif(instalment * n_due, 0) AS paid_share FROM ({_SCHEDULES_SQL})
"""


def repayment_progress(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each loan's payments to date as a share of the amount due by ``as_of``."""
    tables = read_export(spark, data_dir, "loans", "payments")
    return repayment.repayment_progress(**tables, as_of=as_of)


LOSS_GIVEN_DEFAULT_SQL = f"""
    WITH defaulted AS (
        SELECT product_type,
               greatest(0, coalesce((SELECT {_LAST_BALANCE_SQL} FROM payments p
                                     WHERE loan_id = d.loan_id AND payment_date <= day),
                                    principal_amount)) AS owed,
               (SELECT coalesce(sum(payment_amount), 0) FROM payments
                WHERE loan_id = d.loan_id AND payment_date > day) AS paid
        FROM (SELECT loan_id, min(as_of_date) AS day FROM delinquencies
              WHERE days_past_due > 90 GROUP BY loan_id) d
        JOIN loans USING (loan_id)
    )
    SELECT product_type, count(*) AS n_defaulted, sum(owed)::DECIMAL(24,2) AS exposure,
           sum(least(owed, paid))::DECIMAL(24,2) AS recovered,
           (exposure - recovered)::DOUBLE / nullif(exposure, 0) AS loss_rate
    FROM defaulted GROUP BY product_type
"""


def loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrecovered share of exposure at default (LGD) for each product."""
    tables = read_export(spark, data_dir, "loans", "payments", "delinquencies")
    return repayment.loss_given_default(**tables)


_LAST_STATE_SQL = """
    last(CASE WHEN days_past_due < 30 THEN 'current' WHEN days_past_due < 60 THEN 'd30'
              WHEN days_past_due <= 90 THEN 'd60' ELSE 'default' END
         ORDER BY as_of_date, created_at, delinquency_id)
"""

PORTFOLIO_AGING_SQL = f"""
    WITH states AS (
        SELECT loan_id, {_LAST_STATE_SQL} AS last_state FROM delinquencies
        WHERE days_past_due IS NOT NULL AND as_of_date <= '{REPORTING_DATE}' GROUP BY loan_id
    )
    SELECT product_type, coalesce(last_state, 'unobserved') AS state, count(*) AS n_loans,
           sum(outstanding_balance)::DECIMAL(24,2) AS outstanding,
           outstanding::DOUBLE / sum(outstanding) OVER (PARTITION BY product_type) AS balance_share
    FROM loans LEFT JOIN states USING (loan_id)
    WHERE outstanding_balance > 0 GROUP BY product_type, state
"""


def portfolio_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate outstanding balances by product and days-past-due bucket."""
    tables = read_export(spark, data_dir, "loans", "delinquencies")
    return arrears.portfolio_aging(**tables, as_of=as_of)


_MONTHLY_STATES_SQL = f"""
    SELECT loan_id, date_trunc('month', as_of_date)::DATE AS month, {_LAST_STATE_SQL} AS state
    FROM delinquencies WHERE days_past_due IS NOT NULL GROUP BY ALL
"""

ROLL_RATES_SQL = f"""
    WITH states AS ({_MONTHLY_STATES_SQL})
    SELECT b.month, a.state AS from_state, b.state AS to_state, count(*) AS n_loans,
           n_loans / sum(n_loans) OVER (PARTITION BY b.month, a.state) AS roll_rate
    FROM states a JOIN states b ON a.loan_id = b.loan_id AND a.month + INTERVAL 1 MONTH = b.month
    GROUP BY b.month, a.state, b.state
"""


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between arrears states."""
    return arrears.roll_rates(read_table(spark, data_dir, "delinquencies"))


DEFAULT_CHAIN_FORECAST_SQL = f"""
    WITH RECURSIVE all_states(state) AS (VALUES ('current'), ('d30'), ('d60'), ('default')),
    observed AS (
        SELECT from_state AS state, to_state,
               sum(n_loans) / sum(sum(n_loans)) OVER (PARTITION BY from_state) AS chance
        FROM ({ROLL_RATES_SQL}) WHERE from_state <> 'default' GROUP BY from_state, to_state
    ),
    steps AS (
        SELECT state, coalesce(to_state, state) AS to_state, coalesce(chance, 1) AS chance
        FROM all_states LEFT JOIN observed USING (state)
    ),
    forecast(state, horizon_months, default_probability) AS (
        SELECT state, 0, (state = 'default')::DOUBLE FROM all_states
        UNION ALL
        SELECT s.state, horizon_months + 1, sum(chance * default_probability)
        FROM steps s JOIN forecast f ON f.state = s.to_state WHERE horizon_months < 36 GROUP BY ALL
    )
    SELECT state, horizon_months, default_probability, count(loan_id) AS n_loans,
           count(loan_id) * default_probability AS expected_defaults
    FROM forecast LEFT JOIN (
        FROM ({_MONTHLY_STATES_SQL}) WHERE month = date_trunc('month', DATE '{REPORTING_DATE}')
    ) USING (state)
    WHERE state <> 'default' AND horizon_months > 0
    GROUP BY state, horizon_months, default_probability
"""


def default_chain_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast defaults within 1 to 36 months of ``as_of`` using a roll-rate Markov chain."""
    return arrears.forecast_markov_defaults(
        read_table(spark, data_dir, "delinquencies"), as_of
    )


VINTAGE_DEFAULT_CURVES_SQL = f"""
    WITH aged AS (
        SELECT principal_amount, date_trunc('month', origination_date)::DATE AS cohort,
               unnest(generate_series(0, datediff('month', cohort, DATE '{REPORTING_DATE}')))::INT
                   AS months_on_book,
               (SELECT datediff('month', l.origination_date, min(as_of_date)) FROM delinquencies d
                WHERE d.loan_id = l.loan_id AND days_past_due > 90) AS default_age
        FROM loans l WHERE origination_date <= '{REPORTING_DATE}'
    )
    SELECT cohort, months_on_book, count(*) AS n_loans,
           count(*) FILTER (default_age <= months_on_book) AS n_defaulted,
           sum(if(default_age <= months_on_book, principal_amount, 0))::DECIMAL(24,2)
               AS defaulted_principal,
           n_defaulted / n_loans AS default_rate
    FROM aged GROUP BY cohort, months_on_book
"""


def vintage_default_curves(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute cumulative default rates by monthly origination cohort and months on book."""
    tables = read_export(spark, data_dir, "loans", "delinquencies")
    return arrears.vintage_default_curves(**tables, as_of=as_of)


ARREARS_EPISODES_SQL = """
    WITH daily AS (
        SELECT loan_id, as_of_date, max(days_past_due) AS days
        FROM delinquencies WHERE days_past_due IS NOT NULL GROUP BY ALL
    ),
    late AS (
        SELECT *, (SELECT min(c.as_of_date) FROM daily c
                   WHERE c.loan_id = d.loan_id AND c.as_of_date > d.as_of_date AND c.days < 30)
                  AS cured_on
        FROM daily d WHERE days >= 30
    )
    SELECT loan_id,
           (row_number() OVER (PARTITION BY loan_id ORDER BY min(as_of_date)))::INT AS episode,
           min(as_of_date) AS start_date, max(as_of_date) AS end_date, count(*) AS n_dates,
           max(days) AS worst_days, cured_on
    FROM late GROUP BY loan_id, cured_on
"""


def arrears_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's arrears episodes, with their maximum days past due and cure date."""
    return arrears.find_arrears_episodes(read_table(spark, data_dir, "delinquencies"))


CUSTOMER_EXPOSURE_SQL = """
    WITH per_loan AS (
        SELECT *,
               (SELECT sum(payment_amount) FROM payments WHERE loan_id = l.loan_id) AS paid,
               (SELECT max(days_past_due) FROM delinquencies WHERE loan_id = l.loan_id) AS days,
               (SELECT bool_or(default_flag) FROM delinquencies WHERE loan_id = l.loan_id) AS bad
        FROM loans l
    )
    SELECT customer_id, region, count(DISTINCT account_id) AS n_accounts, count(loan_id) AS n_loans,
           coalesce(sum(principal_amount), 0)::DECIMAL(24,2) AS total_principal,
           coalesce(sum(outstanding_balance), 0)::DECIMAL(24,2) AS total_outstanding,
           coalesce(sum(paid), 0)::DECIMAL(24,2) AS total_paid,
           max(days) AS max_days_past_due, count(*) FILTER (bad) AS n_defaulted_loans,
           rank() OVER (PARTITION BY region ORDER BY total_outstanding DESC) AS region_rank
    FROM customers LEFT JOIN accounts USING (customer_id) LEFT JOIN per_loan USING (account_id)
    GROUP BY customer_id, region
"""


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate balances and payments per customer and rank by debt within each region."""
    table_names = ("customers", "accounts", "loans", "payments", "delinquencies")
    return exposure.customer_exposure(**read_export(spark, data_dir, *table_names))


DEBT_CONCENTRATION_SQL = """
    WITH debtors AS (
        SELECT region, sum(outstanding_balance) AS debt,
               debt::DOUBLE / sum(debt) OVER (PARTITION BY region) AS share
        FROM loans JOIN accounts USING (account_id) JOIN customers USING (customer_id)
        WHERE outstanding_balance > 0 GROUP BY region, customer_id
    )
    SELECT region, count(*) AS n_debtors, sum(debt)::DECIMAL(24,2) AS outstanding,
           max(share) AS largest_share, sum(share * share) AS herfindahl_index
    FROM debtors GROUP BY region
"""


def debt_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl index and largest customer share of outstanding debt per region."""
    tables = read_export(spark, data_dir, "customers", "accounts", "loans")
    return exposure.debt_concentration(**tables)


LINKED_CUSTOMERS_SQL = """
    WITH RECURSIVE people AS (
        SELECT customer_id, birth_date,
               if(trim(external_customer_id, ' ') <> '', external_customer_id, NULL) AS legacy_id,
               nullif(lower(trim(first_name, ' ')), '') AS first_name,
               nullif(lower(trim(last_name, ' ')), '') AS last_name
        FROM customers
    ),
    links(a, b) AS (
        SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (legacy_id)
        UNION
        SELECT a.customer_id, b.customer_id
        FROM people a JOIN people b USING (birth_date, first_name, last_name)
    ),
    reached(customer_id, other) AS (
        SELECT customer_id, customer_id FROM customers
        UNION SELECT customer_id, b FROM reached JOIN links ON a = other
    ),
    members AS (SELECT customer_id, min(other) AS borrower_id FROM reached GROUP BY customer_id)
    SELECT * FROM members JOIN (
        SELECT borrower_id, count(DISTINCT customer_id) AS n_customers, count(loan_id) AS n_loans,
               coalesce(sum(outstanding_balance), 0)::DECIMAL(24,2) AS total_outstanding
        FROM members LEFT JOIN accounts USING (customer_id) LEFT JOIN loans USING (account_id)
        GROUP BY borrower_id
    ) USING (borrower_id)
"""


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer records to borrowers by entity resolution and total each borrower's debt."""
    tables = read_export(spark, data_dir, "customers", "accounts", "loans")
    return exposure.linked_customers(**tables)


DEFAULT_RATE_BY_BUREAU_SCORE_SQL = f"""
    WITH scored AS (
        SELECT outcome, score_source, (50 * floor(score_value / 50))::INT AS score_band
        FROM loans JOIN ({LOAN_OUTCOMES_SQL}) USING (loan_id)
        LEFT JOIN accounts a USING (account_id)
        LEFT JOIN credit_history h ON h.customer_id = a.customer_id
            AND score_value IS NOT NULL AND report_date <= origination_date
        WHERE origination_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY loan_id
            ORDER BY report_date DESC, h.created_at DESC, credit_history_id DESC
        )
    )
    SELECT score_source, score_band, count(*) AS n_loans, sum(outcome)::BIGINT AS n_defaulted,
           avg(outcome) AS default_rate
    FROM scored GROUP BY ALL
"""


def default_rate_by_bureau_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by bureau and credit score band at loan origination."""
    tables = read_export(
        spark, data_dir, "loans", "accounts", "credit_history", "delinquencies"
    )
    return exposure.default_rate_by_bureau_score(**tables)


EXPECTED_LOSS_SQL = f"""
    WITH scores AS (
        SELECT loan_id,
               last(probability ORDER BY snapshot_date, created_at, prediction_id) AS probability
        FROM predictions WHERE snapshot_date <= '{REPORTING_DATE}' GROUP BY loan_id
    )
    SELECT region, product_type, count(*) AS n_loans, count(probability) AS n_scored,
           sum(outstanding_balance)::DECIMAL(24,2) AS outstanding,
           sum(if(probability IS NULL, outstanding_balance, 0))::DECIMAL(24,2)
               AS unscored_outstanding,
           coalesce(sum(probability * outstanding_balance::DECIMAL(24,2)), 0)::DECIMAL(31,6)
               AS expected_loss
    FROM loans LEFT JOIN accounts USING (account_id) LEFT JOIN customers USING (customer_id)
    LEFT JOIN scores USING (loan_id)
    WHERE outstanding_balance > 0 GROUP BY ALL
"""


def expected_loss(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Sum outstanding balances weighted by latest default probability, per region and product."""
    tables = read_export(
        spark, data_dir, "loans", "accounts", "customers", "predictions"
    )
    return exposure.expected_loss(**tables, as_of=as_of)
