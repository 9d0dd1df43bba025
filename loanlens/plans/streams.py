"""Run streaming jobs against an export until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs.scoring import request_results
from loanlens.plans.common import create_scratch_store
from loanlens.plans.features import CHECK_REQUEST_DOMAIN_SQL, VALIDATE_REQUESTS_SQL
from loanlens.plans.maintenance import latest_value_sql
from loanlens.plans.models import trained_store
from loanlens.plans.quality import DISTINCT_CHANGES_SQL
from loanlens.schema import ACCOUNTS
from loanlens.sources.export import stream_table
from loanlens.streaming import accounts, loans, requests

_ACCOUNT_COLUMNS = ("customer_id", "account_type", "account_status")


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming requests with exactly-once semantics."""
    store = trained_store(spark, data_dir)
    requests.score_stream(
        store, stream_table(spark, data_dir, "score_requests")
    ).awaitTermination()
    results = request_results(
        store[requests.LIVE_SCORES], store[requests.LIVE_REJECTED]
    )
    return results.select(
        "request_id", "sent_at", "status", "probability_default", "prediction_label"
    )


HOURLY_REQUESTS_SQL = f"""
    SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, channel,
           count(*) AS n_requests, count(*) FILTER (NOT is_valid) AS n_invalid,
           count(*) FILTER (n_warnings > 0) AS n_warned,
           max(principal_amount) FILTER (is_valid) AS max_amount
    FROM (SELECT DISTINCT * FROM score_requests)
    JOIN ({VALIDATE_REQUESTS_SQL}) USING (request_id)
    LEFT JOIN ({CHECK_REQUEST_DOMAIN_SQL}) USING (request_id)
    GROUP BY ALL
"""


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request volume, invalid messages and warnings per hour and channel."""
    store = create_scratch_store(spark, data_dir)
    request_stream = stream_table(spark, data_dir, "score_requests")
    requests.monitor_requests(store, request_stream).awaitTermination()
    return store[requests.HOURLY_REQUESTS]


PAID_MONTHS_SQL = """
    SELECT loan_id, date_trunc('month', payment_date)::DATE AS month, count(*) AS n_payments,
           sum(payment_amount)::DECIMAL(24,2) AS total_paid_in_month,
           max(balance_after) AS closing_balance
    FROM payments JOIN loans USING (loan_id) GROUP BY ALL
"""


def stream_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly balance table from the payment stream."""
    store = create_scratch_store(spark, data_dir, "loans")
    payments = stream_table(spark, data_dir, "payments")
    loans.maintain_monthly_balances(store, payments).awaitTermination()
    return store[loans.MONTHLY_BALANCES]


CHANGED_ACCOUNTS_SQL = f"""
    WITH changes AS (
        FROM ({DISTINCT_CHANGES_SQL})
        WHERE target_table = 'accounts' AND row_key IS NOT NULL
          AND (change_kind = 'delete' OR change_kind IN ('insert', 'update') AND doc IS NOT NULL)
    )
    SELECT coalesce(a.account_id, row_key) AS account_id,
           {", ".join(latest_value_sql(ACCOUNTS.field(name)) for name in _ACCOUNT_COLUMNS)},
           coalesce(max(changed_at), any_value(updated_at)) AS updated_at
    FROM accounts a FULL JOIN changes ON row_key = a.account_id
    GROUP BY 1
    HAVING count(*) FILTER (change_kind = 'delete') = 0
       AND count(*) FILTER (a.account_id IS NOT NULL OR change_kind = 'insert') > 0
"""


def stream_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the accounts table, in any arrival order."""
    store = create_scratch_store(spark, data_dir, "accounts")
    change_feed = stream_table(spark, data_dir, "row_changes")
    accounts.follow_account_changes(store, change_feed).awaitTermination()
    return store["accounts"].select("account_id", *_ACCOUNT_COLUMNS, "updated_at")


DEFAULT_ALERTS_SQL = """
    SELECT *, (SELECT min(as_of_date) FROM delinquencies
               WHERE loan_id = a.loan_id AND as_of_date > last_date AND days_past_due < 30)
              AS recovered_on
    FROM (
        SELECT loan_id, min(as_of_date) AS first_date, max(as_of_date) AS last_date,
               count(*) AS n_observations, max(days_past_due) AS worst_days
        FROM delinquencies WHERE days_past_due > 90 GROUP BY loan_id
    ) a
"""


def stream_default_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert for each loan ever observed more than 90 days past due."""
    store = create_scratch_store(spark, data_dir)
    delinquencies = stream_table(spark, data_dir, "delinquencies")
    loans.raise_default_alerts(store, delinquencies).awaitTermination()
    return store[loans.DEFAULT_ALERTS]


PREDICTION_OUTCOMES_SQL = """
    SELECT prediction_id, delinquency_id, run_id, loan_id, probability, default_flag,
           (as_of_date - snapshot_date)::INT AS days_later,
           predicted_label = default_flag AS correct
    FROM predictions JOIN delinquencies USING (loan_id)
    WHERE default_flag IS NOT NULL AND days_later BETWEEN 1 AND 92
"""


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to subsequent delinquency records, streaming both inputs."""
    store = create_scratch_store(spark, data_dir)
    predictions = stream_table(spark, data_dir, "predictions")
    delinquencies = stream_table(spark, data_dir, "delinquencies")
    loans.match_prediction_outcomes(
        store, predictions, delinquencies
    ).awaitTermination()
    return store[loans.PREDICTION_OUTCOMES]
