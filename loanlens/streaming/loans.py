"""Streaming loan monitoring over payments, delinquency observations and predictions.

No watermark is used, because arbitrarily late records must still correct their monthly balance,
alert or prediction outcome. Each micro-batch writes only the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from loanlens.functions.credit import in_arrears, in_default
from loanlens.functions.dates import month_start
from loanlens.operators.joins import plan_hot_key_slices, lookup, spread_over_grid
from loanlens.operators.projection import union_by_name
from loanlens.sources.scratch import materialize
from loanlens.sources.store import Store, Transaction
from loanlens.streaming.sink import write_to_store

MONTHLY_BALANCES = "monthly_balances"
DEFAULT_ALERTS = "default_alerts"
PREDICTION_OUTCOMES = "prediction_outcomes"
OUTCOME_DAYS = 92
ROWS_PER_SLICE = 2_000

_ARRIVALS = "prediction_outcome_arrivals"
_SCORED = (
    "prediction_id",
    "run_id",
    "loan_id",
    "snapshot_date",
    "probability",
    "predicted_label",
)
_OBSERVED = ("delinquency_id", "loan_id", "as_of_date", "default_flag")


def maintain_monthly_balances(
    store: Store, payments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_balances``: payments and maximum balance per stored loan and month."""
    monthly_df = payments.groupBy(
        "loan_id", month_start(col("payment_date")).alias("month")
    ).agg(
        count("*").alias("n_payments"),
        F.sum("payment_amount").alias("total_paid_in_month"),
        F.max("balance_after").alias("closing_balance"),
    )

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        matched_df = batch_df.join(
            transaction.before["loans"].select("loan_id"), "loan_id"
        )
        transaction.upsert(MONTHLY_BALANCES, matched_df, ["loan_id", "month"])

    return write_to_store(
        monthly_df, store, MONTHLY_BALANCES, upsert_batch, "update", interval
    )


def raise_default_alerts(
    store: Store, delinquencies: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``default_alerts``: one row per defaulted loan, with its recovery date if any.

    A late-arriving default can move the recovery to any later date, so the state keeps every
    distinct date on which a loan was not in arrears. That set is bounded at one entry per day.
    """
    as_of_date = col("as_of_date")
    days_past_due = col("days_past_due")
    loans_df = delinquencies.groupBy("loan_id").agg(
        F.min(when(in_default(days_past_due), as_of_date)).alias("first_date"),
        F.max(when(in_default(days_past_due), as_of_date)).alias("last_date"),
        count_if(in_default(days_past_due)).alias("n_observations"),
        F.max(days_past_due).alias("worst_days"),
        collect_set(when(~in_arrears(days_past_due), as_of_date)).alias("calm_dates"),
    )
    recovered_on = array_min(
        F.filter("calm_dates", lambda date: date > col("last_date"))
    )
    alerts_df = loans_df.filter(col("n_observations") > 0).withColumn(
        "recovered_on", recovered_on
    )

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(DEFAULT_ALERTS, batch_df, ["loan_id"])

    return write_to_store(
        alerts_df.drop("calm_dates"),
        store,
        DEFAULT_ALERTS,
        upsert_batch,
        "update",
        interval,
    )


def match_prediction_outcomes(
    store: Store,
    predictions: DataFrame,
    delinquencies: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``prediction_outcomes``: labelled observations in the 92 days after a prediction.

    Either side can arrive arbitrarily late, so all events are retained, in a table rather than in
    streaming state. Each micro-batch is joined to earlier events for the same loans and date range,
    and loan IDs that have become hot keys are salted to mitigate skew.
    """
    events_df = union_by_name(
        predictions.select(*_SCORED), delinquencies.select(*_OBSERVED).dropna()
    )

    def join_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_df = materialize(batch_df)
        history_df = transaction.before.get(_ARRIVALS)
        df = new_df.withColumn("is_new", lit(True))
        if history_df is not None:
            df = union_by_name(
                df, materialize(_find_join_candidates(history_df, new_df))
            )
        transaction.append(PREDICTION_OUTCOMES, _join_predictions_to_outcomes(df))
        transaction.append(_ARRIVALS, new_df)

    loan_events_df = events_df.filter(isnotnull("loan_id"))
    return write_to_store(
        loan_events_df, store, PREDICTION_OUTCOMES, join_batch, interval=interval
    )


def _find_join_candidates(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    date = coalesce("snapshot_date", "as_of_date")
    start = date_sub(F.min(date), OUTCOME_DAYS)
    end = date_add(F.max(date), OUTCOME_DAYS)
    epoch_days = new_df.agg(unix_date(start), unix_date(end)).first()
    bounds = [date_from_unix_date(lit(epoch_day)) for epoch_day in epoch_days]
    is_in_range = col("snapshot_date").between(*bounds) | col("as_of_date").between(
        *bounds
    )
    in_range_df = history_df.filter(is_in_range)
    return lookup(
        in_range_df, new_df.select("loan_id").distinct(), ["loan_id"], "left_semi"
    )


def _join_predictions_to_outcomes(df: DataFrame) -> DataFrame:
    """Join predictions to observations, returning the pairs in which at least one side is new."""
    sides = [
        df.filter(isnotnull(cols[0])).select(*cols, "is_new")
        for cols in (_SCORED, _OBSERVED)
    ]
    salt_plan_df = materialize(plan_hot_key_slices(*sides, "loan_id", ROWS_PER_SLICE))
    scores_df, outcomes_df = spread_over_grid(*sides, "loan_id", salt_plan_df)

    def to_date_bucket(date: Column) -> Column:
        return floor(unix_date(date) / OUTCOME_DAYS)

    bounds = [
        to_date_bucket(date_add("snapshot_date", days)) for days in (1, OUTCOME_DAYS)
    ]
    scores_df = scores_df.withColumn("period", explode(sequence(*bounds)))
    outcomes_df = outcomes_df.withColumn("period", to_date_bucket(col("as_of_date")))
    days_later = datediff("as_of_date", "snapshot_date")
    join_keys = ["loan_id", "period", "_cell"]
    new_scores_df = scores_df.filter("is_new").join(outcomes_df, join_keys)
    old_scores_df = scores_df.filter(isnull("is_new")).join(
        outcomes_df.filter("is_new"), join_keys
    )
    return (
        new_scores_df.union(old_scores_df)
        .filter(days_later.between(1, OUTCOME_DAYS))
        .select(
            "prediction_id",
            "delinquency_id",
            "run_id",
            "loan_id",
            "probability",
            "default_flag",
            days_later.alias("days_later"),
            (col("predicted_label") == col("default_flag")).alias("correct"),
        )
    )
