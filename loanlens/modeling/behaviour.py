"""Point-in-time behaviour features and labels for loan snapshots, without look-ahead leakage."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    inline,
    isnotnull,
    last_day,
    lit,
    struct,
    when,
)

from loanlens.functions.credit import in_default
from loanlens.functions.dates import utc_date
from loanlens.modeling.encoding import TARGET
from loanlens.modeling.forest import ForestSettings, train_forest
from loanlens.operators.joins import lookup
from loanlens.operators.ordered import as_of_join
from loanlens.operators.projection import union_by_name
from loanlens.operators.sampling import count_by_class
from loanlens.portfolio.exposure import REPORT_ORDER
from loanlens.sources.scratch import materialize

SNAPSHOT_KEY = ("loan_id", "snapshot_date")
BEHAVIOUR_MEASURES = (
    "n_payments_90d",
    "paid_90d",
    "days_since_payment",
    "max_days_past_due",
    "bureau_score",
)
BEHAVIOUR_FEATURES = (*BEHAVIOUR_MEASURES, "principal_amount", "term_months")

_RECENT_DAYS = 90
# Lower than any real value, so a single tree split can isolate missing values.
_MISSING_SENTINEL = -1e15


def get_loan_snapshots(feature_store: DataFrame) -> DataFrame:
    """Return the distinct ``(loan_id, snapshot_date)`` pairs in the feature store."""
    return feature_store.select(*SNAPSHOT_KEY).distinct()


def label_default_within_horizon(
    snapshots: DataFrame, delinquencies: DataFrame, as_of: date, horizon_months: int = 6
) -> DataFrame:
    """Label each snapshot 1 if its loan is observed in default within the horizon, otherwise 0.

    ``target`` is null if there are no observations, and ``complete`` indicates whether the horizon
    had ended by ``as_of``. Both sides of the join have one row per loan and day.
    """
    daily_status = (
        delinquencies.filter(isnotnull("days_past_due"))
        .groupBy(col("loan_id").alias("observed_loan"), "as_of_date")
        .agg(
            count("*").alias("n"), in_default(F.max("days_past_due")).alias("defaulted")
        )
    )
    within_horizon = [
        col("loan_id") == col("observed_loan"),
        col("as_of_date") > col("snapshot_date"),
        col("as_of_date") <= col("horizon_end"),
    ]
    labels = (
        snapshots.withColumn(
            "horizon_end", last_day(add_months("snapshot_date", horizon_months))
        )
        .join(daily_status, within_horizon, "left")
        .groupBy(*SNAPSHOT_KEY, "horizon_end")
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("n_observations"),
            F.max(col("defaulted").cast("int")).alias(TARGET),
            F.min(when(col("defaulted"), col("as_of_date"))).alias(
                "first_default_date"
            ),
        )
    )
    return labels.withColumn("complete", col("horizon_end") <= as_of)


def build_point_in_time_features(
    snapshots: DataFrame,
    loans: DataFrame,
    accounts: DataFrame,
    payments: DataFrame,
    delinquencies: DataFrame,
    credit_history: DataFrame,
) -> DataFrame:
    """Compute ``BEHAVIOUR_MEASURES`` for stored loans from the rows available at each snapshot.

    A row becomes available on the later of its event date and its ingestion date, so late-arriving
    data never changes an earlier snapshot.
    """
    loan_customers = loans.select("loan_id", "account_id").join(
        accounts, "account_id", "left"
    )
    loan_customers = loan_customers.select("loan_id", "customer_id")
    bureau_scores = as_of_join(
        snapshots.join(loan_customers, "loan_id")
        .select("customer_id", "snapshot_date")
        .distinct(),
        credit_history.filter(isnotnull("score_value")),
        key="customer_id",
        on="snapshot_date",
        known_on=_available_date("report_date"),
        order=REPORT_ORDER,
        columns=["score_value"],
    ).withColumnRenamed("score_value", "bureau_score")
    measures = _compute_behaviour_measures(snapshots, payments, delinquencies).join(
        loan_customers, "loan_id"
    )
    features = lookup(measures, bureau_scores, ["customer_id", "snapshot_date"], "left")
    return features.select(*SNAPSHOT_KEY, *BEHAVIOUR_MEASURES)


def backtest_behaviour_model(
    features: DataFrame,
    labels: DataFrame,
    loans: DataFrame,
    train_end_date: date,
    test_date: date,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest on labelled snapshots up to ``train_end_date`` and score those on ``test_date``.

    The result is empty unless the training set contains both classes.
    """
    is_training = col("snapshot_date") <= train_end_date
    is_test = col("snapshot_date") == test_date
    feature_cols = [
        coalesce(col(name).cast("double"), lit(_MISSING_SENTINEL))
        for name in BEHAVIOUR_FEATURES
    ]
    examples = materialize(
        features.filter(is_training | is_test)
        .join(labels.filter(isnotnull(TARGET)), list(SNAPSHOT_KEY))
        .join(loans.select("loan_id", "principal_amount", "term_months"), "loan_id")
        .select(
            *SNAPSHOT_KEY,
            TARGET,
            array_to_vector(array(*feature_cols)).alias("features"),
        )
    )
    training = examples.filter(is_training)
    test = examples.filter(is_test)
    class_counts = count_by_class(training, TARGET)
    if len(class_counts) == 2:
        scored = train_forest(
            training, BEHAVIOUR_FEATURES, SNAPSHOT_KEY, settings, class_counts
        ).predict(test)
    else:
        placeholder_cols = {"probability_default": lit(0.0), "prediction_label": lit(0)}
        scored = test.limit(0).withColumns(placeholder_cols)
    return scored.select("loan_id", TARGET, "probability_default", "prediction_label")


def _available_date(event_date_col: str) -> Column:
    return greatest(col(event_date_col), utc_date(col("created_at")))


def _compute_behaviour_measures(
    snapshots: DataFrame, payments: DataFrame, delinquencies: DataFrame
) -> DataFrame:
    """Compute payment and delinquency measures as running aggregates over each loan's timeline.

    A payment is added to the rolling totals when it becomes available and subtracted when it leaves
    the lookback window. Each payment therefore produces two events regardless of the number of
    snapshots, and the timeline has one row per day regardless of the number of payments.
    """
    available_date = _available_date("payment_date")
    expiry_date = date_add("payment_date", _RECENT_DAYS)
    deltas = array(
        struct(available_date.alias("day"), lit(1).alias("n")),
        struct(greatest(available_date, expiry_date).alias("day"), lit(-1).alias("n")),
    )
    events = [
        snapshots.withColumn("day", col("snapshot_date")),
        payments.select("loan_id", "payment_date", "payment_amount", inline(deltas)),
        delinquencies.select(
            "loan_id", "days_past_due", _available_date("as_of_date").alias("day")
        ),
    ]
    daily_totals = (
        union_by_name(*events)
        .groupBy("loan_id", "day")
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            F.sum("n").alias("n"),
            F.sum(col("payment_amount") * col("n").cast("decimal(1,0)")).alias("paid"),
            F.max("payment_date").alias("paid_on"),
            F.max("days_past_due").alias("days_past_due"),
        )
    )
    running_window = Window.partitionBy("loan_id").orderBy("day")
    timeline = daily_totals.select(
        *SNAPSHOT_KEY,
        F.sum("n").over(running_window).alias("n_payments_90d"),
        F.sum("paid").over(running_window).cast("decimal(24,2)").alias("paid_90d"),
        datediff("day", F.max("paid_on").over(running_window)).alias(
            "days_since_payment"
        ),
        F.max("days_past_due").over(running_window).alias("max_days_past_due"),
    )
    return timeline.filter(isnotnull("snapshot_date")).fillna(
        0, ["n_payments_90d", "paid_90d"]
    )
