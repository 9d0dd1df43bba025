"""Model input queries: training set, train/test split, encoded requests and behaviour features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import training
from loanlens.modeling import behaviour, encoding, requests, training_file
from loanlens.modeling.encoding import TARGET, Vocabulary
from loanlens.modeling.training_file import KEY_COLUMN
from loanlens.operators import sampling
from loanlens.plans.common import (
    FACTS_SQL,
    REPORTING_DATE,
    json_object_sql,
    read_counted_facts,
    read_facts,
    create_scratch_store,
)
from loanlens.portfolio.facts import FACT_TABLES, filter_labelled
from loanlens.sources.export import read_export, read_table
from loanlens.sources.literals import small_frame
from loanlens.sources.scratch import materialize, scratch_path


def _fit_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.fit(
        filter_labelled(read_counted_facts(spark, data_dir)), weight="n_facts"
    )


LABELLED_FACTS_SQL = f"""
    SELECT *, ({REPORTING_DATE.year} - year(birth_date))::INT AS age, default_flag::INT AS target
    FROM ({FACTS_SQL}) WHERE default_flag IS NOT NULL
"""

MODEL_COLUMNS_SQL = f"""
    WITH levels AS (
        SELECT source_field, level, count(*) AS n_facts
        FROM ({LABELLED_FACTS_SQL}) UNPIVOT (level FOR source_field IN (job, product_type))
        GROUP BY source_field, level
        QUALIFY row_number() OVER (PARTITION BY source_field ORDER BY level) > 1
    )
    SELECT (3 + row_number() OVER (ORDER BY source_field, level))::INT AS position,
           source_field || '_' || level AS column_name, *
    FROM levels
    UNION ALL
    SELECT unnest([0, 1, 2, 3]),
           unnest(['principal_amount', 'term_months', 'age', 'gender_numeric']), NULL, NULL, NULL
"""


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the ordered list of feature columns shared by training and scoring."""
    path = scratch_path(spark, "vocabulary")
    _fit_vocabulary(spark, data_dir).save(path)
    return Vocabulary.load(spark, path).describe()


_INDICATOR_DIGITS_SQL = """
    SELECT coalesce(string_agg(
        if(level = if(source_field = 'job', job, product_type), '1', '0'), '' ORDER BY position
    ), '') FROM features WHERE level IS NOT NULL
"""

BUILD_TRAINING_SET_SQL = f"""
    WITH features AS ({MODEL_COLUMNS_SQL})
    SELECT delinquency_id, principal_amount, term_months, age,
           if(gender = 'male', 1, 0) AS gender_numeric, target,
           (SELECT column_name FROM features WHERE column_name = 'job_' || job) AS job_column,
           (SELECT column_name FROM features WHERE column_name = 'product_type_' || product_type)
               AS product_column,
           ({_INDICATOR_DIGITS_SQL}) AS indicators
    FROM ({LABELLED_FACTS_SQL})
"""


def build_training_set(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Write the encoded training set and read it back with one-hot columns as a digit string."""
    store = create_scratch_store(spark, data_dir, *FACT_TABLES)
    training.build_training_set(store, as_of)
    path = store.snapshot().artifact_path(training.TRAINING_SET)
    return training_file.collapse_indicator_columns(
        training_file.read_training_set(spark, path)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows with all required features 80/20 into train and test, stratified by target."""
    labelled = encoding.get_labelled_rows(read_facts(spark, data_dir), REPORTING_DATE)
    keys = materialize(
        labelled.filter(encoding.has_required_features()).select(KEY_COLUMN, TARGET)
    )
    return sampling.stratified_split(keys, TARGET, KEY_COLUMN)


BALANCED_CLASS_WEIGHTS_SQL = f"""
    WITH classes AS (
        SELECT target, count(*) AS n_rows, sum(n_rows) OVER () AS n, (n + 4) // 5 AS t
        FROM ({LABELLED_FACTS_SQL}) WHERE age IS NOT NULL AND term_months IS NOT NULL
        GROUP BY target
    ),
    quotas AS (
        SELECT target, n_rows, (t * n_rows // n + (
            row_number() OVER (ORDER BY t * n_rows % n DESC, target)
                <= t - sum(t * n_rows // n) OVER ()
        )::INT)::BIGINT AS n_test
        FROM classes
    )
    SELECT *, n_rows - n_test AS n_train,
           sum(n_train) OVER () / nullif(n_train * count(*) FILTER (n_train > 0) OVER (), 0)
               AS weight
    FROM quotas
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, train/test sizes and balanced training weight of each class."""
    labelled = encoding.get_labelled_rows(
        read_counted_facts(spark, data_dir), REPORTING_DATE
    )
    sizes = sampling.count_by_class(
        labelled.filter(encoding.has_required_features()), TARGET, weight="n_facts"
    )
    n_test = sampling.allocate_holdout_sizes(sizes)
    n_train = {label: size - n_test[label] for label, size in sizes.items()}
    weights = sampling.compute_balanced_weights(n_train)
    return small_frame(
        spark,
        [
            (label, sizes[label], n_test[label], n_train[label], weights.get(label))
            for label in sizes
        ],
        "target int, n_rows bigint, n_test bigint, n_train bigint, weight double",
    )


def _request_number_sql(name: str) -> str:
    return rf"""
        if(regexp_full_match(doc ->> '{name}', ' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *'),
           try_cast(doc ->> '{name}' AS DOUBLE), NULL)
    """


VALIDATE_REQUESTS_SQL = f"""
    WITH documents AS (
        SELECT DISTINCT request_id,
               {json_object_sql("body")} AS doc,
               {_request_number_sql("principal_amount")} AS amount,
               {_request_number_sql("term_months")} AS term,
               {_request_number_sql("age")} AS years
        FROM score_requests
    )
    SELECT request_id, if(isfinite(amount), amount, NULL) AS principal_amount,
           if(term = floor(term), try_cast(term AS INT), NULL) AS term_months,
           if(years = floor(years), try_cast(years AS INT), NULL) AS age,
           if(json_type(doc, 'gender') = 'VARCHAR', doc ->> 'gender', NULL) AS gender,
           if(json_type(doc, 'job') = 'VARCHAR', doc ->> 'job', NULL) AS job,
           if(json_type(doc, 'product_type') = 'VARCHAR', doc ->> 'product_type', NULL)
               AS product_type,
           if(doc IS NULL, 'body', concat_ws(',',
               if(principal_amount IS NULL, 'principal_amount', NULL),
               if(term_months IS NULL, 'term_months', NULL), if(age IS NULL, 'age', NULL),
               if(gender IS NULL, 'gender', NULL), if(job IS NULL, 'job', NULL),
               if(product_type IS NULL, 'product_type', NULL))) AS errors,
           errors = '' AS is_valid
    FROM documents
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scoring request into six typed inputs and report any validation errors."""
    validated = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return validated.select("request_id", *requests.INPUT_COLUMNS, "errors", "is_valid")


CHECK_REQUEST_DOMAIN_SQL = f"""
    SELECT request_id, concat_ws(',',
        if(principal_amount BETWEEN 250 AND 20000, NULL, 'principal_amount'),
        if(term_months BETWEEN 4 AND 72, NULL, 'term_months'),
        if(age BETWEEN 18 AND 75, NULL, 'age'),
        if(gender IN ('male', 'female', 'other'), NULL, 'gender'),
        if(job IN {requests.FORM_CHOICES["job"]}, NULL, 'job'),
        if(product_type IN {requests.FORM_CHOICES["product_type"]}, NULL, 'product_type')
    ) AS warnings, if(warnings = '', 0, len(split(warnings, ',')))::INT AS n_warnings
    FROM ({VALIDATE_REQUESTS_SQL}) WHERE is_valid
"""


def check_request_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid requests with inputs outside the application form's ranges or allowed values."""
    valid_requests = requests.get_valid_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return requests.check_request_domain(valid_requests).select(
        "request_id", "warnings", "n_warnings"
    )


ENCODE_REQUESTS_SQL = f"""
    WITH features AS ({MODEL_COLUMNS_SQL}), seen AS ({LABELLED_FACTS_SQL})
    SELECT request_id, principal_amount, term_months, age,
           if(gender = 'male', 1, 0) AS gender_numeric, ({_INDICATOR_DIGITS_SQL}) AS indicators,
           (NOT EXISTS (FROM seen WHERE job = r.job))::INT
               + (NOT EXISTS (FROM seen WHERE product_type = r.product_type))::INT AS n_unseen
    FROM ({VALIDATE_REQUESTS_SQL}) r WHERE is_valid
"""


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid requests into the same feature columns used for training."""
    valid_requests = requests.get_valid_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return encoding.encode_requests(valid_requests, _fit_vocabulary(spark, data_dir))


DEFAULT_WITHIN_HORIZON_SQL = f"""
    WITH snapshots AS (
        SELECT DISTINCT loan_id, snapshot_date,
               last_day(snapshot_date + INTERVAL 6 MONTH) AS horizon_end
        FROM feature_store
    )
    SELECT s.*, count(days_past_due) AS n_observations, max((days_past_due > 90)::INT) AS target,
           min(as_of_date) FILTER (days_past_due > 90) AS first_default_date,
           horizon_end <= '{REPORTING_DATE}' AS complete
    FROM snapshots s LEFT JOIN delinquencies d
      ON d.loan_id = s.loan_id AND as_of_date > snapshot_date AND as_of_date <= horizon_end
    GROUP BY ALL
"""


def default_within_horizon(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Label each loan snapshot by whether the loan defaults within the next six months."""
    snapshots = behaviour.get_loan_snapshots(
        read_table(spark, data_dir, "feature_store")
    )
    delinquencies = read_table(spark, data_dir, "delinquencies")
    return behaviour.label_default_within_horizon(snapshots, delinquencies, as_of)


def _available_at_snapshot_sql(event_date_col: str) -> str:
    return f"greatest({event_date_col}, make_timestamp(epoch_us(created_at))::DATE) <= snapshot_date"


POINT_IN_TIME_FEATURES_SQL = f"""
    SELECT loan_id, snapshot_date, paid.*,
           (SELECT max(days_past_due) FROM delinquencies
            WHERE loan_id = s.loan_id AND {_available_at_snapshot_sql("as_of_date")}) AS max_days_past_due,
           (SELECT last(score_value ORDER BY report_date, created_at, credit_history_id)
            FROM credit_history
            WHERE customer_id = s.customer_id AND score_value IS NOT NULL
              AND {_available_at_snapshot_sql("report_date")}) AS bureau_score
    FROM (
        SELECT DISTINCT loan_id, snapshot_date, customer_id
        FROM feature_store JOIN loans USING (loan_id) LEFT JOIN accounts USING (account_id)
    ) s, LATERAL (
        SELECT count(*) FILTER (snapshot_date - payment_date < 90) AS n_payments_90d,
               coalesce(sum(payment_amount) FILTER (snapshot_date - payment_date < 90), 0)
                   ::DECIMAL(24,2) AS paid_90d,
               min(snapshot_date - payment_date)::INT AS days_since_payment
        FROM payments WHERE loan_id = s.loan_id AND {_available_at_snapshot_sql("payment_date")}
    ) paid
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build payment, delinquency and credit report features from data known at each snapshot."""
    snapshots = behaviour.get_loan_snapshots(
        read_table(spark, data_dir, "feature_store")
    )
    table_names = ("loans", "accounts", "payments", "delinquencies", "credit_history")
    return behaviour.build_point_in_time_features(
        snapshots, **read_export(spark, data_dir, *table_names)
    )
