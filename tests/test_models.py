"""Test training, persistence, scoring and explanations on holdout data and by brute force."""

from __future__ import annotations

import json
from collections import defaultdict
from math import ceil
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from loanlens.errors import InputError
from loanlens.jobs import scoring, training
from loanlens.modeling import encoding, explain, metrics, training_file
from loanlens.modeling.monitoring import summarize_explanations
from loanlens.modeling.requests import INPUT_COLUMNS, get_valid_requests
from loanlens.plans import features, models, monitoring, streams
from loanlens.plans.common import LOAN_OUTCOMES_SQL, read_facts
from loanlens.plans.quality import CHANGE_CELLS_SQL
from loanlens.sources.export import read_table
from tests.builders import AS_OF, NOON, uid, write_csv
from tests.support import assert_matches_sql, assert_same_rows, run_sql, sample_export

SCORABLE_LOANS_SQL = """
    SELECT loan_id, customer_id
    FROM loans JOIN accounts USING (account_id) JOIN customers USING (customer_id)
    WHERE term_months IS NOT NULL AND birth_date IS NOT NULL
"""

EDITS_SQL = f"""
    SELECT change_id, loan_id, if(bool_or(reason IS NOT NULL OR raw_value IS NULL AND is_needed),
                                  'rejected', 'scored')
    FROM (
        SELECT *, column_name IN ('principal_amount', 'term_months', 'birth_date') AS is_needed
        FROM ({CHANGE_CELLS_SQL.replace("row_changes", "mixed_changes")})
    )
    JOIN ({SCORABLE_LOANS_SQL}) ON row_key = if(target_table = 'loans', loan_id, customer_id)
    WHERE change_kind = 'update' AND named
      AND (is_needed OR column_name IN ('product_type', 'gender', 'job'))
    GROUP BY ALL
"""

TEST_LOANS_SQL = f"""
    WITH tested AS (
        SELECT loan_id, outcome, probability AS champion_probability
        FROM predictions
        JOIN ({SCORABLE_LOANS_SQL}) USING (loan_id)
        JOIN ({LOAN_OUTCOMES_SQL}) USING (loan_id)
        WHERE run_id = (
            SELECT run_id FROM model_runs SEMI JOIN predictions USING (run_id)
            ORDER BY run_date DESC, run_id DESC LIMIT 1
        )
        QUALIFY 1 = row_number() OVER (
            PARTITION BY loan_id ORDER BY snapshot_date DESC, created_at DESC, prediction_id DESC
        )
    )
    SELECT *, (
        SELECT count(age + term_months)
        FROM ({features.LABELLED_FACTS_SQL}) ANTI JOIN tested USING (loan_id)
    ) AS n_train
    FROM tested
"""


def area_under_curve(rows):
    defaulted = np.array([row.probability_default for row in rows if row.target == 1])[
        :, None
    ]
    repaid = np.array([row.probability_default for row in rows if row.target == 0])
    return (defaulted > repaid).mean() + (defaulted == repaid).mean() / 2


def collect_with_feature_arrays(df):
    return df.withColumn("features", vector_to_array(col("features"))).collect()


@pytest.fixture(scope="module")
def export():
    return sample_export("sf0.01")


@pytest.fixture(scope="module")
def trained(spark, export):
    """Yield a store with a fitted model, patched into the built-in queries to avoid retraining."""
    store = models.trained_store(spark, export, "model_runs", "predictions")
    with pytest.MonkeyPatch.context() as monkeypatch:
        for module in (models, streams):
            monkeypatch.setattr(module, "trained_store", lambda *_: store)
        yield store


@pytest.fixture(scope="module")
def requests(spark, export):
    return read_table(spark, export, "score_requests")


@pytest.fixture(scope="module")
def applicants(requests):
    return {row.request_id: row for row in get_valid_requests(requests).collect()}


@pytest.fixture(scope="module")
def results(spark, export, trained):
    return models.score_batch(spark, export).collect()


@pytest.fixture(scope="module")
def scores(results):
    return {row.request_id: row for row in results if row.status == "scored"}


def test_holdout_matches_stratified_split_and_model_beats_chance(
    spark, export, trained
):
    holdout = models.train_and_evaluate(spark, export).collect()
    split = features.stratified_split(spark, export).collect()
    assert {row.delinquency_id for row in holdout} == {
        row.delinquency_id for row in split if row.split == "test"
    }
    assert len(holdout) == ceil(len(split) / 5)
    assert all(
        row.prediction_label == (row.probability_default > 0.5) for row in holdout
    )
    assert area_under_curve(holdout) >= 0.65

    for cell in trained[training.HOLDOUT_CONFUSION].collect():
        assert cell.n == sum(
            (row.target, row.prediction_label) == cell[:2] for row in holdout
        )
    expected_accuracy = fmean(row.target == row.prediction_label for row in holdout)
    assert models.holdout_report(spark, export).first().accuracy == pytest.approx(
        expected_accuracy
    )


def test_every_request_is_scored_or_rejected_once(
    requests, applicants, results, scores
):
    assert scores.keys() == applicants.keys()
    assert (
        len(results)
        == len({row.request_id for row in results})
        == requests.distinct().count()
    )
    assert {tuple(row)[2:] for row in results if row.status == "rejected"} == {
        (None,) * 4
    }
    for row in scores.values():
        percent = row.probability_default * 100
        assert row.verdict == ("alert" if percent > 50 else "approved")
        assert float(row.probability_percent) == pytest.approx(percent, abs=0.005)


def test_larger_amounts_score_higher(applicants, scores):
    pairs = [
        (applicants[key].principal_amount, row.probability_default)
        for key, row in scores.items()
    ]
    large_loan_mean_score = fmean(score for amount, score in pairs if amount > 5_000)
    assert large_loan_mean_score > fmean(
        score for amount, score in pairs if amount < 2_000
    )


def test_streaming_scores_match_batch_scores(spark, export, results):
    streamed_df = streams.score_stream(spark, export).drop("sent_at")
    assert_same_rows(streamed_df.collect(), [row[:4] for row in results])


def test_identical_inputs_get_identical_scores_across_scenarios(
    spark, export, applicants, scores
):
    rows = models.what_if_scores(spark, export).collect()
    assert len(rows) == 5 * len(applicants) and any(
        row.probability_change for row in rows
    )
    by_inputs = {
        tuple(applicants[key])[1:]: row.probability_default
        for key, row in scores.items()
    }
    for row in rows:
        base_score = scores[row.request_id].probability_default
        inputs = (
            applicants[row.request_id].asDict() | explain.FORM_SCENARIOS[row.scenario]
        )
        assert all(row[name] == inputs[name] for name in INPUT_COLUMNS if name in row)
        expected_score = by_inputs.setdefault(
            tuple(inputs.values())[1:], row.probability_default
        )
        assert row.probability_default == expected_score
        assert row.probability_change == row.probability_default - base_score
        assert row.label_changed == (
            (base_score > 0.5) != (row.probability_default > 0.5)
        )


def test_custom_scenarios_are_scored_with_saved_model(
    trained, requests, applicants, scores
):
    key, row = next(iter(applicants.items()))
    scoring.score_scenarios(
        trained, requests, {"copy": {name: row[name] for name in INPUT_COLUMNS}}
    )
    counts = (
        trained[scoring.SCENARIO_SCORES]
        .groupBy("probability_default", "verdict")
        .count()
    )
    assert counts.collect() == [
        (scores[key].probability_default, scores[key].verdict, len(scores))
    ]
    for invalid_scenarios in (
        {},
        [1],
        {"a": 1},
        {"a": {"salary": 1}},
        {"a": {"age": "old"}},
    ):
        with pytest.raises(InputError, match="scenario"):
            scoring.score_scenarios(trained, requests, invalid_scenarios)


def test_proposed_edits_match_reference_sql(spark, export, trained):
    rows = models.score_proposed_edits(spark, export).collect()
    expected = run_sql(export, EDITS_SQL).to_pylist()
    assert_same_rows([row[:3] for row in rows], [row.values() for row in expected])
    for row in rows:
        if row.status == "rejected":
            assert set(row[3:]) == {None}
        else:
            assert row.verdict == (
                "alert" if row.probability_after > 0.5 else "approved"
            )


def test_champion_challenger_test_set_matches_reference_sql(spark, export):
    comparison_df = models.retrain_and_promote(spark, export)
    test_set_df = comparison_df.select(
        "loan_id", "outcome", "champion_probability", "n_train"
    )
    assert_matches_sql(test_set_df, export, TEST_LOANS_SQL)
    for name in ("champion", "challenger"):
        score_expr = f"double({name}_probability) AS probability_default"
        auc = area_under_curve(
            comparison_df.selectExpr("outcome AS target", score_expr).collect()
        )
        assert comparison_df.first()[f"{name}_auc"] == pytest.approx(auc)


def test_base_value_and_feature_contributions_sum_to_score(
    spark, export, trained, applicants, scores
):
    explanations = (
        models.explain_scores(spark, export).orderBy("feature_rank").collect()
    )
    (base_value,) = {row.base_value for row in explanations}
    contributions = defaultdict(dict)
    for row in explanations:
        contributions[row.request_id][row.feature] = row.contribution
    assert contributions.keys() == scores.keys()

    documents = dict(
        trained[scoring.EXPLANATIONS].select("request_id", "explain_json").collect()
    )
    by_loan_size = defaultdict(list)
    for key, by_feature in contributions.items():
        values = list(by_feature.values())
        assert sorted(by_feature) == sorted(INPUT_COLUMNS) and values == sorted(
            values, key=abs, reverse=True
        )
        assert base_value + sum(values) == pytest.approx(
            scores[key].probability_default, abs=1e-9
        )
        entries = [
            {"feature": name, "value": value} for name, value in by_feature.items()
        ]
        assert json.loads(documents[key]) == {"top": entries[:3]}
        by_loan_size[applicants[key].principal_amount > 5_000].append(
            by_feature["principal_amount"]
        )
    assert fmean(by_loan_size[True]) > fmean(by_loan_size[False])


def test_importances_sum_to_one_and_rank_amount_and_age_above_gender(
    spark, export, trained
):
    rows = models.feature_importance(spark, export).collect()
    rank = {row.column_name: row.importance_rank for row in rows}
    assert_same_rows(
        [row[:2] for row in rows],
        [row[:2] for row in features.model_columns(spark, export).collect()],
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert max(rank["principal_amount"], rank["age"]) < rank["gender_numeric"]


def test_summarizes_logged_explanations(trained):
    run_id = training.log_model_run(trained, "explained", "1", NOON)
    scoring.score_portfolio(trained, run_id, AS_OF, explain=True)
    logged_df = trained["predictions"].where(col("run_id") == run_id)
    summary = summarize_explanations(logged_df).collect()
    assert {row.feature for row in summary} <= set(INPUT_COLUMNS)
    assert sum(row.n_entries for row in summary) == 3 * logged_df.count() > 0


def test_decision_threshold_is_applied_before_rounding(frame, store):
    df = frame(
        [(uid(1), 0.50001), (uid(2), 0.5)], "loan_id string, probability_default double"
    )
    with store.transaction() as transaction:
        scoring.log_predictions(transaction, df, uid(9), AS_OF)
    logged_df = (
        store["predictions"].orderBy("loan_id").select("probability", "predicted_label")
    )
    assert [tuple(row) for row in logged_df.collect()] == [(0.5, True), (0.5, False)]


def test_training_file_without_target_column_raises(spark, tmp_path):
    with pytest.raises(InputError, match="no 'target' column"):
        training_file.read_training_set(
            spark, write_csv(tmp_path / "t.csv", ["age"], [[30]])
        )


def test_training_and_scoring_encode_edge_case_categories_identically(
    spark, store, awkward_export
):
    store.link_export(awkward_export)
    summary = training.build_training_set(store, AS_OF)
    training_set = training_file.read_training_set(
        spark, store.snapshot().artifact_path(training.TRAINING_SET)
    )
    assert {"job_skilled", "job_Skilled", "job_skilled ", "job_ñ\n😀"} < set(
        training_set.columns
    )
    assert summary == {
        "n_rows": training_set.records.count(),
        "n_columns": len(training_set.columns),
        "n_unlabelled": store[training.UNLABELLED].count(),
    }

    training_df, columns = training_file.split_features_label(training_set)
    facts = encoding.get_labelled_rows(read_facts(spark, awkward_export), AS_OF).where(
        encoding.has_required_features()
    )
    assert_same_rows(
        collect_with_feature_arrays(training_df),
        collect_with_feature_arrays(
            encoding.with_features(facts, columns).select(*training_df.columns)
        ),
    )


def test_feature_vector_follows_requested_column_order(frame):
    df = frame(
        [(30, "a", None), (40, "b", "x")], "age int, job string, product_type string"
    )
    encoded = encoding.with_features(df, ["product_type_x", "age", "job_a"])
    assert [row.features for row in collect_with_feature_arrays(encoded)] == [
        [0, 30, 1],
        [1, 40, 0],
    ]
    with pytest.raises(InputError, match="reads 'income'"):
        encoding.with_features(df, ["age", "income"])


def test_metrics_with_no_positive_predictions(frame):
    df = frame([(0, 0), (0, 0), (1, 0), (1, 0)], "actual int, predicted int")
    assert metrics.accuracy(df).first().accuracy == 0.5
    assert_same_rows(
        metrics.confusion_matrix(df).collect(),
        [(0, 0, 2), (0, 1, 0), (1, 0, 2), (1, 1, 0)],
    )
    positive_class = metrics.classification_report(df).where("label = '1'").first()
    assert tuple(positive_class) == ("1", 0, 0, 0, 2, 0.5)


def test_distributed_auc_matches_brute_force(trained):
    holdout_df = trained[training.HOLDOUT_SCORES]
    df = holdout_df.withColumnsRenamed(
        {"target": "actual", "probability_default": "probability"}
    )
    assert metrics.compute_ranking_metrics(df).first().auc == pytest.approx(
        area_under_curve(holdout_df.collect())
    )


def test_logistic_baseline_matches_newtons_method(spark, export):
    rows = (
        run_sql(export, features.BUILD_TRAINING_SET_SQL)
        .to_pandas()
        .dropna(subset=["age", "term_months"])
    )
    indicators = [list(digits) for digits in rows.indicators]
    x = np.hstack([rows[list(encoding.NUMERIC_FEATURES)], indicators]).astype(float)
    x = np.hstack(
        [np.ones((len(x), 1)), (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)]
    )
    y = rows.target.to_numpy()
    weight = 1 / (2 * np.bincount(y)[y])
    penalty = np.diag([0, *[0.01] * (x.shape[1] - 1)])
    coef = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ coef))
        coef -= np.linalg.solve(
            (x.T * weight * p * (1 - p)) @ x + penalty,
            x.T @ (weight * (p - y)) + penalty @ coef,
        )

    fitted = dict(models.logistic_baseline(spark, export).drop("target").collect())
    assert fitted == pytest.approx(dict(zip(rows.delinquency_id, p)), abs=1e-7)


def test_behaviour_model_predicts_future_defaults(spark):
    scored = models.backtest_behaviour_model(spark, sample_export("sf0.1")).collect()
    assert len(scored) >= 1_000 and area_under_curve(scored) >= 0.72


def test_models_return_no_rows_for_empty_export(spark, empty_export):
    assert models.logistic_baseline(spark, empty_export).isEmpty()
    assert models.backtest_behaviour_model(spark, empty_export).isEmpty()
    assert models.retrain_and_promote(spark, empty_export).isEmpty()


def test_calibration_is_monotonic_and_preserves_default_rate_per_run(
    spark, awkward_export
):
    points = (
        monitoring.calibrate_scores(spark, awkward_export)
        .orderBy("probability")
        .toPandas()
    )
    for _, run in points.groupby("run_id"):
        assert run.calibrated_probability.is_monotonic_increasing
        assert run.calibrated_probability @ run.n_predictions == pytest.approx(
            run.n_defaults.sum()
        )
