"""Check that streaming jobs match batch results despite out-of-order data, crashes and restarts."""

from __future__ import annotations

from datetime import date
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from loanlens.plans import streams
from loanlens.session import STATE_STORE_SETTINGS
from loanlens.sources.export import export_path, stream_table, stream_parquet
from loanlens.sources.store import Store, Transaction
from loanlens.streaming import accounts, applications, loans, requests
from tests.builders import make_arrow_table, uid
from tests.support import assert_matches_sql

N_DELIVERIES = 3


@pytest.fixture
def store(store, awkward_export, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    store.link_export(awkward_export)
    return store


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that crashes a stream just before or after a micro-batch's store commit."""
    original_commit = Transaction.commit

    def run(start_query, after_commit):
        def failing_commit(transaction):
            is_micro_batch = bool(transaction.marks)
            if after_commit or not is_micro_batch:
                original_commit(transaction)
            if is_micro_batch:
                raise OSError("the machine is gone")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="is gone"
        ):
            patched.setattr(Transaction, "commit", failing_commit)
            start_query().awaitTermination()

    return run


@pytest.fixture
def run_roughly(spark, store, awkward_export, tmp_path, crash):
    """Run a job on out-of-order input chunks, restarting after post- and pre-commit crashes."""

    def run(job, *table_names):
        def write_chunk(index):
            for name in table_names:
                rows = pq.read_table(export_path(awkward_export, name))
                permutation = Random(0).sample(range(len(rows)), len(rows))
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(permutation[index::N_DELIVERIES]),
                    tmp_path / name / f"{index}.parquet",
                )

        def start_query():
            return job(
                store,
                *[
                    stream_parquet(spark, str(tmp_path / name), name, 1)
                    for name in table_names
                ],
            )

        write_chunk(0)
        crash(start_query, after_commit=True)
        write_chunk(1)
        crash(start_query, after_commit=False)
        write_chunk(2)
        start_query().awaitTermination()

    return run


def test_monthly_balances(run_roughly, store, awkward_export):
    run_roughly(loans.maintain_monthly_balances, "payments")
    assert_matches_sql(
        store[loans.MONTHLY_BALANCES], awkward_export, streams.PAID_MONTHS_SQL
    )


def test_default_alerts(run_roughly, store, awkward_export):
    run_roughly(loans.raise_default_alerts, "delinquencies")
    assert_matches_sql(
        store[loans.DEFAULT_ALERTS], awkward_export, streams.DEFAULT_ALERTS_SQL
    )


def test_request_monitor(run_roughly, store, awkward_export):
    run_roughly(requests.monitor_requests, "score_requests")
    assert_matches_sql(
        store[requests.HOURLY_REQUESTS], awkward_export, streams.HOURLY_REQUESTS_SQL
    )


def test_account_changes(run_roughly, store, awkward_export):
    run_roughly(accounts.follow_account_changes, "row_changes")
    merged = store["accounts"].drop("account_open_date", "created_at")
    assert_matches_sql(merged, awkward_export, streams.CHANGED_ACCOUNTS_SQL)


def test_prediction_outcomes_with_salted_join_key(
    run_roughly, store, awkward_export, monkeypatch
):
    monkeypatch.setattr(loans, "ROWS_PER_SLICE", 20)
    run_roughly(loans.match_prediction_outcomes, "predictions", "delinquencies")
    assert_matches_sql(
        store[loans.PREDICTION_OUTCOMES],
        awkward_export,
        streams.PREDICTION_OUTCOMES_SQL,
    )


def test_join_key_is_salted_once_it_becomes_hot(spark, tmp_path, monkeypatch):
    original_spread = loans.spread_over_grid
    cell_counts = []

    def spy_spread(*args):
        salted_dfs = original_spread(*args)
        cell_counts.append(salted_dfs[0].select("_cell").distinct().count())
        return salted_dfs

    monkeypatch.setattr(loans, "spread_over_grid", spy_spread)
    monkeypatch.setattr(loans, "ROWS_PER_SLICE", 10)
    new_store = Store(spark, str(tmp_path / "new"))
    row_templates = {
        "predictions": {"loan_id": uid(1), "snapshot_date": "2025-03-31"},
        "delinquencies": {
            "loan_id": uid(1),
            "as_of_date": "2025-04-30",
            "default_flag": True,
        },
    }
    for start, end in ((0, 2), (2, 30)):
        for name, row in row_templates.items():
            (tmp_path / name).mkdir(exist_ok=True)
            chunk = make_arrow_table(name, [row] * end)[start:]
            pq.write_table(chunk, tmp_path / name / f"{start}.parquet")
        feeds = [
            stream_parquet(spark, str(tmp_path / name), name) for name in row_templates
        ]
        loans.match_prediction_outcomes(new_store, *feeds).awaitTermination()
    pairs = new_store[loans.PREDICTION_OUTCOMES].select(
        "prediction_id", "delinquency_id"
    )
    assert sorted(pairs.collect()) == list(product(map(uid, range(1, 31)), repeat=2))
    assert cell_counts == [1, 9]


def test_state_store_defaults_to_rocksdb_when_provider_is_unset(
    spark, store, awkward_export
):
    session, (provider_key, _) = spark.newSession(), STATE_STORE_SETTINGS
    session.conf.unset(provider_key)
    query = loans.raise_default_alerts(
        store, stream_table(session, awkward_export, "delinquencies")
    )
    query.awaitTermination()
    assert (
        "rocksdb" in query.lastProgress.json
        and session.conf.get(provider_key, None) is None
    )
