"""Test the output and idempotency of jobs that modify stored tables."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from loanlens.integrity.constraints import check_foreign_keys
from loanlens.integrity.history import loan_status_history
from loanlens.jobs import feature_store, maintenance, report
from loanlens.plans.maintenance import LOAN_STATUS_HISTORY_SQL
from loanlens.portfolio.views import monthly_balances
from loanlens.sources.export import read_export, read_table
from tests.builders import NOON, make_change, populate_store, uid, write_export
from tests.support import assert_matches_sql, assert_same_rows, records


def collect_rejection_reasons(store):
    return dict(store[maintenance.REFUSED].select("change_id", "reasons").collect())


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (maintenance.append_payment_batches, ["payments"]),
        (maintenance.update_loans, ["loans", maintenance.REFUSED]),
        (maintenance.upsert_customers, ["customers", maintenance.REFUSED]),
        (maintenance.delete_rows, ["customers", "payments", "predictions"]),
    ],
    ids=["append", "update", "upsert", "delete"],
)
def test_applying_change_feed_is_idempotent(spark, store, awkward_export, job, written):
    store.link_export(awkward_export)
    before = store.snapshot()
    feed = read_table(spark, awkward_export, "row_changes")
    job(store, feed)
    first_run = store.snapshot()
    job(store, feed)
    assert set(first_run[written[0]].collect()) != set(before[written[0]].collect())
    for name in written:
        assert_same_rows(store[name].collect(), first_run[name].collect())
    assert set(check_foreign_keys(first_run).collect()) <= set(
        check_foreign_keys(before).collect()
    )


def test_invalid_payment_rejects_entire_batch(store, table):
    populate_store(store, loans=[{}], payments=[{"loan_id": uid(1)}])
    payment = {
        "loan_id": uid(1),
        "payment_date": "2025-07-01",
        "payment_amount": " 40.125 ",
    }
    feed = table(
        "row_changes",
        make_change(1, "payments", "insert", uid(11), payment),
        make_change(2, "payments", "insert", uid(12), payment, batch_id=2),
        make_change(
            3, "payments", "insert", uid(1), payment | {"loan_id": uid(9)}, batch_id=2
        ),
    )
    maintenance.append_payment_batches(store, feed)
    maintenance.append_payment_batches(store, feed)
    _, inserted = records(store["payments"].orderBy("payment_id"))
    assert (inserted["payment_amount"], inserted["created_at"]) == (
        Decimal("40.13"),
        NOON + timedelta(minutes=1),
    )
    assert collect_rejection_reasons(store) == {
        2: [],
        3: ["payment_id: stored", "loan_id: orphan"],
    }


def test_late_payment_for_closed_batch_is_quarantined_once(store, table):
    populate_store(store, loans=[{}])
    payment = {"loan_id": uid(1), "payment_date": "2025-07-01", "payment_amount": "5"}
    feed = [
        make_change(n, "payments", "insert", uid(n), payment, batch_id=n // 3)
        for n in (1, 2, 3)
    ]
    for n_arrived in (1, 3, 3):
        maintenance.append_payment_batches(
            store, table("row_changes", *feed[:n_arrived] * 2)
        )
    assert sorted(row.payment_id for row in store["payments"].collect()) == [
        uid(1),
        uid(3),
    ]
    assert store[maintenance.REFUSED].select("change_id", "reasons").collect() == [
        (2, ["batch_id: closed"])
    ]
    assert sorted(
        maintenance.summarize_payment_batches(store.snapshot()).collect()
    ) == [
        (0, 2, 1, "appended", 1, 5),
        (1, 1, 0, "appended", 1, 5),
    ]


@pytest.mark.parametrize(
    ("job", "name", "both", "older_only"),
    [
        (maintenance.update_loans, "loans", "principal_amount", "outstanding_balance"),
        (maintenance.upsert_customers, "customers", "job", "region"),
    ],
)
def test_out_of_order_update_sets_only_columns_without_newer_updates(
    store, table, job, name, both, older_only
):
    populate_store(store, **{name: [{}]})
    for change_id, payload in ((2, {both: "2"}), (1, {both: "1", older_only: "1"})):
        job(
            store,
            table(
                "row_changes", make_change(change_id, name, "update", uid(1), payload)
            ),
        )
    (row,) = records(store[name])
    assert (int(row[both]), int(row[older_only])) == (2, 1)
    assert row["updated_at"] == NOON + timedelta(minutes=2)


def test_update_sets_payload_columns_and_updated_at_and_quarantines_invalid_changes(
    store, table
):
    loan = {
        "principal_amount": 100,
        "interest_rate": "0.1",
        "term_months": 12,
        "loan_status": "active",
    }
    populate_store(store, loans=[loan, loan])
    feed = table(
        "row_changes",
        make_change(
            2, "loans", "update", uid(1), {"interest_rate": None, "term_months": "soon"}
        ),
        make_change(
            1,
            "loans",
            "update",
            uid(1),
            {"interest_rate": "0.2", "loan_status": "closed"},
        ),
        make_change(3, "loans", "update", uid(1), {}),
        make_change(
            4,
            "loans",
            "update",
            uid(2),
            {"principal_amount": None, "loan_status": "closed"},
        ),
        make_change(5, "loans", "update", uid(9), {}),
        make_change(6, "loans", "update", uid(2), "[]"),
    )
    maintenance.update_loans(store, feed)
    loans_df = (
        store["loans"]
        .orderBy("loan_id")
        .select("interest_rate", "loan_status", "term_months", "updated_at")
    )
    assert [tuple(row.values()) for row in records(loans_df)] == [
        (None, "closed", 12, NOON + timedelta(minutes=3)),
        (Decimal("0.1"), "active", 12, NOON),
    ]
    assert collect_rejection_reasons(store) == {
        4: ["principal_amount: null"],
        5: ["loan_id: unknown"],
        6: ["payload: not_an_object"],
    }


def test_duplicate_payload_key_uses_last_value(store, table):
    populate_store(store)
    feed = table(
        "row_changes",
        make_change(
            1, "customers", "update", uid(1), '{"gender": "?", "gender": "other"}'
        ),
    )
    maintenance.upsert_customers(store, feed)
    assert store["customers"].first().gender == "other"


def test_customer_cascade_delete_keeps_predictions_and_unrelated_orphans(store, table):
    populate_store(
        store,
        customers=[{}],
        accounts=[{"customer_id": uid(1)}, {"customer_id": uid(9)}],
        loans=[{"account_id": uid(1)}],
        payments=[{"loan_id": uid(1)}],
        predictions=[
            {"loan_id": uid(1), "run_id": uid(5), "snapshot_date": "2025-06-30"}
        ],
    )
    feed = [
        make_change(1, "customers", "delete", uid(1)),
        make_change(2, "customers", "delete", uid(9)),
    ]
    maintenance.delete_rows(
        store,
        table("row_changes", *feed, make_change(3, "model_runs", "delete", uid(5))),
    )
    assert [row.account_id for row in store["accounts"].collect()] == [uid(2)]
    assert store["payments"].isEmpty()
    assert tuple(store["predictions"].select("loan_id", "run_id").first()) == (
        None,
        uid(5),
    )


def test_status_history_for_hot_key_is_merged_across_tasks(spark, tmp_path):
    flapping = ["closed", None, None, "active", "past_due"] * 20
    statuses = ["active"] * 40 + flapping + ["past_due"] * 60
    feed = [
        make_change(n, "loans", "update", uid(1), {"loan_status": s}, changed_at=NOON)
        for n, s in enumerate(statuses)
    ]
    export = write_export(
        tmp_path, {"loans": [{"loan_status": "active"}, {}], "row_changes": feed}
    )
    history = loan_status_history(
        *read_export(spark, export, "loans", "row_changes").values(), hot_rows=10
    )
    assert_matches_sql(history, export, LOAN_STATUS_HISTORY_SQL)


def test_fill_delinquency_flags_preserves_other_columns(store, awkward_export):
    store.link_export(awkward_export)
    before = store["delinquencies"]
    maintenance.fill_delinquency_flags(store)
    flags = ("d30", "d60", "d90")
    assert_same_rows(
        store["delinquencies"].drop(*flags).collect(), before.drop(*flags).collect()
    )


def test_feature_snapshot_overwrites_only_its_date_and_keeps_null_fields(store):
    snapshot_date = date(2025, 7, 31)
    populate_store(
        store,
        customers=[{}],
        accounts=[{"customer_id": uid(1)}],
        loans=[{"account_id": uid(1), "principal_amount": 5}, {"account_id": uid(9)}],
        feature_store=[
            {"snapshot_date": "2025-03-31", "feature_json": "[]"},
            {"snapshot_date": snapshot_date},
        ],
    )
    for _ in range(2):
        feature_store.snapshot_model_inputs(store, snapshot_date)
    earlier, latest = store["feature_store"].orderBy("snapshot_date").collect()
    assert earlier.feature_json == "[]"
    null_features = dict.fromkeys(["term_months", "product_type", "job", "age"])
    assert json.loads(latest.feature_json) == {
        "principal_amount": 5,
        "gender_numeric": 0,
        **null_features,
    }


def test_feature_store_compaction_is_idempotent(store, awkward_export):
    store.link_export(awkward_export)
    first = feature_store.compact_feature_store(store).collect()
    second = feature_store.compact_feature_store(store).collect()
    assert_same_rows(second, [(*row[:-1], 1) for row in first])


def test_closing_balance_defaults_to_max_and_supports_last(table):
    balances = {"2025-01-05": 900, "2025-01-20": 800, "2025-01-25": None}
    payments = [
        {"loan_id": uid(1), "payment_date": day, "balance_after": b}
        for day, b in balances.items()
    ]
    tables = table("loans", {}), table("payments", *payments)
    assert monthly_balances(*tables).first().closing_balance == 900
    assert monthly_balances(*tables, closing="last").first().closing_balance == 800


def test_report_handles_duplicate_quartile_edges(store):
    loans = [
        {"account_id": uid(1), "principal_amount": amount} for amount in (5, 5, 5, 5, 9)
    ]
    delinquencies = [{"loan_id": uid(n), "default_flag": n == 5} for n in range(1, 6)]
    parents = {"customers": [{}], "accounts": [{"customer_id": uid(1)}]}
    report.write_report(
        populate_store(store, loans=loans, delinquencies=delinquencies, **parents)
    )
    bands = (
        store["report_rate_by_band"].orderBy("band").select("n_facts", "default_rate")
    )
    assert bands.collect() == [(4, 0), (0, None), (0, None), (1, 1)]


def test_report_writes_all_sections(store, awkward_export):
    store.link_export(awkward_export)
    report.write_report(store)
    row_counts = {
        "preview": 5,
        "histogram": 50,
        "histogram_curve": 200,
        "densities": 400,
        "boxes_hazen": 2,
    }
    assert {
        name: store[report.PREFIX + name].count() for name in row_counts
    } == row_counts
    n_facts = store["report_profile"].first().n_rows
    assert sum(row.n for row in store["report_histogram"].collect()) == n_facts
    n_outliers = store["report_outliers"].count()
    assert sum(row.n_outliers for row in store["report_boxes"].collect()) == n_outliers
