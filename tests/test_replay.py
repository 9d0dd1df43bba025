"""Test set-based change replay against a sequential, batch-by-batch reference implementation."""

from __future__ import annotations

import json
from collections import Counter
from copy import deepcopy
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby
from random import Random

import pytest

from loanlens.integrity import merging, verdicts
from loanlens.integrity.constraints import (
    check_foreign_keys,
    check_primary_key,
    check_rows,
)
from loanlens.integrity.replay import replay
from loanlens.jobs.maintenance import CHANGE_LOG, replay_changes
from loanlens.operators import joins
from loanlens.operators.projection import union_by_name
from loanlens.schema import NOW, TABLES
from loanlens.sources.export import read_table
from tests.builders import NOON, make_arrow_table, make_change, populate_store, uid
from tests.support import assert_same_rows, records, sample_export

VALUE_TEMPLATES = {
    "date": "2025-07-0{}",
    "decimal": "0.{}0",
    "text": "x{}",
    "int": "{}",
    "boolean": "true",
}
VALUE_PARSERS = {
    "date": date.fromisoformat,
    "decimal": Decimal,
    "int": int,
    "boolean": "true".__eq__,
}


class ChangeRejectedError(Exception):
    """Raised when a change is rejected, which rolls back its entire batch."""


def delete(database, table_name, key):
    del database[table_name][key]
    for child in TABLES.values():
        for field in (
            field for field in child.foreign_keys if field.parent == table_name
        ):
            for child_key, row in list(database[child.name].items()):
                if row[field.name] == key and field.required:
                    delete(database, child.name, child_key)
                elif row[field.name] == key:
                    row[field.name] = None


def apply_change(database, change) -> str:
    table = TABLES[change["target_table"]]
    key = change["row_key"]
    kind = change["change_kind"]
    rows = database[table.name]
    now = change["changed_at"]
    if change["payload"] == "{" or (kind == "insert" and key in rows):
        raise ChangeRejectedError
    if kind != "insert" and key not in rows:
        return "no_effect"
    if kind == "delete":
        delete(database, table.name, key)
        return "applied"
    payload = json.loads(change["payload"])
    if kind == "insert":
        payload = {field.name: field.default for field in table.attributes} | payload
    elif "updated_at" in table.columns:
        payload["updated_at"] = NOW
    for name, text in payload.items():
        field = table.field(name)
        if field.parent and text is not None and text not in database[field.parent]:
            raise ChangeRejectedError
        value = (
            now if text == NOW else text and VALUE_PARSERS.get(field.kind, str)(text)
        )
        rows.setdefault(key, {table.key: key})[name] = value
    return "applied"


def replay_sequentially(database, feed):
    batch_start_times = {}
    for change in sorted(feed, key=lambda c: c["changed_at"]):
        batch_start_times.setdefault(change["batch_id"], change["changed_at"])

    def sort_key(c):
        return (
            batch_start_times[c["batch_id"]],
            c["batch_id"],
            c["changed_at"],
            c["change_id"],
        )

    outcomes = {}
    for _, batch in groupby(sorted(feed, key=sort_key), key=lambda c: c["batch_id"]):
        batch, staged = list(batch), deepcopy(database)
        try:
            outcomes |= {c["change_id"]: apply_change(staged, c) for c in batch}
            database = staged
        except ChangeRejectedError:
            outcomes |= {c["change_id"]: "failed" for c in batch}
    return database, outcomes


def generate_change_history(seed, batch_size):
    """Generate initial rows and many changes on few keys to reparent, delete and reinsert rows."""
    rng = Random(seed)

    def make_payload(table, with_required=True):
        values = {}
        for field in table.attributes:
            if (field.required and with_required) or rng.random() < 0.5:
                if field.parent:
                    values[field.name] = uid(rng.randint(1, 13))
                elif field.kind in VALUE_TEMPLATES:
                    values[field.name] = VALUE_TEMPLATES[field.kind].format(
                        rng.randint(1, 9)
                    )
        return values

    def make_row(table):
        return {
            n: VALUE_PARSERS.get(table.field(n).kind, str)(v)
            for n, v in make_payload(table).items()
        }

    initial_rows = {
        name: [make_row(table) for _ in range(11)] for name, table in TABLES.items()
    }
    feed = []
    for change_id in range(220):
        table = TABLES[rng.choice([*TABLES, "customers", "accounts", "loans"])]
        kind = rng.choice(["insert"] * 4 + ["update"] * 4 + ["delete"])
        payload = (
            None
            if kind == "delete"
            else make_payload(table, with_required=kind == "insert")
        )
        payload = "{" if payload is not None and rng.random() < 0.02 else payload
        key = uid(rng.randint(9, 24) if kind == "insert" else rng.randint(4, 14))
        timestamp = NOON + timedelta(minutes=change_id // 3 + rng.randint(0, 3))
        batch_id = int(change_id / batch_size)
        feed.append(
            make_change(
                change_id,
                table.name,
                kind,
                key,
                payload,
                batch_id=batch_id,
                changed_at=timestamp,
            )
        )
    return initial_rows, feed


def assert_matches_sequential_replay(table, initial_rows, feed, hot_rows):
    database = {
        name: {
            row[TABLES[name].key]: row
            for row in make_arrow_table(name, initial_rows.get(name, ())).to_pylist()
        }
        for name in TABLES
    }
    expected, outcomes = replay_sequentially(database, feed)

    tables = {name: table(name, *initial_rows.get(name, ())) for name in TABLES}
    result = replay(tables, table("row_changes", *feed, *feed[:5]), hot_rows)

    outcome_map = {"refused": "failed", "rolled_back": "failed"}
    log_rows = result.log.select("change_id", "outcome").collect()
    assert {
        change_id: outcome_map.get(outcome, outcome) for change_id, outcome in log_rows
    } == outcomes
    for name, df in (tables | result.tables).items():
        expected_rows = [
            [row[column] for column in df.columns] for row in expected[name].values()
        ]
        assert_same_rows([row.values() for row in records(df)], expected_rows)
    return outcomes, set(result.tables)


@pytest.mark.parametrize(("seed", "batch_size"), [(1, 1.5), (2, 3)])
def test_replay_matches_sequential_reference(table, seed, batch_size):
    assert_matches_sequential_replay(
        table, *generate_change_history(seed, batch_size), hot_rows=1_000
    )


def test_changes_see_earlier_writes_in_same_batch(table):
    initial_rows = {
        "customers": [{"job": "cook"}] * 12,
        "accounts": [{"customer_id": uid(n)} for n in range(1, 13)],
        "loans": [{"account_id": uid(n), "principal_amount": 1} for n in range(1, 13)],
    }

    def delete_customer(n):
        return "customers", "delete", uid(n), None

    def insert_payment(n):
        payment = {
            "loan_id": uid(n),
            "payment_date": "2025-07-01",
            "payment_amount": "1",
        }
        return "payments", "insert", uid(n), payment

    def reassign_account(account_id, customer_id):
        return "accounts", "update", uid(account_id), {"customer_id": uid(customer_id)}

    batches = [
        ([delete_customer(1), ("customers", "insert", uid(1), {})], "applied"),
        (
            [
                delete_customer(2),
                ("accounts", "insert", uid(20), {"customer_id": uid(2)}),
            ],
            "failed",
        ),
        ([insert_payment(2)], "applied"),
        ([delete_customer(3), insert_payment(3)], "failed"),
        (
            [
                delete_customer(4),
                ("customers", "insert", uid(4), {}),
                insert_payment(4),
            ],
            "failed",
        ),
        (
            [reassign_account(5, customer_id=6), delete_customer(5), insert_payment(5)],
            "applied",
        ),
        (
            [reassign_account(7, customer_id=8), delete_customer(8), insert_payment(7)],
            "failed",
        ),
        ([reassign_account(9, customer_id=10)], "applied"),
        ([delete_customer(10), insert_payment(9)], "failed"),
        (
            [
                delete_customer(11),
                ("accounts", "insert", uid(11), {"customer_id": uid(6)}),
            ],
            "applied",
        ),
        ([delete_customer(12), reassign_account(12, customer_id=6)], "no_effect"),
    ]
    steps = [
        (batch_id, step)
        for batch_id, (batch, _) in enumerate(batches)
        for step in batch
    ]
    feed = [
        make_change(n, *step, batch_id=batch_id)
        for n, (batch_id, step) in enumerate(steps)
    ]
    outcomes, rewritten = assert_matches_sequential_replay(
        table, initial_rows, feed, hot_rows=1_000
    )
    last_outcomes = {c["batch_id"]: outcomes[c["change_id"]] for c in feed}
    assert list(last_outcomes.values()) == [outcome for _, outcome in batches]
    assert rewritten == {"customers", "accounts", "loans", "payments"}


def test_later_passes_revalidate_only_affected_batches(table, monkeypatch):
    original_judge, batch_counts = verdicts._judge, []

    def spy_judge(checks, *args):
        batch_counts.append(checks.select("batch_id").distinct().count())
        return original_judge(checks, *args)

    monkeypatch.setattr(verdicts, "_judge", spy_judge)
    feed = [
        make_change(1, "accounts", "insert", uid(1), {"customer_id": uid(1)}),
        make_change(
            2,
            "loans",
            "insert",
            uid(1),
            {"account_id": uid(1), "principal_amount": "1"},
        ),
        *[make_change(n, "customers", "insert", uid(n), {}) for n in range(3, 41)],
    ]
    assert_matches_sequential_replay(table, {}, feed, hot_rows=1_000)
    assert batch_counts == [40, 1]


def test_merge_skips_unchanged_rows(table, monkeypatch):
    original_merge = merging.assign_or_create
    row_counts = []

    def spy_merge(target_df, *args):
        row_counts.append(target_df.count())
        return original_merge(target_df, *args)

    monkeypatch.setattr(merging, "assign_or_create", spy_merge)
    tables = {name: table(name) for name in TABLES} | {
        "customers": table("customers", *[{}] * 500)
    }
    feed = table(
        "row_changes", make_change(1, "customers", "update", uid(7), {"job": "cook"})
    )
    customers = replay(tables, feed).tables["customers"].select("customer_id", "job")
    expected = [(uid(n), "cook" if n == 7 else None) for n in range(1, 501)]
    assert_same_rows(customers.collect(), expected)
    assert row_counts == [1]


def test_later_passes_join_only_affected_rows(table, monkeypatch):
    original_lookup, row_counts = joins.lookup, []

    def spy_lookup(df, *args):
        row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(joins, "lookup", spy_lookup)
    monkeypatch.setattr("loanlens.integrity.replay._rewrite", lambda *_: {})
    feed = table(
        "row_changes",
        make_change(1, "accounts", "insert", uid(1), {"customer_id": uid(1)}),
        make_change(
            2,
            "loans",
            "insert",
            uid(1),
            {"account_id": uid(1), "principal_amount": "1"},
        ),
        *[make_change(n, "customers", "insert", uid(n), {}) for n in range(3, 501)],
    )
    log = replay({name: table(name) for name in TABLES}, feed).log
    assert Counter(row.outcome for row in log.collect()) == {
        "refused": 2,
        "applied": 498,
    }
    assert 0 < max(row_counts, default=0) <= 2


def test_find_affected_batches_filters_events_before_join(frame, monkeypatch):
    rows = [("customers", uid(n), n, n, n, None) for n in range(500)]
    schema = "target_table string, row_key string, batch_id long, at long, starts long"
    events = frame(rows, f"{schema}, parent_key string")
    checks = frame(
        [("customers", uid(n), 500 + n, 500 + n, 500 + n) for n in (7, 8)], schema
    )
    original_lookup, row_counts = joins.lookup, []

    def spy_lookup(df, *args):
        row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(joins, "lookup", spy_lookup)
    monkeypatch.setattr(verdicts, "lookup", spy_lookup)
    affected = verdicts._find_affected_batches(
        checks, events, frame([(7,)], "batch_id long")
    )
    assert affected.collect() == [(507,)]
    assert max(row_counts) == 1


def test_joins_only_changes_affected_by_rejection_or_delete(table, monkeypatch):
    feed = table(
        "row_changes",
        make_change(1, "accounts", "insert", uid(1), {"customer_id": uid(1)}),
        *[
            make_change(n, "customers", "insert", uid(n), {"job": "cook"})
            for n in range(2, 500)
        ],
        make_change(500, "customers", "delete", uid(2)),
    )
    original_join, row_counts = type(feed).join, []

    def spy_join(df, other, on, how="inner"):
        is_prefilter = other.columns == ["_word", "_set"]
        if "payload" in df.columns and not is_prefilter:
            row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(feed), "join", spy_join)
    result = replay({name: table(name) for name in TABLES}, feed)
    assert Counter(row.outcome for row in result.log.collect()) == {
        "refused": 1,
        "applied": 499,
    }
    customers = result.tables["customers"].select("customer_id", "job")
    assert_same_rows(customers.collect(), [(uid(n), "cook") for n in range(3, 500)])
    assert 0 < max(row_counts, default=0) <= 2


@pytest.mark.parametrize("hot_rows", [10, 1_000])
def test_large_batch_is_atomic_with_or_without_splitting(table, configure, hot_rows):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def make_job_change(change_id, kind, key, batch_id, minute):
        metadata = {
            "batch_id": batch_id,
            "changed_at": NOON + timedelta(minutes=minute),
        }
        return make_change(
            change_id,
            "customers",
            kind,
            uid(key),
            {"job": f"job {change_id}"},
            **metadata,
        )

    feed = [
        make_job_change(0, "insert", 1, batch_id=3, minute=0),
        *[make_job_change(n, "update", 1, batch_id=3, minute=n) for n in range(1, 40)],
        make_job_change(40, "update", 1, batch_id=2, minute=1),
        *[make_job_change(n, "insert", n, batch_id=1, minute=n) for n in range(41, 80)],
        make_change(80, "customers", "insert", uid(80), "{", batch_id=1),
    ]
    outcomes, _ = assert_matches_sequential_replay(table, {}, feed, hot_rows)
    assert Counter(outcomes.values()) == {"applied": 41, "failed": 40}


def test_splitting_hot_key_across_tasks_preserves_result(table):
    payload = {"customer_id": uid(1)}
    initial_rows = {"customers": [{}], "accounts": [payload] * 20}
    feed = [
        make_change(n, "accounts", "insert", uid(100 + n), payload)
        for n in range(60)
        if n not in (20, 40)
    ]
    feed += [
        make_change(20, "customers", "delete", uid(1)),
        make_change(40, "customers", "insert", uid(1), {}),
    ]
    assert_matches_sequential_replay(table, initial_rows, feed, hot_rows=10)


def test_replay_logs_rejection_reasons_and_is_idempotent(store, table):
    populate_store(store, customers=[{}], accounts=[{"customer_id": uid(9)}])
    feed = table(
        "row_changes",
        make_change(1, "customers", "insert", uid(2), {"job": "cook"}, batch_id=1),
        make_change(
            2, "accounts", "insert", uid(2), {"customer_id": uid(2)}, batch_id=1
        ),
        make_change(3, "customers", "update", uid(1), {"job": "pilot"}, batch_id=3),
        make_change(4, "customers", "insert", uid(2), {}, batch_id=3),
        make_change(
            5,
            "loans",
            "insert",
            uid(1),
            {"account_id": uid(7), "principal_amount": "1"},
        ),
        make_change(6, "loans", "insert", None, {"principal_amount": "-1"}),
        make_change(7, "customers", "delete", uid(9)),
        make_change(8, "branches", "insert", uid(1), {}),
        make_change(9, "loans", "archive", uid(1)),
    )
    replay_changes(store, feed)
    replay_changes(store, feed)

    log = records(store[CHANGE_LOG].orderBy("change_id"))
    assert [(row["outcome"], row["reasons"]) for row in log] == [
        ("applied", []),
        ("applied", []),
        ("rolled_back", []),
        ("refused", ["row_key: stored"]),
        ("refused", ["account_id: orphan"]),
        (
            "refused",
            ["loan_id: null_key", "account_id: omitted", "principal_amount: negative"],
        ),
        ("no_effect", []),
        ("refused", ["target_table: unknown"]),
        ("refused", ["change_kind: unknown"]),
    ]
    assert_same_rows(
        store["customers"].select("customer_id", "job").collect(),
        [(uid(1), None), (uid(2), "cook")],
    )
    assert store["accounts"].count() == 2


def test_feed_split_mid_batch_logs_each_change_exactly_once(store, table):
    populate_store(store, customers=[{}])
    feed = [
        make_change(5, "customers", "update", uid(1), {"job": "newer"}),
        make_change(6, "customers", "insert", uid(2), {}, batch_id=5),
        make_change(1, "customers", "update", uid(1), {"job": "older"}),
        make_change(7, "customers", "insert", uid(3), {}),
    ]
    for n_arrived in (1, 4, 4):
        replay_changes(store, table("row_changes", *feed[:n_arrived]))
    assert sorted(
        store[CHANGE_LOG].select("change_id", "outcome", "reasons").collect()
    ) == [
        (1, "refused", ["changed_at: stale"]),
        (5, "applied", []),
        (6, "refused", ["batch_id: closed"]),
        (7, "applied", []),
    ]
    jobs = dict(store["customers"].select("customer_id", "job").collect())
    assert jobs == {uid(1): "newer", uid(3): None}


def test_sample_feed_preserves_constraints_and_adds_no_orphans(spark, store):
    export = sample_export("sf0.001")
    store.link_export(export)
    before = store.snapshot()
    feed = read_table(spark, export, "row_changes")
    replay_changes(store, feed)
    after = store.snapshot()

    outcomes = Counter(row.outcome for row in after[CHANGE_LOG].collect())
    assert outcomes.total() == feed.distinct().count()
    assert outcomes["applied"] > 0 and outcomes["refused"] > 0
    assert check_foreign_keys(after).subtract(check_foreign_keys(before)).isEmpty()
    violations = [
        check(after[t.name], t)
        for t in TABLES.values()
        for check in (check_rows, check_primary_key)
    ]
    assert union_by_name(*violations).isEmpty()
