"""Check that store transactions commit atomically and preserve earlier versions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from loanlens.errors import ConcurrentWriteError, InputError
from loanlens.sources import store as store_module
from loanlens.sources.store import DELETED
from tests.support import assert_same_rows


def test_failed_write_rolls_back_all_tables(spark, store):
    with store.transaction() as transaction:
        transaction.replace("a", spark.range(1))
        transaction.replace("b", spark.range(2))
    with pytest.raises(
        Exception, match="disk full"
    ), store.transaction() as transaction:
        transaction.replace("a", spark.range(10))
        transaction.replace(
            "b", spark.range(20).filter(raise_error("disk full").isNull())
        )
    assert (store["a"].count(), store["b"].count()) == (1, 2)


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, store):
    with store.transaction() as transaction:
        transaction.replace("a", spark.range(3))
    original_df = store["a"]
    with store.transaction() as transaction:
        transaction.replace("a", transaction.before["a"].filter("id > 0"))
    assert (
        original_df.count(),
        store["a"].count(),
        store.snapshot(1)["a"].count(),
    ) == (3, 2, 3)


def test_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as outer_txn:
        outer_txn.replace("a", spark.range(1))
        with store.transaction() as inner_txn:
            inner_txn.replace("a", spark.range(2))
    assert store["a"].count() == 2


def test_concurrent_writes_to_different_tables_succeed(spark, store):
    with store.transaction() as outer_txn:
        outer_txn.replace("a", spark.range(1))
        outer_txn.marks["slow"] = 1
        with store.transaction() as inner_txn:
            inner_txn.replace("b", spark.range(2))
            inner_txn.marks["fast"] = 2
    assert (store["a"].count(), store["b"].count()) == (1, 2)
    assert store.snapshot().marks == {"slow": 1, "fast": 2}


def test_row_appended_after_delete_is_visible(frame, store):
    df = frame([(1,)], "key int")
    for is_deleted in (False, True):
        with store.transaction() as transaction:
            transaction.upsert("t", df.withColumn(DELETED, lit(is_deleted)), ["key"])
    with store.transaction() as transaction:
        transaction.append("t", df)
    assert store["t"].count() == 1


def test_upserts_apply_updates_and_deletes_and_are_compacted(frame, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    steps = [
        (
            [("a", 1, False), (None, 1, False), ("b", 1, False)],
            {"a": 1, None: 1, "b": 1},
        ),
        (
            [("a", 2, False), (None, 2, False), ("c", 2, False)],
            {"a": 2, None: 2, "b": 1, "c": 2},
        ),
        ([("a", 3, False), ("b", 3, True), ("c", 3, True)], {"a": 3, None: 2}),
        ([("b", 4, False), (None, 4, True)], {"a": 3, "b": 4}),
    ]
    for rows, expected in steps:
        with store.transaction() as transaction:
            transaction.upsert(
                "t", frame(rows, f"key string, value int, {DELETED} boolean"), ["key"]
            )
        assert_same_rows(store["t"].collect(), expected.items())
    assert not store.snapshot().layouts["t"].upserts


def test_replace_partition_preserves_files_of_other_partitions(table, store):
    def replace_partition(snapshot_date, n_rows):
        with store.transaction() as transaction:
            df = table("feature_store", *[{"snapshot_date": snapshot_date}] * n_rows)
            transaction.replace_partition("feature_store", snapshot_date, df)

    march, june = date(2025, 3, 31), date(2025, 6, 30)
    replace_partition(march, 1)
    march_files = set(store["feature_store"].inputFiles())
    replace_partition(june, 2)
    replace_partition(june, 3)
    row_counts = store["feature_store"].groupBy("snapshot_date").count()
    assert dict(row_counts.collect()) == {march: 1, june: 3}
    assert march_files < set(store["feature_store"].inputFiles())


def test_missing_table_missing_artifact_and_repeated_write_raise(spark, store):
    with pytest.raises(InputError, match="no table 'loans'"):
        store["loans"].count()
    with pytest.raises(InputError, match="no saved model"):
        store.snapshot().artifact_path("model")
    with pytest.raises(ValueError, match="twice"), store.transaction() as transaction:
        transaction.replace("a", spark.range(1))
        transaction.append("a", spark.range(1))
