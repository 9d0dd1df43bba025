"""Check that physical plans scale to large, skewed tables."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from loanlens.integrity.changes import check_insert_keys
from loanlens.integrity.constraints import check_primary_key
from loanlens.integrity.merging import validate_insert_batches, upsert_rows
from loanlens.modeling.registry import read_snapshot
from loanlens.operators.joins import plan_hot_key_slices, lookup, spread_over_grid
from loanlens.operators.ordered import has_hot_group
from loanlens.plans import exploration, features, monitoring, portfolio, quality
from loanlens.plans.common import read_counted_facts
from loanlens.portfolio.rates import default_rate_by, sort_by_rate
from loanlens.schema import CUSTOMERS, PAYMENTS
from loanlens.sources.export import read_export, read_table
from tests.builders import AS_OF, make_change, uid
from tests.support import sample_export


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "500",
        }
    )


@pytest.fixture
def plan_of(spark):
    return lambda query: explained(query(spark, sample_export("sf0.001")))


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(60_000).select(key.alias("key"), xxhash64("id").alias("payload"))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(explained(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def explained(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        exploration.loan_facts,
        exploration.amount_histogram_curve,
        exploration.segment_risk_cube,
        portfolio.month_end_balances,
        portfolio.default_chain_forecast,
        portfolio.default_rate_by_bureau_score,
        quality.check_primary_keys,
        quality.check_foreign_keys,
        features.point_in_time_features,
        monitoring.threshold_sweep,
        monitoring.explanation_summary,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(plan_of, query):
    assert not re.search("Cartesian|Broadcast|Python|Arrow", plan_of(query))


def test_scans_prune_unused_columns(plan_of):
    plan = plan_of(
        lambda *args: default_rate_by(read_counted_facts(*args), weight="n_facts")
    )
    assert set(re.findall("ReadSchema: struct<(.*?)>", plan)) == {
        "loan_id:string,default_flag:boolean",
        "loan_id:string,account_id:string",
        "account_id:string,customer_id:string",
        "customer_id:string,job:string",
    }


def test_read_snapshot_prunes_date_partitions(store, table):
    with store.transaction() as transaction:
        transaction.replace(
            "predictions", table("predictions", {"snapshot_date": AS_OF})
        )
    plan = explained(read_snapshot(store["predictions"], AS_OF))
    assert re.search(r"PartitionFilters: \[[^]]*snapshot_date#\d+ = 2025-06-30", plan)


def test_request_body_is_parsed_once(plan_of):
    assert plan_of(features.check_request_domain).count("from_json") == 1


def test_loan_summary_shuffles_each_table_once(plan_of):
    assert plan_of(portfolio.loan_summary).count("Exchange") == 3


def test_small_upsert_does_not_shuffle_target_table(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    customers = read_table(spark, sample_export("sf0.1"), "customers")
    feed = table("row_changes", make_change(1, "customers", "insert", uid(1), {}))
    plan = explained(upsert_rows(customers, feed, CUSTOMERS).rows)
    assert "SortMergeJoin" not in plan


def test_small_insert_does_not_shuffle_existing_keys(
    spark, table, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "30k"})
    stored = read_export(spark, sample_export("sf0.1"), "payments", "loans")
    feed = table(
        "row_changes", make_change(1, "payments", "insert", uid(1), {"loan_id": uid(1)})
    )
    results = [
        check_insert_keys(feed, stored),
        check_primary_key(table("payments", {}), PAYMENTS, stored["payments"]),
        validate_insert_batches(feed, PAYMENTS, stored),
    ]
    plans = "".join([*map(explained, results), *written_plans])
    n_stored_scans = len(re.findall(r"FileScan .*sf0\.1/", plans))
    assert (
        len(re.findall("BroadcastHashJoin .* LeftSemi", plans)) == n_stored_scans == 5
    )


def test_category_ranking_avoids_single_partition(spark, configure, written_plans):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rate_expr = "nullif(id % 7, 0) / 7 AS default_rate"
    rates = spark.range(5_000).selectExpr("string(id) AS job", rate_expr)
    ranked = sort_by_rate(rates)
    assert not re.search(
        "Window|SinglePartition", "".join([explained(ranked), *written_plans])
    )
    sorted_rows = sorted(
        rates.collect(), key=lambda row: (-(row.default_rate or 0), row.job)
    )
    assert ranked.collect() == [
        (*row, rank) for rank, row in enumerate(sorted_rows, start=1)
    ]


def test_lookup_against_aggregate_uses_aqe_skew_join(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    joined = lookup(skewed.repartition(8), skewed.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in explained(joined)


def test_grid_salting_distributes_hot_key_rows(skewed):
    left, right = spread_over_grid(
        skewed, skewed, "key", plan_hot_key_slices(skewed, skewed, "key")
    )
    for side in (left, right):
        assert (
            side.groupBy("key", "_cell").count().agg(F.max("count")).first()[0] < 2_500
        )


def test_hot_group_must_be_both_large_and_skewed(skewed):
    assert has_hot_group(skewed, ["key"], hot_rows=1_000)
    assert not has_hot_group(skewed, ["key"], hot_rows=30_000)
    assert not has_hot_group(
        skewed.withColumn("key", col("payload") % 10), ["key"], hot_rows=1_000
    )
