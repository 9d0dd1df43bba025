"""Test built-in queries against their reference SQL on sample, edge-case and empty exports."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from loanlens.plans import streams
from loanlens.plans.listing import discover_queries
from tests.support import assert_matches_sql, sample_export

QUERIES = discover_queries()
STREAM_SQL = {
    "stream_request_monitor": streams.HOURLY_REQUESTS_SQL,
    "stream_monthly_balances": streams.PAID_MONTHS_SQL,
    "stream_account_changes": streams.CHANGED_ACCOUNTS_SQL,
    "stream_default_alerts": streams.DEFAULT_ALERTS_SQL,
    "stream_prediction_outcomes": streams.PREDICTION_OUTCOMES_SQL,
}
SQL = STREAM_SQL | {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_export, empty_export):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    exports = {
        "sample": sample_export("sf0.01"),
        "awkward": awkward_export,
        "empty": empty_export,
    }

    def compare(name, export):
        assert_matches_sql(
            QUERIES[name](spark, exports[export]), exports[export], SQL[name]
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["export"]): pool.submit(compare, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name, export):
    comparisons[name, export].result()
