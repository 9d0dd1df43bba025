"""Test that approximate queries match the exact results within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from loanlens.plans import exploration, portfolio
from loanlens.plans.common import FACTS_SQL
from tests.support import run_sql, sample_export


@pytest.fixture(params=["sample", "awkward"])
def export(request, awkward_export):
    return sample_export("sf0.1") if request.param == "sample" else awkward_export


def assert_near_quantile(estimate, amounts, p):
    n = len(amounts)
    assert estimate in amounts
    assert sum(amount < estimate for amount in amounts) <= (p + 0.001) * n + 1
    assert sum(amount <= estimate for amount in amounts) >= (p - 0.001) * n - 1


def test_approx_box_stats_are_exact_given_estimated_quartiles(spark, export):
    groups = defaultdict(list)
    for fact in run_sql(
        export, f"FROM ({FACTS_SQL}) WHERE default_flag IS NOT NULL"
    ).to_pylist():
        groups[fact["product_type"], fact["default_flag"]].append(
            fact["principal_amount"]
        )
    box_stats = exploration.approx_box_stats(spark, export).collect()
    assert len(box_stats) == len(groups)
    for box in box_stats:
        amounts = groups[box.product_type, box.default_flag]
        for estimate, p in ((box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)):
            assert_near_quantile(estimate, amounts, p)
        iqr_margin = Decimal("1.5") * (box.q3 - box.q1)
        inliers = [
            amount
            for amount in amounts
            if box.q1 - iqr_margin <= amount <= box.q3 + iqr_margin
        ]
        assert (box.whisker_low, box.whisker_high) == (min(inliers), max(inliers))
        assert (box.n_facts, box.n_outliers) == (
            len(amounts),
            len(amounts) - len(inliers),
        )


def test_approx_band_stats_are_exact_given_estimated_edges(spark, export):
    facts = run_sql(export, FACTS_SQL).to_pylist()
    amounts = [fact["principal_amount"] for fact in facts]
    bands = (
        exploration.approx_default_rate_by_band(spark, export).orderBy("band").collect()
    )
    assert [band.band_label for band in bands] == ["Bajo", "Medio", "Alto", "Muy Alto"]
    assert bands[-1].upper_edge == max(amounts)
    lower_edge = min(amounts) - 1
    for band in bands:
        assert_near_quantile(band.upper_edge, amounts, (band.band + 1) / 4)
        flags = [
            f["default_flag"]
            for f in facts
            if lower_edge < f["principal_amount"] <= band.upper_edge
        ]
        assert band.n_facts == len(flags)
        assert band.default_rate == pytest.approx(
            np.mean([f for f in flags if f is not None])
        )
        lower_edge = band.upper_edge


def test_empty_input_produces_no_rows(spark, empty_export):
    assert exploration.approx_default_rate_by_band(spark, empty_export).isEmpty()
    assert exploration.approx_box_stats(spark, empty_export).isEmpty()


def test_binned_kde_error_is_within_one_percent_of_peak_density(spark, export):
    amounts_sql = "SELECT product_type, list(principal_amount::DOUBLE) AS amounts FROM loans GROUP BY 1"
    curves = exploration.approx_amount_density(spark, export).orderBy("point").collect()
    for group in run_sql(export, amounts_sql).to_pylist():
        amounts = np.array(group["amounts"])
        curve = [row for row in curves if row.product_type == group["product_type"]]
        bandwidth = amounts.std(ddof=1) * len(amounts) ** -0.2
        grid = np.linspace(
            amounts.min() - 3 * bandwidth, amounts.max() + 3 * bandwidth, 200
        )
        exact = np.exp(-(((grid[:, None] - amounts) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        assert [row.x for row in curve] == pytest.approx(grid)
        assert curve[0].bandwidth == pytest.approx(bandwidth)
        assert [row.density for row in curve] == pytest.approx(
            exact, abs=exact.max() / 100
        )


def test_approx_paying_customers_are_within_five_percent(spark, export):
    exact = run_sql(
        export,
        """
        WITH paid AS (
            SELECT region, date_trunc('month', payment_date)::DATE AS month,
                   customer_id, payment_amount
            FROM payments JOIN loans USING (loan_id)
            JOIN accounts USING (account_id) JOIN customers USING (customer_id)
        )
        SELECT region, month, count(*) AS n_payments, sum(payment_amount) AS total_paid,
               count(DISTINCT customer_id) AS paying_customers,
               (SELECT count(DISTINCT customer_id) FROM paid
                WHERE region IS NOT DISTINCT FROM p.region AND month <= p.month)
                   AS customers_to_date
        FROM paid p GROUP BY region, month ORDER BY region NULLS FIRST, month
        """,
    ).to_pylist()
    estimated_df = portfolio.approx_paying_customers(spark, export).orderBy(
        "region", "month"
    )
    for actual_row, expected_row in zip(estimated_df.collect(), exact, strict=True):
        assert tuple(actual_row)[:4] == tuple(expected_row.values())[:4]
        for name in ("paying_customers", "customers_to_date"):
            assert actual_row[name] == pytest.approx(
                expected_row[name], rel=0.05, abs=2
            )
