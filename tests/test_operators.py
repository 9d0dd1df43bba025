"""Test the generic DataFrame operators against brute-force, NumPy and pandas results."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from loanlens.errors import InputError
from loanlens.operators import (
    distributions,
    joins,
    ordered,
    profiling,
    quantiles,
    sampling,
)
from loanlens.operators.components import connected_components
from loanlens.operators.copies import repeat_rows
from loanlens.operators.isotonic import fit_isotonic_rates
from loanlens.operators.projection import align_columns, trim_headers
from tests.support import assert_same_rows

LONG_TAIL = [*range(1, 9), 100]


@pytest.fixture
def amounts(frame):
    return lambda values: frame(
        [(Decimal(str(v)),) for v in values], "amount decimal(14,2)"
    )


@pytest.fixture
def counts(amounts):
    return lambda values: quantiles.value_counts(amounts(values), "amount")


@pytest.mark.parametrize("chunking", ["none", "magnitude", "ranges"])
def test_running_aggregates_match_brute_force_for_each_chunking_strategy(
    frame, chunking
):
    rng = Random(1)
    rows = [
        (rng.choice(["a", "a", None]), v, rng.choice([None, 1, 5]))
        for v in rng.sample(range(-9000, 9000), 300)
    ]
    df = frame(rows, "g string, v int, x int")
    chunk = None
    if chunking == "magnitude":
        chunk = ordered.magnitude_chunk(col("v"))
    elif chunking == "ranges":
        df, chunk = ordered.assign_range_chunks(df, ["g"], ["v"])
    result_df = ordered.with_running_aggregates(
        df,
        ["g"],
        ["v"],
        chunk,
        before={
            "below": ordered.mergeable_sum(col("x")),
            "previous": ordered.mergeable_max(col("v")),
        },
        after={"next": ordered.mergeable_min(col("v"))},
        overall={"total": ordered.mergeable_sum(col("x"))},
    )

    def compute_expected(group, value):
        group_rows = [(v, x or 0) for g, v, x in rows if g == group]
        return (
            sum(x for v, x in group_rows if v < value),
            max((v for v, _ in group_rows if v < value), default=None),
            min((v for v, _ in group_rows if v > value), default=None),
            sum(x for _, x in group_rows),
        )

    actual = result_df.select("v", "below", "previous", "next", "total").collect()
    assert_same_rows(actual, [(v, *compute_expected(g, v)) for g, v, _ in rows])


def test_as_of_join_returns_latest_available_record(frame):
    days = [date(2025, 1, day) for day in range(1, 6)]
    history_df = frame(
        [
            ("a", days[1], days[1], 10),
            ("a", days[0], days[2], 20),
            ("a", days[2], days[4], 30),
            (None, days[0], days[0], 40),
        ],
        "key string, dated date, stored date, score int",
    )
    left_df = frame(
        [*[("a", day) for day in days], (None, days[4])], "key string, day date"
    )
    joined_df = ordered.as_of_join(
        left_df, history_df, "key", "day", col("stored"), ["dated"], ["score"]
    )
    assert [row.score for row in joined_df.orderBy("key", "day").collect()] == [
        None,
        None,
        10,
        10,
        10,
        30,
    ]


def test_grid_join_matches_left_join_on_skewed_keys(frame):
    sizes = {
        "both": (40, 25),
        "left": (30, 1),
        "right": (1, 30),
        "lonely": (20, 0),
        "cold": (2, 2),
        None: (9, 9),
    }
    left = frame(
        [(k, i) for k, (n, _) in sizes.items() for i in range(n)], "key string, a int"
    )
    right = frame(
        [(k, i // 9) for k, (_, n) in sizes.items() for i in range(n)],
        "key string, b int",
    )
    slices = joins.plan_hot_key_slices(left, right, "key", rows_per_slice=3)
    assert_same_rows(
        slices.collect(), [("both", 14, 9), ("left", 10, 1), ("right", 1, 10)]
    )
    assert_same_rows(
        joins.grid_join(left, right, "key", slices).collect(),
        left.join(right, "key", "left").collect(),
    )


def test_repeat_rows_produces_exact_counts_across_blocks(frame):
    expected = {"none": 0, "few": 3, "one block": 10, "many": 47}
    repeated_df = repeat_rows(
        frame(list(expected.items()), "name string, n long"), "n", block=10
    )
    assert Counter(row.name for row in repeated_df.collect()) == Counter(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(frame):
    nodes = Random(2).sample(range(400), 400)
    chain = nodes[:250]
    star = nodes[250:380]
    cycle = nodes[380:]
    edges = [
        *pairwise(chain),
        *[(star[0], n) for n in star],
        *pairwise([*cycle, cycle[0]]),
    ] * 2
    expected = [
        (n, min(group))
        for group in (chain, star, cycle)
        for n in group
        if n != min(group)
    ]
    assert_same_rows(
        connected_components(frame(edges, "a int, b int")).collect(), expected
    )


@pytest.mark.parametrize("rule", [quantiles.linear, quantiles.hazen])
def test_quantiles_match_numpy(frame, rule):
    rng = Random(3)
    groups = {
        n: [rng.choice([0, 7, rng.randint(-500, 90_000)]) for _ in range(n)]
        for n in (1, 2, 3, 4, 5, 200)
    }
    rows = [(g, Decimal(v).scaleb(-2)) for g, values in groups.items() for v in values]
    rows.append((1, None))
    counts_df = quantiles.value_counts(
        frame(rows, "g int, v decimal(14,2)"), "v", ["g"]
    )
    for group, *actual in quantiles.quantiles(
        counts_df, ["g"], quantiles.QUARTILES, rule
    ).collect():
        expected = np.quantile(groups[group], [0.25, 0.5, 0.75], method=rule.__name__)
        assert [float(q * 100) for q in actual] == expected.tolist()


def test_quantile_bands_are_right_closed_like_qcut(amounts):
    values = [1, 2, 2, 3, 4, 4, 4, 5, 9, 20, 21]
    banded = quantiles.with_quantile_bands(
        amounts(values), "amount", list("abcd")
    ).orderBy("amount")
    assert [row.band_label for row in banded.collect()] == list(
        pd.qcut(values, 4, labels=list("abcd"))
    )


def test_duplicate_band_edges_raise(counts):
    with pytest.raises(InputError, match="not all different"):
        quantiles.compute_band_edges(counts([1, 1, 1, 2]))


def test_linear_and_hazen_box_stats_differ_in_quartiles(amounts, counts):
    assert tuple(quantiles.box_stats(counts(LONG_TAIL), []).first()) == (
        9,
        3,
        5,
        7,
        1,
        8,
        1,
    )
    assert tuple(quantiles.box_stats_hazen(counts(LONG_TAIL), []).first()) == (
        9,
        2.75,
        5,
        7.25,
        1,
        8,
        1,
    )
    assert_same_rows(
        quantiles.find_box_outliers(amounts(LONG_TAIL), "amount", []).collect(),
        [(100, "high", 13.0)],
    )
    assert quantiles.find_box_outliers(
        amounts([*range(1, 9), 13]), "amount", []
    ).isEmpty()


@pytest.mark.parametrize(
    ("values", "bins", "edges", "filled"),
    [
        ([0, 5, 10], 2, [0, 5, 10], [1, 2]),
        ([7, 7], 2, [6.5, 7, 7.5], [0, 2]),
        ([0, 0.09, 0.1, 0.2, 0.3], 3, [0, 0.1, 0.2, 0.3], [2, 1, 2]),
        ([0, 499_999_999_999.98, 999_999_999_999.98], 2, [0, 5e11, 1e12], [2, 1]),
    ],
)
def test_histogram_bins_boundary_values_exactly(counts, values, bins, edges, filled):
    rows = distributions.histogram(counts(values), bins).orderBy("bin").collect()
    assert [row.n for row in rows] == filled
    assert [rows[0].lower_edge, *[row.upper_edge for row in rows]] == pytest.approx(
        edges
    )


@pytest.mark.parametrize(
    "values", [LONG_TAIL, [10**9 + v for v in LONG_TAIL], [*[0, 1] * 2_000, 10**6]]
)
def test_kde_matches_mean_of_gaussian_kernels(counts, values):
    curve = distributions.kde_by_group(counts(values), []).orderBy("point").toPandas()
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    distances = (curve.x.to_numpy()[:, None] - np.array(values)) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(curve.bandwidth, bandwidth, rtol=1e-9)
    np.testing.assert_allclose(curve.density, expected, rtol=1e-7, atol=1e-300)


def test_kde_is_empty_for_constant_values(counts):
    assert distributions.kde_by_group(counts([5, 5]), []).isEmpty()


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 70, 1: 30}, {0: 14, 1: 6}),
        ({0: 1, 1: 1}, {0: 1, 1: 0}),
        ({0: 7, 1: 8}, {0: 1, 1: 2}),
        ({}, {}),
    ],
)
def test_holdout_sizes_are_allocated_by_largest_remainder(sizes, quotas):
    assert sampling.allocate_holdout_sizes(sizes) == quotas


def test_balanced_weights_skip_empty_classes():
    assert sampling.compute_balanced_weights({0: 56, 1: 24}) == {
        0: 80 / 112,
        1: 80 / 48,
    }
    assert sampling.compute_balanced_weights({0: 0, 1: 3}) == {1: 1.0}


def test_stratified_split_is_exact_random_and_independent_of_partitioning(spark):
    input_df = spark.range(5_000).withColumn("label", (col("id") % 10 < 3).cast("int"))

    def collect_holdout(df, seed):
        split_df = sampling.stratified_split(df, "label", "id", seed=seed)
        return {
            (row.id, row.label) for row in split_df.where("split = 'test'").collect()
        }

    holdout = collect_holdout(input_df, 42)
    assert Counter(label for _, label in holdout) == {0: 700, 1: 300}
    assert 400 < sum(key < 2_500 for key, _ in holdout) < 600
    assert holdout == collect_holdout(
        input_df.repartition(3).sortWithinPartitions(desc("id")), 42
    )
    assert len(holdout & collect_holdout(input_df, 43)) < 300


def test_stratified_split_rejects_null_labels(frame):
    with pytest.raises(InputError, match="no label"):
        sampling.stratified_split(
            frame([(1, None)], "id int, label int"), "label", "id"
        )


def test_isotonic_fit_matches_minimax_formula(frame):
    rng = Random(4)
    rows = [
        (g, x, rng.randint(0, n), n)
        for g in "ab"
        for x in range(25)
        for n in [rng.randint(1, 6)]
    ]
    fitted_df = fit_isotonic_rates(
        frame(rows[::-1], "g string, x int, k long, n long"),
        ["g"],
        "x",
        "k",
        "n",
        "fit",
    )

    def pooled_rate(group, first, last):
        pool = [(k, n) for g, x, k, n in rows if g == group and first <= x <= last]
        return sum(k for k, _ in pool) / sum(n for _, n in pool)

    for row in fitted_df.collect():
        expected = max(
            min(pooled_rate(row.g, i, j) for j in range(row.x, 25))
            for i in range(row.x + 1)
        )
        assert row.fit == pytest.approx(expected)


def test_min_max_rows_ignore_nulls_and_break_ties_by_smallest_key(frame):
    df = frame([(2, 5), (1, 5), (0, None)], "key int, amount int")
    assert_same_rows(
        profiling.get_min_max_rows(df, "amount", "key").collect(),
        [("largest", 1, 5), ("smallest", 1, 5)],
    )


def test_align_columns_adds_drops_and_reorders_by_exact_name(frame):
    df = trim_headers(
        frame([(1, 2, None, 4)], "a int, b int, c int, d int").toDF(
            " x ", "X", "a.b", "extra"
        )
    )
    aligned_df = align_columns(df, ["X", "missing", "a.b", "x"])
    assert aligned_df.columns == ["X", "missing", "a.b", "x"]
    assert tuple(aligned_df.first()) == (2, 0, 0, 1)


@pytest.mark.parametrize("n_keys", [0, 1, 600])
def test_split_by_keys_preserves_all_rows_with_few_false_positives(frame, n_keys):
    rows = [(None, 0), *[(f"k{n}", n) for n in range(1, 5_000)]] * 2
    keys = {key for key, _ in rows[:n_keys]}
    splits = joins.split_by_keys(
        frame(rows, "key string, n int"), frame([(key,) for key in keys], "key string")
    )
    candidates, unmatched = [df.collect() for df in splits]
    assert_same_rows([*candidates, *unmatched], rows)
    assert not keys.intersection(row.key for row in unmatched)
    assert len(candidates) <= 3 * n_keys
