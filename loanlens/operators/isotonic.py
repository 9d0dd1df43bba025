"""Isotonic regression of rates, one fit per group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def fit_isotonic_rates(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    events_col: str,
    trials_col: str,
    output_col: str,
) -> DataFrame:
    """Add the least-squares fit of ``events_col / trials_col``, non-decreasing in ``order_col``.

    Each group is fitted in one task, so ``df`` must be pre-aggregated to a bounded group size,
    such as one row per probability with four decimal places.
    """

    def pool_adjacent_violators(group: pa.Table) -> pa.Table:
        group = group.sort_by(order_col)
        pools: list[tuple[int, int, int]] = []
        for n_events, n_trials in zip(
            group[events_col].to_pylist(), group[trials_col].to_pylist()
        ):
            n_points = 1
            while pools and pools[-1][0] * n_trials >= n_events * pools[-1][1]:
                prev_events, prev_trials, prev_points = pools.pop()
                n_events += prev_events
                n_trials += prev_trials
                n_points += prev_points
            pools.append((n_events, n_trials, n_points))
        pooled_events, pooled_trials, pooled_points = np.array(pools).T
        fitted = np.repeat(pooled_events / pooled_trials, pooled_points)
        return group.append_column(output_col, pa.array(fitted))

    schema = StructType([*df.schema, StructField(output_col, DoubleType())])
    return df.groupBy(*by).applyInArrow(pool_adjacent_violators, schema)
