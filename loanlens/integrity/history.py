"""Build SCD Type 2 history from updates, with one row per validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnull, lit, struct

from loanlens.integrity.changes import (
    CHANGE_ORDER,
    UPDATE,
    payload_value,
    names,
    parse_changes,
)
from loanlens.operators.ordered import (
    HOT_GROUP_ROWS,
    has_hot_group,
    mergeable_max,
    mergeable_min,
    assign_range_chunks,
    with_running_aggregates,
    mergeable_sum,
)
from loanlens.schema import LOAN_STATUSES
from loanlens.sources.scratch import materialize


def loan_status_history(
    loans: DataFrame, feed: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Return each stored loan's status intervals, starting from its stored status.

    Only updates that set a valid status or null are used, and those that repeat the current status
    are skipped. A loan with more than ``hot_rows`` updates is split across tasks to handle skew.
    """
    updates = materialize(
        _parse_status_updates(feed).join(loans, "loan_id", "left_semi")
    )
    # The stored status has a null timestamp, so it sorts first.
    events = updates.unionByName(
        loans.select("loan_id", "loan_status"), allowMissingColumns=True
    )
    chunk = None
    if has_hot_group(updates, ["loan_id"], hot_rows):
        events, chunk = assign_range_chunks(events, ["loan_id"], CHANGE_ORDER)

    previous = mergeable_max(struct(*CHANGE_ORDER, "loan_status"))
    transitions = with_running_aggregates(
        events, ["loan_id"], CHANGE_ORDER, chunk, before={"previous": previous}
    ).filter(isnull("previous") | ~equal_null("previous.loan_status", "loan_status"))
    intervals = with_running_aggregates(
        transitions,
        ["loan_id"],
        CHANGE_ORDER,
        chunk,
        before={"n_earlier": mergeable_sum(lit(1))},
        after={"valid_to": mergeable_min(col("changed_at"))},
    )
    return intervals.select(
        "loan_id",
        (col("n_earlier") + 1).cast("int").alias("version"),
        "loan_status",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def _parse_status_updates(feed: DataFrame) -> DataFrame:
    status = payload_value("loan_status")
    return (
        parse_changes(feed, ["loans"], [UPDATE])
        .filter(names("loan_status") & (status.isNull() | status.isin(*LOAN_STATUSES)))
        .select(
            col("row_key").alias("loan_id"), status.alias("loan_status"), *CHANGE_ORDER
        )
        .distinct()
    )
