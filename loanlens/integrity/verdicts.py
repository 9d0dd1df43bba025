"""Find the batches of a change feed that would violate key constraints at the time they run.

Running the batches sequentially would cost one Spark job each. Instead, all are optimistically
assumed to commit, and every change is validated against the resulting history. When a batch's
outcome differs from the assumption, only later batches that reference the affected rows or their
descendants are revalidated, against only those rows' histories. An outcome depends only on earlier
batches, so this converges to the sequential result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from loanlens.integrity import lifetimes
from loanlens.integrity.changes import (
    DELETE,
    INSERT,
    TARGET_ROW_KEY,
    payload_value,
    is_kind,
    lookup_by_table,
)
from loanlens.integrity.lifetimes import RowLifetimes, scan_history
from loanlens.operators.joins import lookup, semi_join
from loanlens.operators.ordered import has_hot_group, mergeable_max
from loanlens.operators.projection import union_by_name
from loanlens.schema import TABLES, Field
from loanlens.sources.scratch import materialize

_BATCH = ["batch_id"]


@dataclass(frozen=True)
class FeedResolution:
    """The result of validating a change feed.

    ``verdicts`` holds the rejected changes, with ``reasons``, and the no-op changes, with none.
    ``tracked`` holds the stored rows that the feed references, plus their ancestors. ``ends`` holds
    the latest ``ended_at`` of each tracked or inserted row that was ever deleted.
    """

    verdicts: DataFrame
    tracked: DataFrame
    ends: DataFrame


def resolve_changes(
    tables: Mapping[str, DataFrame], candidates: DataFrame, hot_rows: int
) -> FeedResolution:
    """Validate changes, given their sequence number (``at``) and batch start (``starts``)."""
    checks = materialize(_build_existence_checks(candidates))
    tracked = lifetimes.get_stored_with_ancestors(
        tables, checks.select(*TARGET_ROW_KEY)
    )
    events = materialize(
        union_by_name(
            lifetimes.changes_to_events(candidates),
            lifetimes.to_initial_events(tracked),
        )
    )
    parent_keys = tracked.select(*lifetimes.parent_row_key()).dropna()
    is_skewed = has_hot_group(
        checks.select(*TARGET_ROW_KEY).union(parent_keys), TARGET_ROW_KEY, hot_rows
    )
    checks = materialize(_with_intra_batch_effects(checks, events, is_skewed))

    verdicts = materialize(_judge(checks, events, events, is_skewed))
    flipped_batches = get_rejected_batches(verdicts)
    while not (
        affected_batches := materialize(
            _find_affected_batches(checks, events, flipped_batches)
        )
    ).isEmpty():
        affected_checks = materialize(semi_join(checks, affected_batches))
        row_keys = lifetimes.expand_hierarchy(affected_checks, events, upwards=True)
        relevant_events = materialize(semi_join(events, row_keys))
        new_verdicts = _judge(
            affected_checks,
            relevant_events,
            _get_committed_events(relevant_events, verdicts),
            is_skewed,
        )
        previously_rejected = get_rejected_batches(verdicts)
        verdicts = materialize(
            lookup(verdicts, affected_batches, _BATCH, "left_anti").union(new_verdicts)
        )
        rejections = previously_rejected.union(get_rejected_batches(verdicts))
        flipped_batches = (
            rejections.groupBy(_BATCH).count().filter("count = 1").select(_BATCH)
        )

    end_events = (
        RowLifetimes(_get_committed_events(events, verdicts), is_skewed)
        .marks()
        .filter(~col("begins"))
    )
    latest_ends = end_events.groupBy(*TARGET_ROW_KEY).agg(F.max("at").alias("ended_at"))
    return FeedResolution(verdicts, tracked, materialize(latest_ends))


def get_rejected_batches(validated: DataFrame) -> DataFrame:
    """Return the batches in which at least one change has rejection ``reasons``."""
    return validated.filter(size("reasons") > 0).select(_BATCH).distinct()


def _get_committed_events(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    is_stored = isnull("batch_id")
    applied = lookup(
        events.filter(~is_stored), get_rejected_batches(verdicts), _BATCH, "left_anti"
    )
    return applied.union(events.filter(is_stored))


def _filter_by_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    return semi_join(df.filter(isnotnull("batch_id")), batches)


def _build_existence_checks(candidates: DataFrame) -> DataFrame:
    """Build one check for each change's target row and one per foreign key (named in ``via``)."""
    target_row = struct(*TARGET_ROW_KEY, lit(None).cast("string").alias("via"))
    parents = [
        lookup_by_table({table.name: _referenced_parent(field)})
        for table in TABLES.values()
        for field in table.foreign_keys
    ]
    referenced_rows = inline(array_compact(array(target_row, *parents)))
    return candidates.select(
        "change_id", "batch_id", "change_kind", "at", "starts", referenced_rows
    )


def _referenced_parent(field: Field) -> Column:
    parent = struct(
        lit(field.parent).alias("target_table"),
        payload_value(field.name).alias("row_key"),
        lit(field.name).alias("via"),
    )
    return when(~is_kind(DELETE) & payload_value(field.name).isNotNull(), parent)


def _with_intra_batch_effects(
    questions: DataFrame, events: DataFrame, is_skewed: bool
) -> DataFrame:
    """Add the effects of earlier changes in each check's batch, which depend on no verdict.

    ``made`` indicates whether the batch last inserted or deleted the row itself. ``is_tangled``
    flags a check that follows a delete in a higher-level table, which may have cascaded to the row.
    """
    batch_events = events.dropna(subset=["batch_id", "begins"]).drop("parent_key")
    last_event = mergeable_max(when(isnotnull("begins"), struct("at", "begins")))
    partition_by = [*_BATCH, *TARGET_ROW_KEY]
    order_by = ["at", "begins"]
    timeline = scan_history(
        union_by_name(questions, batch_events),
        partition_by,
        order_by,
        is_skewed,
        before={"last": last_event},
    )
    deletes = batch_events.filter(~col("begins")).groupBy(_BATCH)
    deletes = deletes.agg(
        F.min("at").alias("first_at"), F.min(lifetimes.depth()).alias("top")
    )
    may_cascade = (col("first_at") < col("at")) & (col("top") < lifetimes.depth())
    return lookup(timeline.filter(isnull("begins")), deletes, _BATCH, "left").select(
        *questions.columns,
        col("last.begins").alias("made"),
        may_cascade.eqNullSafe(True).alias("is_tangled"),
    )


def _judge(
    questions: DataFrame, events: DataFrame, committed: DataFrame, is_skewed: bool
) -> DataFrame:
    """Validate each batch against the ``committed`` events of earlier batches."""
    history = RowLifetimes(committed, is_skewed)
    at_batch_start = history.answer(
        questions.filter(~col("is_tangled")).withColumn("at", col("starts"))
    )
    check_results = at_batch_start.withColumn("exists", coalesce("made", "exists"))

    cascade_checks = questions.filter("is_tangled")
    if not cascade_checks.isEmpty():
        # A batch with possible cascades gets its own history, seeded with the rows at batch start.
        batches = materialize(cascade_checks.select(_BATCH).distinct())
        start_checks = _filter_by_batches(questions, batches).selectExpr(
            *_BATCH, *TARGET_ROW_KEY, "starts AS at"
        )
        existing_rows = history.answer(history.with_ancestors(start_checks)).filter(
            col("exists")
        )
        batch_events = union_by_name(
            lifetimes.to_initial_events(existing_rows),
            _filter_by_batches(events, batches),
        )
        check_results = check_results.unionByName(
            RowLifetimes(batch_events, is_skewed, scope=_BATCH).answer(cascade_checks)
        )
    return _derive_verdicts(check_results)


def _derive_verdicts(check_results: DataFrame) -> DataFrame:
    exists = col("exists")
    is_target_row = isnull("via")
    must_be_absent = is_target_row & is_kind(INSERT)
    reason = when(is_target_row, "row_key: stored").otherwise(
        concat("via", lit(": orphan"))
    )
    # The collected list is bounded: a change checks its target row and at most two parents.
    failed_changes = (
        check_results.filter(exists == must_be_absent)
        .groupBy("change_id", "batch_id")
        .agg(
            collect_list(reason).alias("reasons"),
            bool_or(is_target_row & ~exists).alias("moot"),
        )
    )
    reasons = when(col("moot"), array()).otherwise(sort_array("reasons"))
    return failed_changes.select("change_id", "batch_id", reasons.alias("reasons"))


def _find_affected_batches(
    questions: DataFrame, events: DataFrame, flipped_batches: DataFrame
) -> DataFrame:
    """Return the batches to revalidate because the outcome of ``flipped_batches`` changed."""
    changed_events = _filter_by_batches(events, materialize(flipped_batches))
    later_checks = questions.filter(
        col("starts") > changed_events.agg(F.min("at")).scalar()
    )
    row_keys = lifetimes.expand_hierarchy(changed_events, events, upwards=False)
    return semi_join(later_checks, row_keys).select(_BATCH).distinct()
