"""Replay a full change feed against the nine tables, treating each batch as a transaction.

Batches run in the order of their first change, and changes within a batch run in feed order. An
entire batch is rolled back if any change violates a column constraint, inserts a key that exists at
that point, or references a parent that does not. Updating or deleting a nonexistent row is a
no-op.

Outcomes are resolved from the keys referenced by the feed and their ancestors. Each affected table
is then rewritten once, with unaffected rows bypassing the joins. Likewise, a change is joined to
the validation results and deletes only if it may match one of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from loanlens.integrity import changes, merging
from loanlens.integrity.changes import (
    CHANGE_ORDER,
    DELETE,
    FEED_COLUMNS,
    INSERT,
    TARGET_ROW_KEY,
    UPDATE,
    is_kind,
    names,
)
from loanlens.integrity.lifetimes import scan_history
from loanlens.integrity.verdicts import (
    FeedResolution,
    get_rejected_batches,
    resolve_changes,
)
from loanlens.operators.joins import lookup, prefilter_by_keys, split_by_keys
from loanlens.operators.ordered import (
    HOT_GROUP_ROWS,
    has_hot_group,
    mergeable_max,
    mergeable_min,
)
from loanlens.operators.projection import union_by_name
from loanlens.schema import TABLES, Table
from loanlens.sources.scratch import materialize

_BATCH_ORDER = ("batch_at", "batch_id")


@dataclass(frozen=True)
class ReplayResult:
    """The modified ``tables``, and a ``log`` with each change's ``outcome`` and ``reasons``.

    An outcome is ``applied``, ``no_effect``, ``refused``, or ``rolled_back`` if its batch failed.
    """

    tables: dict[str, DataFrame]
    log: DataFrame


def replay(
    tables: Mapping[str, DataFrame], feed: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> ReplayResult:
    """Apply a change feed to the nine tables; see the module docstring for the semantics.

    A change with a value in the optional ``objection`` column is rejected with that reason.
    """
    ordered = _order_changes(feed, hot_rows)
    resolution = resolve_changes(tables, ordered.filter(~col("batch_faulty")), hot_rows)
    log = materialize(_build_replay_log(ordered, resolution.verdicts))
    return ReplayResult(
        _rewrite(tables, log, resolution),
        log.select(*FEED_COLUMNS, "outcome", "reasons"),
    )


def _order_changes(feed: DataFrame, hot_rows: int) -> DataFrame:
    """Deduplicate changes and add their sequence position ``at`` and per-change ``reasons``.

    ``starts`` is the batch's first position; ``batch_faulty`` flags batches with an invalid change.
    """
    key_column = changes.lookup_by_table(
        {name: lit(table.key) for name, table in TABLES.items()}
    )
    # An update's key is only used for lookup, so an invalid key simply matches no row.
    violations = F.filter(
        changes.change_violations(TABLES),
        lambda violation: is_kind(INSERT) | (violation["column_name"] != key_column),
    )
    reasons = (
        when(~col("target_table").isin(*TABLES), lit(["target_table: unknown"]))
        .when(is_kind(DELETE), array())
        .when(is_kind(INSERT) | is_kind(UPDATE), changes.rejection_reasons(violations))
        .otherwise(lit(["change_kind: unknown"]))
    )
    if "objection" in feed.columns:
        reasons = concat(reasons, array_compact(array("objection")))
    is_skewed = has_hot_group(feed, ["batch_id"], hot_rows)
    validated = changes.with_payload_fields(
        _deduplicate_and_number(feed, is_skewed)
    ).withColumn("reasons", reasons)
    batch_aggregates = {
        "starts": mergeable_min(col("at")),
        "batch_faulty": mergeable_max(size("reasons") > 0),
    }
    return materialize(
        scan_history(
            validated, _BATCH_ORDER, ["at"], is_skewed, overall=batch_aggregates
        )
    )


def _deduplicate_and_number(feed: DataFrame, is_skewed: bool) -> DataFrame:
    """Deduplicate changes and assign the sequence position ``at`` in execution order.

    Unless a batch is too large for one task, each batch stays in a single partition, so
    deduplication and per-batch aggregation need no additional shuffles.
    """
    deduplicated = (feed if is_skewed else feed.repartition("batch_id")).distinct()
    batch_aggregates = {"batch_at": mergeable_min(col("changed_at"))}
    with_batch_time = scan_history(
        deduplicated, ["batch_id"], CHANGE_ORDER, is_skewed, overall=batch_aggregates
    )
    order = (*_BATCH_ORDER, *CHANGE_ORDER)
    partitioned = with_batch_time.repartitionByRange(
        *(order if is_skewed else _BATCH_ORDER)
    )
    return partitioned.sortWithinPartitions(*order).withColumn(
        "at", monotonically_increasing_id()
    )


def _build_replay_log(ordered: DataFrame, validation_results: DataFrame) -> DataFrame:
    conflicts = validation_results.select(
        "change_id", col("reasons").alias("conflicts")
    )
    rejected_batches = get_rejected_batches(validation_results)
    batch_candidates, remaining = split_by_keys(ordered, rejected_batches)
    change_candidates, remaining = split_by_keys(
        remaining, validation_results.select("change_id")
    )
    validated = batch_candidates.union(change_candidates).join(
        conflicts, "change_id", "left"
    )
    validated = validated.withColumn("reasons", coalesce("conflicts", "reasons"))
    outcome = (
        when(size("reasons") > 0, "refused")
        .when(col("batch_faulty") | col("batch_refused"), "rolled_back")
        .when(isnull("conflicts"), "applied")
        .otherwise("no_effect")
    )
    flagged = lookup(
        validated,
        rejected_batches.withColumn("batch_refused", lit(True)),
        ["batch_id"],
        "left",
    )
    log_columns = (*FEED_COLUMNS, "at", "fields", "reasons")
    return union_by_name(flagged, remaining).select(
        *log_columns, outcome.alias("outcome")
    )


def _rewrite(
    tables: Mapping[str, DataFrame], log: DataFrame, resolution: FeedResolution
) -> dict[str, DataFrame]:
    """Drop deleted rows from affected tables, then upsert the writes since each row's last delete."""
    writes = log.filter((col("outcome") == "applied") & ~is_kind(DELETE))
    effective_writes = _changes_since_last_delete(writes, resolution.ends)

    target_tables = _collect_target_tables(writes)
    deleted_keys = _find_deleted_rows(tables, resolution)
    rewritten = {}
    for name, table in TABLES.items():
        if not (
            name in target_tables
            or name in deleted_keys
            or _has_deleted_parent(tables[name], table, deleted_keys)
        ):
            continue
        table_filter = col("target_table") == name
        affected, unaffected = _split_affected_rows(
            tables[name], table, writes.filter(table_filter), deleted_keys
        )
        if name in deleted_keys:
            affected = affected.join(
                deleted_keys[name], col(table.key) == col("row_key"), "left_anti"
            )
        latest_assignments = merging.get_latest_assignments(
            effective_writes.filter(table_filter), _build_assignments(table)
        )
        merged = _nullify_deleted_references(
            merging.assign_or_create(affected, latest_assignments, table.key),
            table,
            deleted_keys,
        )
        rewritten[name] = merged.select(*table.columns).union(
            unaffected.select(*table.columns)
        )
    return rewritten


def _changes_since_last_delete(writes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return the writes that are not followed by a delete of the same row."""
    candidates, unaffected = split_by_keys(writes, deletes.select(*TARGET_ROW_KEY))
    joined = candidates.join(deletes, list(TARGET_ROW_KEY), "left")
    effective_writes = joined.filter(isnull("ended_at") | (col("at") > col("ended_at")))
    return unaffected.union(materialize(effective_writes.select(writes.columns)))


def _split_affected_rows(
    df: DataFrame,
    table: Table,
    writes: DataFrame,
    deleted_keys: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those possibly affected by a write, delete or parent delete, and the rest."""
    keys = (
        union_by_name(writes, deleted_keys[table.name])
        if table.name in deleted_keys
        else writes
    )
    affected, unaffected = split_by_keys(df, _select_keys_as(keys, table.key))
    for field in (
        field for field in table.optional_keys if field.parent in deleted_keys
    ):
        orphaned, unaffected = split_by_keys(
            unaffected, _select_keys_as(deleted_keys[field.parent], field.name)
        )
        affected = affected.union(orphaned)
    return affected, unaffected


def _select_keys_as(df: DataFrame, name: str) -> DataFrame:
    return df.select(col("row_key").alias(name))


def _collect_target_tables(df: DataFrame) -> set[str]:
    return {name for (name,) in df.select("target_table").distinct().collect()}


def _find_deleted_rows(
    tables: Mapping[str, DataFrame], resolution: FeedResolution
) -> dict[str, DataFrame]:
    """Return deleted ``row_key`` values by table, with the latest ``ended_at`` for tracked rows.

    A row that the feed never references keeps its parent, so any delete of that parent cascades.
    """
    tables_with_deletes = _collect_target_tables(resolution.ends)
    deleted_keys = {}
    for name, table in TABLES.items():
        table_filter = col("target_table") == name
        keys = resolution.ends.filter(table_filter).select("row_key", "ended_at")
        has_deletes = name in tables_with_deletes
        if (cascade_fk := table.owner) and cascade_fk.parent in deleted_keys:
            parent_keys = _select_keys_as(
                deleted_keys[cascade_fk.parent], cascade_fk.name
            )
            children = prefilter_by_keys(tables[name], parent_keys).join(
                parent_keys, cascade_fk.name, "left_semi"
            )
            children = children.select(col(table.key).alias("row_key"))
            untracked = children.join(
                resolution.tracked.filter(table_filter), "row_key", "left_anti"
            )
            keys = materialize(union_by_name(keys, untracked))
            has_deletes = has_deletes or not keys.isEmpty()
        if has_deletes:
            deleted_keys[name] = keys
    return deleted_keys


def _build_assignments(table: Table) -> dict[str, Column]:
    assignments = {}
    for field in table.attributes:
        value = merging.payload_value_or_default(field)
        condition = is_kind(INSERT) | names(field.name)
        if field.name == "updated_at":
            value = when(is_kind(INSERT), value).otherwise(col("changed_at"))
            condition = None
        assignments[field.name] = merging.assignment(value, condition, order=["at"])
    return assignments


def _has_deleted_parent(
    df: DataFrame, table: Table, deleted_keys: Mapping[str, DataFrame]
) -> bool:
    return any(
        not df.join(
            deleted_keys[field.parent], col(field.name) == col("row_key"), "left_semi"
        ).isEmpty()
        for field in table.optional_keys
        if field.parent in deleted_keys
    )


def _nullify_deleted_references(
    df: DataFrame, table: Table, deleted_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Set an optional foreign key to null if its parent was deleted after the key was last set."""
    for field in (
        field for field in table.optional_keys if field.parent in deleted_keys
    ):
        assigned_at = col(f"set_{field.name}")["at"]
        is_parent_deleted = isnotnull("row_key") & (
            assigned_at.isNull() | (assigned_at < col("ended_at"))
        )
        df = df.join(
            deleted_keys[field.parent], col(field.name) == col("row_key"), "left"
        )
        df = df.withColumn(field.name, when(~is_parent_deleted, col(field.name)))
        df = df.drop("row_key", "ended_at")
    return df
