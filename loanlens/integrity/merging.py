"""Merge inserts and updates into stored rows.

Multiple changes to a row are resolved per column with last-write-wins semantics. This is a max per
column, so changes are partially aggregated within each task, and the stored table is joined only
once regardless of how many times a row changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    struct,
    when,
)

from loanlens.functions.parsing import parse_as
from loanlens.integrity import changes
from loanlens.integrity.changes import (
    CHANGE_ORDER,
    FEED_COLUMNS,
    INSERT,
    UPDATE,
    payload_value,
    names,
)
from loanlens.integrity.constraints import default_value
from loanlens.operators.joins import anti_join, find_matching_keys, lookup
from loanlens.operators.projection import union_by_name
from loanlens.schema import TABLES, Field, Table
from loanlens.sources.scratch import materialize


@dataclass(frozen=True)
class MergeResult:
    """The merged ``rows``, and the rejected changes with their reasons in ``refused``.

    ``versions`` holds the latest assignments for each changed row. Pass it as the previous versions
    when merging another feed so that late-arriving changes do not overwrite newer values.
    """

    rows: DataFrame
    refused: DataFrame
    versions: DataFrame


def assignment(
    value: Column, condition: Column | None = None, order: Sequence[str] = CHANGE_ORDER
) -> Column:
    """Wrap ``value`` in a struct that sorts by ``order``; null if a given ``condition`` is not met."""
    versioned_value = struct(*order, value.alias("value"))
    return versioned_value if condition is None else when(condition, versioned_value)


def timestamped_assignments(table: Table, columns: Sequence[str]) -> dict[str, Column]:
    """Build assignments for the ``columns`` in a payload, setting ``updated_at`` to the change time."""
    assignments = {
        name: assignment(typed_payload_value(table.field(name)), names(name))
        for name in columns
    }
    return {**assignments, "updated_at": assignment(col("changed_at"))}


def get_latest_assignments(
    valid_changes: DataFrame,
    assignments: Mapping[str, Column],
    *extra_aggregates: Column,
) -> DataFrame:
    """Return the latest assignments per ``row_key`` as ``set_<column>``. Supports streaming input."""
    latest = [F.max(expr).alias(f"set_{name}") for name, expr in assignments.items()]
    return valid_changes.groupBy("row_key").agg(*latest, *extra_aggregates)


def apply_assignments(
    stored: DataFrame, folded: DataFrame, key: str, how: str
) -> DataFrame:
    """Join ``get_latest_assignments`` output to stored rows and overwrite the assigned values."""
    assignment_columns = {
        name: f"set_{name}"
        for name in stored.columns
        if f"set_{name}" in folded.columns
    }
    values = {
        name: when(isnull(assignment_column), col(name)).otherwise(
            col(assignment_column)["value"]
        )
        for name, assignment_column in assignment_columns.items()
    }
    joined = stored.join(folded.withColumnRenamed("row_key", key), key, how)
    return joined.withColumns(values)


def assign_or_create(stored: DataFrame, folded: DataFrame, key: str) -> DataFrame:
    """Upsert assignments into the stored rows, starting from an empty row for each new key.

    Unlike a full outer join, this can avoid shuffling the stored rows when there are few changes.
    """
    new_keys = anti_join(folded.select(col("row_key").alias(key)), stored, key)
    return apply_assignments(union_by_name(stored, new_keys), folded, key, "left")


def typed_payload_value(field: Field) -> Column:
    """Return a field's typed value from a validated payload.

    Timestamps have no format validation, so an unparseable one falls back to the change time.
    """
    value = parse_as(payload_value(field.name), field)
    return coalesce(value, "changed_at") if field.kind == "timestamp" else value


def payload_value_or_default(field: Field) -> Column:
    """Return ``typed_payload_value``, or the field's default if the payload omits it."""
    default = default_value(field, col("changed_at"))
    return when(names(field.name), typed_payload_value(field)).otherwise(default)


def update_rows(
    stored: DataFrame,
    feed: DataFrame,
    table: Table,
    columns: Sequence[str],
    previous_versions: DataFrame | None = None,
) -> MergeResult:
    """Apply a feed's updates to the given columns; ``versions`` includes ``n_updates`` per row.

    An entire update is rejected if one of those values violates a constraint or its key is unknown.
    Every applied update sets ``updated_at``, even if no value changes.
    """
    validated = _validate_changes(feed, table, [UPDATE], columns)
    valid_changes = validated.filter(_is_valid())
    keyed_rows = stored.withColumnRenamed(table.key, "row_key")
    latest_assignments = get_latest_assignments(
        valid_changes,
        timestamped_assignments(table, columns),
        count("*").alias("n_updates"),
    )
    versions = materialize(
        latest_assignments.join(keyed_rows.select("row_key"), "row_key")
    )
    merged = apply_assignments(
        stored, _drop_stale_assignments(versions, previous_versions), table.key, "left"
    ).select(*stored.columns)

    unmatched = lookup(
        valid_changes, versions.select("row_key"), ["row_key"], "left_anti"
    )
    unmatched = unmatched.withColumn("reasons", lit([f"{table.key}: unknown"]))
    return MergeResult(
        merged, _get_rejected_changes(validated.unionByName(unmatched)), versions
    )


def upsert_rows(
    stored: DataFrame,
    feed: DataFrame,
    table: Table,
    previous_versions: DataFrame | None = None,
) -> MergeResult:
    """Apply a feed's inserts and updates as upserts, starting from an empty row for new keys.

    Payloads cannot set ``created_at`` or ``updated_at``. An entire change is rejected if its key or
    any of its values violates a constraint.
    """
    columns = [field.name for field in table.attributes if field.kind != "timestamp"]
    validated = _validate_changes(feed, table, [INSERT, UPDATE], [table.key, *columns])
    first_seen = F.min("changed_at").alias("first_seen")
    versions = get_latest_assignments(
        validated.filter(_is_valid()),
        timestamped_assignments(table, columns),
        first_seen,
    )
    merged = assign_or_create(
        stored, _drop_stale_assignments(versions, previous_versions), table.key
    )
    merged = merged.withColumn("created_at", coalesce("created_at", "first_seen"))
    return MergeResult(
        merged.select(*stored.columns), _get_rejected_changes(validated), versions
    )


def _drop_stale_assignments(
    versions: DataFrame, previous_versions: DataFrame | None
) -> DataFrame:
    """Drop assignments that are not newer than a previous feed's for the same row and column."""
    if previous_versions is None:
        return versions
    assignment_columns = [name for name in versions.columns if name.startswith("set_")]
    previous_by_key = previous_versions.join(versions, "row_key", "left_semi").groupBy(
        "row_key"
    )
    latest_per_column = struct(
        *[F.max(name).alias(name) for name in assignment_columns]
    )
    latest_previous = previous_by_key.agg(latest_per_column.alias("was"))
    stale_conditions = {
        name: (col(name) <= col("was")[name]).eqNullSafe(True)
        for name in assignment_columns
    }
    newer_assignments = {
        name: when(~is_stale, col(name)) for name, is_stale in stale_conditions.items()
    }
    return (
        versions.join(latest_previous, "row_key", "left")
        .withColumns(newer_assignments)
        .drop("was")
    )


def validate_insert_batches(
    feed: DataFrame, table: Table, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a table's inserts with their ``reasons``, typed ``row`` and per-batch ``n_bad``.

    ``stored`` holds the table and its parents. A batch should be appended only if ``n_bad`` is 0.
    """
    inserts = materialize(
        changes.parse_changes(feed.distinct(), [table.name], [INSERT])
    )
    parseable_inserts = inserts.filter(isnotnull("fields"))
    conflicts = changes.find_key_conflicts(
        parseable_inserts, {table.name: stored[table.name]}
    )
    validated = inserts.join(
        conflicts.select("change_id", "reason"), "change_id", "left"
    )
    # Null keys are already reported by the per-change validation.
    key_violations = {table.key: nullif(col("reason"), lit("null"))}
    for field in table.foreign_keys:
        parent_keys = stored[field.parent].select(
            col(TABLES[field.parent].key).alias(field.name)
        )
        referenced_keys = inserts.select(payload_value(field.name).alias(field.name))
        parent_keys = find_matching_keys(parent_keys, referenced_keys, field.name)
        validated = validated.join(
            parent_keys, payload_value(field.name) == col(field.name), "left"
        )
        key_violations[field.name] = when(
            payload_value(field.name).isNotNull() & isnull(field.name), "orphan"
        )

    values = [
        payload_value_or_default(field).alias(field.name) for field in table.attributes
    ]
    validated = materialize(
        validated.select(
            *FEED_COLUMNS,
            changes.rejection_reasons(
                changes.change_violations([table.name]), **key_violations
            ).alias("reasons"),
            struct(col("row_key").alias(table.key), *values).alias("row"),
        )
    )
    invalid_counts = validated.groupBy("batch_id").agg(
        count_if(~_is_valid()).alias("n_bad")
    )
    return lookup(validated, invalid_counts, ["batch_id"])


def _validate_changes(
    feed: DataFrame, table: Table, kinds: Sequence[str], checked_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate changes and add rejection ``reasons``, materializing to avoid reparsing."""
    violations = F.filter(
        changes.change_violations([table.name]),
        lambda violation: violation["column_name"].isin(*checked_columns),
    )
    parsed = changes.parse_changes(feed.distinct(), [table.name], kinds)
    return materialize(
        parsed.withColumn("reasons", changes.rejection_reasons(violations))
    )


def _is_valid() -> Column:
    return size("reasons") == 0


def _get_rejected_changes(validated: DataFrame) -> DataFrame:
    return validated.filter(~_is_valid()).select(*FEED_COLUMNS, "reasons")
