"""Track when rows are created and deleted in a change feed, including cascading deletes.

Each event applies to a row at sequence position ``at``. ``begins`` is true for an insert, false for
a delete and null for a parent change. ``parent_key`` is the row's parent from that position onward.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from loanlens.integrity.changes import (
    DELETE,
    INSERT,
    TARGET_ROW_KEY,
    payload_value,
    is_kind,
    lookup_by_table,
)
from loanlens.operators.joins import semi_join, prefilter_by_keys
from loanlens.operators.ordered import (
    MergeableAggregate,
    mergeable_max,
    mergeable_min,
    assign_range_chunks,
    with_running_aggregates,
)
from loanlens.operators.projection import union_by_name
from loanlens.schema import TABLES, Table
from loanlens.sources.scratch import materialize

INITIAL_POSITION = -1

_OWNERS = {name: table.owner for name, table in TABLES.items() if table.owner}


class RowLifetimes:
    """Point-in-time lookups of row existence over a sequence of events.

    History is tracked separately for each combination of values in the ``scope`` columns. If
    ``is_skewed``, a single row's history is split across tasks.
    """

    def __init__(
        self, events: DataFrame, is_skewed: bool, scope: Sequence[str] = ()
    ) -> None:
        self._is_skewed = is_skewed
        self._scope = scope
        self._row = [*scope, *TARGET_ROW_KEY]
        events = self._scan(
            events.select(*self._row, "at", "begins", "parent_key"),
            before={"has_begun": mergeable_max(col("begins"))},
            after={"moves_at": mergeable_min(when(isnotnull("parent_key"), col("at")))},
        )
        # Deleting a row that never existed must not cascade to orphans that reference it.
        self._events = materialize(events.filter(col("begins") | col("has_begun")))

    def marks(self) -> DataFrame:
        """Return each row's insert and delete events, including cascaded deletes.

        An already deleted row may get another delete event, which has no effect.
        """
        events = self._events.filter(isnotnull("begins")).select(
            *self._row, "at", "begins"
        )
        parent_deletes = deletes = events.filter(~col("begins"))
        (min_depth,) = deletes.agg(F.min(depth())).first()
        for level_tables in (
            [] if min_depth is None else _tables_by_depth()[min_depth + 1 :]
        ):
            links = self._links().filter(col("target_table").isin(level_tables))
            cascaded = self._cascade(links, parent_deletes)
            events = events.union(cascaded)
            parent_deletes = deletes.union(cascaded)
        return events

    def answer(self, lookups: DataFrame) -> DataFrame:
        """Flag each lookup with whether its row ``exists`` just before the lookup's position."""
        is_insert, position = col("begins"), col("at")
        last_positions = {
            "began": mergeable_max(when(is_insert, position)),
            "ended": mergeable_max(when(~is_insert, position)),
        }
        timeline = self._scan(
            union_by_name(lookups, self.marks()), "begins", before=last_positions
        )
        exists = isnotnull("began") & (isnull("ended") | (col("began") > col("ended")))
        return timeline.filter(is_insert.isNull()).select(
            *lookups.columns, exists.alias("exists")
        )

    def with_ancestors(self, lookups: DataFrame) -> DataFrame:
        """Add the point-in-time ``parent_key`` to each lookup, and append lookups for ancestors."""
        has_parent = isnotnull("parent_key")
        last_link = {
            "link": mergeable_max(when(has_parent, struct("at", "parent_key")))
        }
        other_columns = lookups.drop(*TARGET_ROW_KEY).columns
        levels = []
        for _ in _tables_by_depth()[1:]:
            timeline = self._scan(
                union_by_name(lookups, self._links()), "parent_key", before=last_link
            )
            levels.append(
                timeline.filter(~has_parent).select(
                    *other_columns, *TARGET_ROW_KEY, "link.parent_key"
                )
            )
            lookups = (
                levels[-1].filter(has_parent).select(*other_columns, *parent_row_key())
            )
        return union_by_name(*levels, lookups).distinct()

    def _links(self) -> DataFrame:
        return self._events.filter(isnotnull("parent_key"))

    def _cascade(self, links: DataFrame, parent_deletes: DataFrame) -> DataFrame:
        """Cascade a parent's next delete to each child that has not been reparented by then."""
        child = struct(*self._row).alias("child")
        by_parent = links.select(
            *self._scope, *parent_row_key(), "at", "moves_at", child
        )
        next_delete = mergeable_min(when(isnull("child"), col("at")))
        timeline = self._scan(
            union_by_name(by_parent, parent_deletes),
            "child",
            after={"ends_at": next_delete},
        )
        is_link_active = isnull("moves_at") | (col("ends_at") < col("moves_at"))
        cascaded = timeline.filter(
            isnotnull("child") & isnotnull("ends_at") & is_link_active
        )
        return cascaded.select(
            "child.*", col("ends_at").alias("at"), lit(False).alias("begins")
        )

    def _scan(
        self,
        df: DataFrame,
        *tie_breakers: str,
        **aggregates: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        return scan_history(
            df, self._row, ["at", *tie_breakers], self._is_skewed, **aggregates
        )


def scan_history(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[str],
    is_skewed: bool,
    **aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Apply ``with_running_aggregates``, splitting groups across tasks if ``is_skewed``."""
    chunk = None
    if is_skewed:
        df, chunk = assign_range_chunks(df, partition_by, order)
    return with_running_aggregates(df, partition_by, order, chunk, **aggregates)


def changes_to_events(changes: DataFrame) -> DataFrame:
    """Convert sequenced changes to events, retaining their ``batch_id``."""
    parent_key = lookup_by_table(
        {name: payload_value(field.name) for name, field in _OWNERS.items()}
    )
    events = changes.select(
        *TARGET_ROW_KEY,
        "batch_id",
        "at",
        when(is_kind(INSERT), True).when(is_kind(DELETE), False).alias("begins"),
        when(~is_kind(DELETE), parent_key).alias("parent_key"),
    )
    return events.dropna(how="all", subset=["begins", "parent_key"])


def to_initial_events(df: DataFrame) -> DataFrame:
    """Convert rows with a ``parent_key`` column to insert events at ``INITIAL_POSITION``."""
    return df.withColumns(
        {"at": lit(INITIAL_POSITION).cast("long"), "begins": lit(True)}
    )


def get_stored_with_ancestors(
    tables: Mapping[str, DataFrame], requested_keys: DataFrame
) -> DataFrame:
    """Return the requested keys that are stored and their ancestors, each with its ``parent_key``."""
    levels, lookup_keys = [], requested_keys
    for level_tables in reversed(_tables_by_depth()):
        stored_keys = union_by_name(
            *[_keys(tables[name], TABLES[name]) for name in level_tables]
        )
        lookup_keys = lookup_keys.filter(col("target_table").isin(level_tables))
        matched_keys = prefilter_by_keys(stored_keys, lookup_keys).join(
            lookup_keys.distinct(), list(TARGET_ROW_KEY), "left_semi"
        )
        levels.append(materialize(matched_keys))
        lookup_keys = requested_keys.union(levels[-1].select(*parent_row_key()))
    return union_by_name(*levels)


def expand_hierarchy(df: DataFrame, events: DataFrame, upwards: bool) -> DataFrame:
    """Return the input keys plus their possible ancestors or descendants according to the events.

    The result is materialized and contains a key once for each distance at which it is reachable.
    """
    endpoints = [struct(*TARGET_ROW_KEY), struct(*parent_row_key())]
    links = events.filter(isnotnull("parent_key")).select(
        endpoints if upwards else endpoints[::-1]
    )
    links = links.toDF("row", "relative").select("row.*", "relative")
    levels = [materialize(df.select(*TARGET_ROW_KEY).distinct())]
    for _ in _tables_by_depth()[1:]:
        if levels[-1].isEmpty():
            break
        levels.append(
            materialize(semi_join(links, levels[-1]).select("relative.*").distinct())
        )
    return union_by_name(*levels)


def parent_row_key() -> list[Column]:
    """Return the ``target_table`` and ``row_key`` of the row that ``parent_key`` references."""
    parent_table = lookup_by_table(
        {name: lit(field.parent) for name, field in _OWNERS.items()}
    )
    return [parent_table.alias("target_table"), col("parent_key").alias("row_key")]


def depth() -> Column:
    """Return the depth of a row's table in the cascade hierarchy, with root tables at 0."""
    return lookup_by_table(
        {
            name: lit(level)
            for level, level_tables in enumerate(_tables_by_depth())
            for name in level_tables
        }
    )


def _tables_by_depth() -> list[list[str]]:
    """Group table names by depth in the cascade hierarchy, root tables first."""
    levels = [[name for name in TABLES if name not in _OWNERS]]
    while children := [
        name for name, field in _OWNERS.items() if field.parent in levels[-1]
    ]:
        levels.append(children)
    return levels


def _keys(df: DataFrame, table: Table) -> DataFrame:
    parent_key = col(table.owner.name) if table.owner else lit(None).cast("string")
    return df.select(lit(table.name), table.key, parent_key).toDF(
        *TARGET_ROW_KEY, "parent_key"
    )
