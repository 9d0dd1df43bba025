"""Reading and checking the feed of requested inserts, updates and deletes.

A change's payload is a JSON object from column names to text, in which an omitted column differs
from a null one. The feed may deliver a change twice; every result here counts it once, and drops
the copies as late as it can, when few rows are left to shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from loanlens.functions.columns import evaluate_once
from loanlens.functions.dates import utc_clock
from loanlens.functions.documents import read_text_map
from loanlens.integrity import constraints
from loanlens.operators.joins import lookup
from loanlens.schema import NOW, TABLES, Field
from loanlens.sources.scratch import materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
CHANGE_ORDER = ("changed_at", "change_id")
TARGET_ROW_KEY = ("target_table", "row_key")
FEED_COLUMNS = (
    "change_id",
    "batch_id",
    "changed_at",
    *TARGET_ROW_KEY,
    "change_kind",
    "payload",
)


def parse_changes(
    feed: DataFrame, tables: Collection[str], kinds: Collection[str]
) -> DataFrame:
    """The changes of those kinds to those tables, with ``fields``: null for a broken payload."""
    chosen = feed.filter(
        col("target_table").isin(*tables) & col("change_kind").isin(*kinds)
    )
    return with_payload_fields(chosen)


def with_payload_fields(feed: DataFrame) -> DataFrame:
    """Add ``fields``, the payload as a map, or null if it is no JSON object."""
    return feed.withColumn("fields", evaluate_once(read_text_map(col("payload"))))


def names(column: str | Column) -> Column:
    """Whether a change's payload mentions a column, be it with null."""
    return map_contains_key("fields", lit(column))


def payload_value(column: str | Column) -> Column:
    """The text that a change's payload gives for a column."""
    return try_element_at("fields", lit(column))


def is_kind(kind: str) -> Column:
    """Whether a change is of that kind."""
    return col("change_kind") == kind


def lookup_by_table(values: Mapping[str, Column]) -> Column:
    """The entry of ``values`` for a change's table, and null for other tables."""
    return coalesce(
        *[when(col("target_table") == name, v) for name, v in values.items()]
    )


def change_violations(tables: Collection[str]) -> Column:
    """A change's values that break a rule, as an array of ``column_name, raw_value, reason``.

    A null primary key has the reason ``null_key``. Only inserts can omit a required column.
    """
    rules = _distinct_rules(tables)

    def judged(column: Column, text: Column) -> Column:
        missing = (
            when(column["is_key"], "null_key")
            .when(names(column["name"]), "null")
            .when(column["default"].isNull() & is_kind(INSERT), "omitted")
        )
        reason = when(text.isNull(), when(column["required"], missing))
        for number, rule in enumerate(rules):
            broken = constraints.first_reason(
                constraints.violation_conditions(text, rule)
            )
            reason = reason.when(column["rule"] == number, broken)
        return constraints.violation_struct(column["name"], text, reason)

    columns = _declared_columns(tables)
    texts = transform(
        columns,
        lambda c: when(c["is_key"], col("row_key")).otherwise(payload_value(c["name"])),
    )
    return F.filter(
        zip_with(columns, texts, judged), lambda fault: fault["reason"].isNotNull()
    )


def rejection_reasons(found: Column, **also: Column) -> Column:
    """Why a change is refused, as ``column: reason`` texts; empty for a sound change.

    ``found`` are its ``faults``, and ``also`` maps columns to a further reason or null.
    """
    worded = transform(found, lambda f: concat_ws(": ", f["column_name"], f["reason"]))
    own = when(isnull("fields"), lit(["payload: not_an_object"])).otherwise(worded)
    further = [concat(lit(f"{column}: "), reason) for column, reason in also.items()]
    return concat(own, array_compact(array(*further))) if further else own


def resolve_insert_defaults(feed: DataFrame) -> DataFrame:
    """Per insert and column with a default: whether it is ``defaulted``, and the resulting text."""
    cells = _parse_inserts(feed).select("*", inline(_declared_columns(TABLES)))
    name, default = col("name"), col("default")
    now = when(default == NOW, utc_clock(col("changed_at")).cast("string"))
    filled = cells.filter(default.isNotNull()).select(
        "change_id",
        "target_table",
        name.alias("column_name"),
        (~names(name)).alias("defaulted"),
        when(names(name), payload_value(name))
        .otherwise(coalesce(now, default))
        .alias("value_text"),
    )
    return filled.distinct()


def check_changes(
    feed: DataFrame,
    reasons: Collection[str],
    tables: Collection[str] = tuple(TABLES),
    kinds: Collection[str] = (INSERT,),
) -> DataFrame:
    """One row per change and value with one of the given faults. Broken payloads are skipped."""
    readable = parse_changes(feed, tables, kinds).filter(isnotnull("fields"))
    found = readable.select(
        "change_id", "target_table", inline(change_violations(tables))
    )
    return found.filter(col("reason").isin(*reasons)).distinct()


def check_stored_and_incoming(
    stored: Mapping[str, DataFrame], feed: DataFrame, reasons: Collection[str]
) -> DataFrame:
    """The given faults in stored rows and in the inserts and updates to the same tables."""
    incoming = check_changes(feed, reasons, list(stored), (INSERT, UPDATE)).select(
        lit("change").alias("origin"),
        col("target_table").alias("table_name"),
        col("change_id").cast("string").alias("record_id"),
        "column_name",
        "raw_value",
    )
    in_tables = [
        constraints.check_rows(rows, TABLES[name], reasons).select(
            lit("stored"), "table_name", "row_id", "column_name", "raw_value"
        )
        for name, rows in stored.items()
    ]
    return reduce(DataFrame.union, in_tables, incoming)


def check_insert_keys(feed: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """The inserts whose key is ``null``, already ``stored`` or ``repeated`` from before."""
    return find_key_conflicts(_parse_inserts(feed, list(stored)), stored)


def find_key_conflicts(
    inserts: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """``check_insert_keys`` for inserts that are parsed already."""
    # Written claims have a known size. Few are broadcast, and the stored keys are only scanned.
    claims = materialize(inserts.select(*TARGET_ROW_KEY, *CHANGE_ORDER).distinct())
    first_claims = claims.groupBy(*TARGET_ROW_KEY).agg(
        F.min(struct(*CHANGE_ORDER)).alias("first")
    )
    taken = get_stored_keys(stored).join(
        first_claims, list(TARGET_ROW_KEY), "left_semi"
    )
    keys = first_claims.join(
        taken.withColumn("stored", lit(True)), list(TARGET_ROW_KEY), "left"
    )
    reason = constraints.first_reason(
        {
            "null": isnull("row_key"),
            "stored": col("stored"),
            "repeated": struct(*CHANGE_ORDER) != col("first"),
        }
    )
    judged = lookup(claims, keys, TARGET_ROW_KEY).withColumn("reason", reason)
    return judged.filter(isnotnull("reason")).select(
        "change_id", *TARGET_ROW_KEY, "reason"
    )


def get_stored_keys(stored: Mapping[str, DataFrame]) -> DataFrame:
    """The primary keys of several tables, as ``target_table`` and ``row_key``."""
    keys = [rows.select(lit(name), TABLES[name].key) for name, rows in stored.items()]
    return reduce(DataFrame.union, keys).toDF(*TARGET_ROW_KEY)


def _parse_inserts(
    feed: DataFrame, tables: Collection[str] = tuple(TABLES)
) -> DataFrame:
    return parse_changes(feed, tables, [INSERT]).filter(isnotnull("fields"))


def _field_rule(field: Field) -> Field:
    return Field(
        "", field.kind, field.length, field.digits, field.choices, field.minimum
    )


def _distinct_rules(tables: Collection[str]) -> Sequence[Field]:
    """Columns that share their rules also share the expression that checks them."""
    return list(
        dict.fromkeys(
            _field_rule(field) for name in tables for field in TABLES[name].fields
        )
    )


def _declared_columns(tables: Collection[str]) -> Column:
    """One struct per declared column of a change's table.

    The declarations are a literal map, so one scan of the feed serves all tables.
    """
    rules = _distinct_rules(tables)
    declared = {
        name: [
            {
                "name": field.name,
                "rule": rules.index(_field_rule(field)),
                "is_key": field.name == TABLES[name].key,
                "required": field.required,
                "default": field.default,
            }
            for field in TABLES[name].fields
        ]
        for name in tables
    }
    entry = "struct<name: string, rule: int, is_key: boolean, required: boolean, default: string>"
    by_table = from_json(lit(json.dumps(declared)), f"map<string, array<{entry}>>")
    return try_element_at(by_table, "target_table")
