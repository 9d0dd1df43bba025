"""Helpers for building small tables, exports and CSV files from partial rows."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.schema import FEED_SCHEMAS, TABLES
from loanlens.sources.store import Store

AS_OF = date(2025, 6, 30)
NOON = datetime(2025, 6, 30, 12, tzinfo=UTC)


def uid(number: int) -> str:
    """Return a valid UUID that preserves the sort order of ``number``."""
    return f"00000000-0000-4000-8000-{number:012d}"


def make_change(
    number: int, table: str, kind: str, key: str | None, payload=None, **columns
) -> dict:
    """Build a change feed row in its own batch, timestamped ``number`` minutes after ``NOON``."""
    return {
        "change_id": number,
        "batch_id": number,
        "changed_at": NOON + timedelta(minutes=number),
        "target_table": table,
        "change_kind": kind,
        "row_key": key,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **columns,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows, using the schema of the named table or feed.

    Omitted keys default to sequential IDs, timestamps to ``NOON`` and other columns to null.
    Dates may be ISO strings, and decimals may be strings or integers.
    """
    struct = (
        TABLES[name].struct
        if name in TABLES
        else StructType.fromDDL(FEED_SCHEMAS[name])
    )
    schema = to_arrow_schema(struct)

    def get_value(row: Mapping, row_number: int, field: pa.Field):
        if field.name not in row:
            if field.name == schema.names[0]:
                return uid(row_number) if name in TABLES else row_number
            return NOON if pa.types.is_timestamp(field.type) else None
        value = row[field.name]
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(value)
        is_date_string = isinstance(value, str) and pa.types.is_date(field.type)
        return date.fromisoformat(value) if is_date_string else value

    records = [
        {f.name: get_value(row, i, f) for f in schema}
        for i, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_export(export_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a Parquet export and return its path. Omitted tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name in (*TABLES, *FEED_SCHEMAS):
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def populate_store(store: Store, **tables: Iterable[Mapping]) -> Store:
    """Initialize a store with all nine tables, leaving omitted tables empty."""
    store.link_export(write_export(Path(f"{urlparse(store.root).path}-export"), tables))
    return store


def write_csv(
    path: Path, header: Sequence[str], rows: Iterable[Sequence], **dialect
) -> str:
    """Write a CSV file, using Excel-style quoting by default, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **{"lineterminator": "\n", **dialect}).writerows(
            [header, *rows]
        )
    return str(path)
