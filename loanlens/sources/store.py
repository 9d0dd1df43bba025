"""A versioned store of Parquet tables and artifacts with atomic multi-table commits.

Plain Parquet cannot be overwritten while it is being read, and a job that fails between two table
writes leaves them inconsistent. Jobs therefore only write new directories, then commit them with
one small versioned manifest that lists the current directories of every table::

    <root>/_versions/0000000007.json
    <root>/loans/write=0000000007-5f1c2ab4/part-....parquet

Readers use the latest manifest. Nothing is modified in place or deleted, so a failed job leaves
only orphaned directories and every earlier version stays readable.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loanlens.concurrency import run_concurrently
from loanlens.errors import ConcurrentWriteError, InputError, MissingTableError
from loanlens.operators.joins import anti_join, lookup
from loanlens.operators.ordered import get_latest_per_group
from loanlens.operators.projection import union_by_name
from loanlens.schema import TABLES
from loanlens.sources.export import export_path
from loanlens.sources.files import FileSystem
from loanlens.sources.scratch import materialize, scratch_scope

DELETED = "is_deleted"
MAX_PENDING_UPSERTS = 64


@dataclass
class _TableLayout:
    """A table's schema and data paths. ``upserts`` override ``parts`` and each other by ``key``."""

    schema: dict[str, Any]
    linked: str | None = None
    parts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """One version of a store: its tables keyed by name, artifacts and progress markers."""

    store: Store
    version: int
    layouts: Mapping[str, _TableLayout]
    artifacts: Mapping[str, str]
    marks: Mapping[str, Any]

    def __iter__(self) -> Iterator[str]:
        return iter(self.layouts)

    def __len__(self) -> int:
        return len(self.layouts)

    def __contains__(self, name: object) -> bool:
        return name in self.layouts

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(
                f"the store at {self.store.root} has no table '{name}'"
            )
        layout = self.layouts[name]
        schema = StructType.fromJson(layout.schema)
        reader = self.store.spark.read.schema(schema)
        base_dfs = [reader.parquet(layout.linked)] if layout.linked else []
        if layout.parts:
            base_dfs.append(
                self._read(name, layout.parts, schema).select(*schema.names)
            )
        df = union_by_name(*base_dfs) if base_dfs else reader.parquet().limit(0)
        if layout.upserts:
            changes = self._read(name, layout.upserts, schema.add(DELETED, "boolean"))
            df = _apply_upserts(
                df, get_latest_per_group(changes, layout.key, ["write"]), layout.key
            )
        return df

    def pick(self, *names: str) -> dict[str, DataFrame]:
        """Return the given tables, keyed by name."""
        return {name: self[name] for name in names}

    def artifact_path(self, name: str) -> str:
        """Return the current directory of the named artifact, such as a training file or model."""
        if name not in self.artifacts:
            raise InputError(f"the store at {self.store.root} has no saved {name}")
        return f"{self.store.root}/{self.artifacts[name]}"

    def folders(self) -> set[str]:
        """Return the write directories referenced by this version."""
        parts = [
            part
            for table in self.layouts.values()
            for part in table.parts + table.upserts
        ]
        write_dirs = {
            "/".join(part.split("/")[:2]) for part in (*parts, *self.artifacts.values())
        }
        return {f"{self.store.root}/{write_dir}" for write_dir in write_dirs}

    def _read(self, name: str, parts: Sequence[str], schema: StructType) -> DataFrame:
        root = self.store.root
        reader = self.store.spark.read.schema(schema).option(
            "basePath", f"{root}/{name}"
        )
        return reader.parquet(*[f"{root}/{part}" for part in parts])


class Transaction:
    """Changes staged against the base snapshot ``before``. See ``Store.transaction``.

    Small JSON values set in ``marks`` are committed with the tables to track a job's progress.
    """

    def __init__(self, before: Snapshot) -> None:
        self.before = before
        self.marks: dict[str, Any] = {}
        self._store = before.store
        self._layouts: dict[str, _TableLayout] = {}
        self._artifacts: dict[str, str] = {}
        self._writes: list[Callable[[], None]] = []

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        layout = self._claim(name, _TableLayout(df.schema.jsonValue()))
        self._write(name, df, layout.parts)

    def clear(self, name: str) -> None:
        """Truncate a declared table, keeping its schema."""
        self._claim(name, _TableLayout(TABLES[name].struct.jsonValue()))

    def link(self, name: str, path: str) -> None:
        """Initialize a declared table from existing Parquet files, treating them as read-only."""
        self._claim(name, _TableLayout(TABLES[name].struct.jsonValue(), linked=path))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name and creating the table if needed."""
        existing = self.before.layouts.get(name)
        if not existing:
            self.replace(name, df)
        elif existing.upserts:
            # Pending upserts would override a regular append on read, even though it is newer.
            self.upsert(name, df, existing.key)
        else:
            layout = self._claim(name, replace(existing, parts=list(existing.parts)))
            self._write(name, self._in_stored_form(name, df), layout.parts)

    def append_new(self, name: str, df: DataFrame, key: str) -> None:
        """Append only rows whose key is not yet in the table, making reruns idempotent."""
        if name in self.before:
            df = anti_join(materialize(df), self.before[name], key)
        self.append(name, df)

    def replace_partition(self, name: str, value: Any, df: DataFrame) -> None:
        """Overwrite one date partition of a table without rewriting the others."""
        column = TABLES[name].partition_by
        existing = self.before.layouts.get(name)
        if existing and (existing.linked or existing.upserts):
            # This data cannot be replaced by partition, so it needs a one-time full rewrite.
            self.replace(
                name, self.before[name].filter(col(column) != value).unionByName(df)
            )
            return
        self.append(name, df)
        parts = self._layouts[name].parts
        parts[:] = [part for part in parts if not part.endswith(f"/{column}={value}")]

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by key. Rows with ``DELETED`` set to true are tombstones for their key.

        Only the given rows are written, and they are merged on read. After
        ``MAX_PENDING_UPSERTS`` such writes, the table is compacted to keep reads cheap.
        """
        changes = df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
        existing = self.before.layouts.get(name)
        if not existing:
            self.replace(name, changes.filter(~col(DELETED)).drop(DELETED))
        elif len(existing.upserts) >= MAX_PENDING_UPSERTS:
            self.replace(name, _apply_upserts(self.before[name], changes, key))
        else:
            layout = self._claim(
                name, replace(existing, key=list(key), upserts=list(existing.upserts))
            )
            self._write(
                name, self._in_stored_form(name, changes, DELETED), layout.upserts
            )

    def new_artifact(self, name: str) -> str:
        """Return the output path for an artifact that replaces the previous one of that name."""
        self._artifacts[name] = self._new_part(name)
        return f"{self._store.root}/{self._artifacts[name]}"

    def commit(self) -> None:
        """Write all tables concurrently, then commit them as the next version.

        Uses optimistic concurrency: a commit by another job conflicts only if it changed the same
        table, artifact or progress marker.
        """
        run_concurrently(self._store.spark, self._writes)
        latest = self.before
        while True:
            try:
                self._publish_after(latest)
                return
            except FileExistsError:
                latest = self._store.snapshot()

    def _publish_after(self, latest: Snapshot) -> None:
        def merge_entries(updates: Mapping, base: Mapping, current: Mapping) -> dict:
            for name in updates:
                if current.get(name) != base.get(name):
                    raise ConcurrentWriteError(
                        f"another job changed '{name}' in {self._store.root}"
                    )
            return {**current, **updates}

        layouts = merge_entries(self._layouts, self.before.layouts, latest.layouts)
        manifest = {
            "tables": {name: asdict(layout) for name, layout in layouts.items()},
            "artifacts": merge_entries(
                self._artifacts, self.before.artifacts, latest.artifacts
            ),
            "marks": merge_entries(self.marks, self.before.marks, latest.marks),
        }
        path = self._store.version_path(latest.version + 1)
        self._store.files.create_text(path, json.dumps(manifest))

    def _claim(self, name: str, layout: _TableLayout) -> _TableLayout:
        if name in self._layouts:
            raise ValueError(f"table '{name}' is changed twice in one transaction")
        self._layouts[name] = layout
        return layout

    def _in_stored_form(
        self, name: str, df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(self.before.layouts[name].schema)
        columns = [col(c.name).cast(c.dataType.simpleString()) for c in schema]
        return df.select(*columns, *extra_columns)

    def _new_part(self, name: str) -> str:
        return f"{name}/write={self.before.version + 1:010d}-{uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame, parts: list[str]) -> None:
        part = self._new_part(name)
        path = f"{self._store.root}/{part}"
        column = TABLES[name].partition_by if name in TABLES else None

        def write_unpartitioned() -> None:
            df.write.parquet(path)
            parts.append(part)

        def write_partitioned() -> None:
            # Rebalance to coalesce small partitions into few files and split large ones into many.
            df.hint("rebalance", column).write.partitionBy(column).parquet(path)
            parts.extend(
                f"{part}/{leaf}"
                for leaf in self._store.files.names(path, f"{column}=*")
            )

        self._writes.append(write_partitioned if column else write_unpartitioned)


class Store:
    """A versioned table store at ``root``, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark.sparkContext, root)
        self.root = self.files.qualified(root)

    def __getitem__(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use ``snapshot`` for consistent multi-table reads."""
        return self.snapshot()[name]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        if version is None:
            latest_file = self.files.last_name(f"{self.root}/_versions", "[0-9]*.json")
            if latest_file is None:
                return Snapshot(self, 0, {}, {}, {})
            version = int(latest_file.removesuffix(".json"))
        manifest = json.loads(self.files.read_text(self.version_path(version)))
        layouts = {
            name: _TableLayout(**layout) for name, layout in manifest["tables"].items()
        }
        return Snapshot(
            self, version, layouts, manifest["artifacts"], manifest["marks"]
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits at the end of the block unless the block raises.

        Scratch space used in the block is cleaned up in either case.
        """
        with scratch_scope(self.spark):
            transaction = Transaction(self.snapshot())
            yield transaction
            transaction.commit()

    def link_export(
        self, export_dir: str, names: Sequence[str] = tuple(TABLES)
    ) -> None:
        """Initialize the named tables from an export without copying or modifying its files."""
        with self.transaction() as transaction:
            for name in names:
                transaction.link(name, export_path(export_dir, name))

    def folders(self) -> set[str]:
        """Return all write directories, including uncommitted ones."""
        names = self.files.names(self.root, "[!_.]*")
        return {
            f"{self.root}/{name}/{write_dir}"
            for name in names
            for write_dir in self.files.names(f"{self.root}/{name}", "write=*")
        }

    def version_path(self, version: int) -> str:
        """Return the path of a version's manifest file."""
        return f"{self.root}/_versions/{version:010d}.json"


def _apply_upserts(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    unchanged_df = lookup(df, changes.select(*key), key, "left_anti")
    return unchanged_df.unionByName(changes.filter(~col(DELETED)).select(*df.columns))
