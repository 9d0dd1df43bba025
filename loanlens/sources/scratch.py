"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from loanlens.errors import SettingsError
from loanlens.sources.files import FileSystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    It lasts until the end of the enclosing ``scratch_scope``, or else of the application.
    """
    return f"{_current_folder(spark)}/{prefix}-{uuid4().hex}"


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is kept until application exit, regardless of the active scope."""
    app_dir = _application_folder(spark.sparkContext, _checkpoint_folder(spark))
    return f"{app_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch data this thread writes in the block. Required for long-running jobs."""
    parent_dir = _current_folder(spark)
    with FileSystem(spark.sparkContext, parent_dir).temporary_folder(
        parent_dir
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch space and reading it back.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer accurate
    size statistics and column pruning on later reads. If the result must outlive the current
    scope, pass a ``path`` that was allocated before entering it.
    """
    path = path or scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(
        spark.sparkContext, _checkpoint_folder(spark)
    )


def _checkpoint_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise SettingsError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _application_folder(context: SparkContext, shared_folder: str) -> str:
    return FileSystem(context, shared_folder).folder_until_exit(shared_folder)
