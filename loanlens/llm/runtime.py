"""Helpers for running Python code on Spark executors."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from loanlens.llm.text import MAX_SLICE_BYTES, iter_text_slices
from loanlens.sources.files import FileSystem
from loanlens.sources.scratch import application_scratch_path

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark only closes a batch after it exceeds the limit, so keep the limit below the slice size.
_BATCH_BYTES = MAX_SLICE_BYTES * 3 // 4
_SMALL_PARTITION_BYTES = 4 << 20
_MIN_TASK_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it.

    Also lowers the Arrow batch size to fit one text slice, unless the session already sets it.
    Spark's default is twenty times larger, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # A package imported from an archive was already distributed with ``--py-files``.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{application_scratch_path(spark, 'library')}.zip"
        FileSystem(sc, path).create_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded text slices, replacing nulls with ""."""
    ship_library(spark)

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    return apply_to_slices


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if ``df`` is too small for Spark to split but slow on one core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if not _MIN_TASK_BYTES < size_bytes < parallelism * _SMALL_PARTITION_BYTES:
        return df
    return df.repartition(
        min(parallelism, math.ceil(size_bytes / _MIN_TASK_BYTES)), key
    )
