"""Sequential stage execution with checkpoints, so that an interrupted run can resume.

Each stage attempt writes a new table, then commits it with a small manifest that records its path.
Partially written tables are never read, and nothing in the folder has to be deleted or overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from loanlens.errors import InputError
from loanlens.sources.files import FileSystem
from loanlens.sources.scratch import materialize, scratch_scope

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class StageResult:
    """Metadata for a completed stage: its input ``origin`` and its output Parquet table."""

    stage: str
    origin: str
    path: str
    n_rows: int


def run_stages(
    docs: DataFrame, origin: str, stages: Sequence[Stage], folder: str
) -> list[StageResult]:
    """Run each stage on the previous stage's output, skipping those completed in ``folder``.

    ``origin`` identifies the input documents. Raises ``InputError`` if the folder has checkpoints
    from a different input. A stage's scratch space is freed as soon as its table is written.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark.sparkContext, folder)
    results = []
    for stage_number, (name, transform) in enumerate(stages, start=1):
        prefix = filesystem.qualified(f"{folder}/{stage_number}-{name}")
        if filesystem.exists(f"{prefix}.json"):
            result = StageResult(**json.loads(filesystem.read_text(f"{prefix}.json")))
            if result.origin != origin:
                raise InputError(
                    f"{name} in {folder} was made from {result.origin}, not {origin}"
                )
            docs = spark.read.parquet(result.path)
        else:
            path = f"{prefix}-{uuid4().hex}"
            with scratch_scope(spark):
                docs = materialize(transform(docs), path)
            result = StageResult(name, origin, path, docs.count())
            filesystem.create_text(f"{prefix}.json", json.dumps(asdict(result)))
        results.append(result)
        origin = result.path
    return results
