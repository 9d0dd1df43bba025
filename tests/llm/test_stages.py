"""Test stage checkpointing and resuming a failed run from its output directory."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from loanlens.errors import InputError
from loanlens.llm.stages import run_stages
from loanlens.sources.files import FileSystem
from loanlens.sources.scratch import materialize, scratch_path


def keep_even(docs):
    return docs.filter("id % 2 = 0")


def keep_small(docs):
    return docs.filter("id < 5")


def fail_while_writing(docs):
    return docs.filter(assert_true(col("id") != 8).isNull())


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    docs, output_dir = spark.range(10), str(tmp_path)
    with pytest.raises(PySparkException):
        run_stages(
            docs,
            "ten",
            [("even", keep_even), ("small", fail_while_writing)],
            output_dir,
        )
    stages = [("even", fail_while_writing), ("small", keep_small)]
    checkpoints = run_stages(docs, "ten", stages, output_dir)
    assert [(checkpoint.stage, checkpoint.n_rows) for checkpoint in checkpoints] == [
        ("even", 5),
        ("small", 3),
    ]
    assert sorted(spark.read.parquet(checkpoints[-1].path).collect()) == [
        (0,),
        (2,),
        (4,),
    ]
    assert run_stages(docs, "ten", stages, output_dir) == checkpoints


@pytest.mark.parametrize(("origin", "first"), [("others", "even"), ("ten", "renamed")])
def test_rejects_checkpoint_built_from_different_input(spark, tmp_path, origin, first):
    docs, output_dir = spark.range(10), str(tmp_path)
    run_stages(docs, "ten", [("even", keep_even), ("small", keep_small)], output_dir)
    with pytest.raises(InputError, match="was made from"):
        run_stages(
            docs, origin, [(first, keep_even), ("small", keep_small)], output_dir
        )


def test_completed_stage_cleans_up_scratch_tables(spark, tmp_path):
    scratch_paths = []

    def materialize_to_scratch(docs):
        scratch_paths.append(scratch_path(spark, "table"))
        return materialize(docs, scratch_paths[0])

    (checkpoint,) = run_stages(
        spark.range(3), "three", [("copy", materialize_to_scratch)], str(tmp_path)
    )
    assert checkpoint.n_rows == 3 and not FileSystem(
        spark.sparkContext, scratch_paths[0]
    ).exists(scratch_paths[0])
