"""Test the CLI: exit codes, standalone stages, and the resumable pipeline."""

from __future__ import annotations

import json
from pathlib import Path
from unittest.mock import create_autospec

import pytest

from loanlens.cli import main
from loanlens.jobs import (
    chain,
    maintenance,
    promotion,
    report,
    scoring,
    training,
)
from loanlens.sources.export import export_path
from tests.builders import write_csv
from tests.support import sample_export

SMALL_FOREST = {"trees": 3, "depth": 3}
RUN = {"name": "forest", "version": "1", "run_date": "2025-06-30T00:00Z"}


@pytest.fixture
def run(store):
    """``run(command, **options)`` runs a command on the test's store and returns its exit code."""

    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([command, f"--store={store.root}", *flags])

    return run_command


@pytest.fixture
def requests():
    return export_path(sample_export("sf0.001"), "score_requests")


def test_missing_settings_exit_with_code_2(run, monkeypatch):
    with pytest.raises(SystemExit, match="2"):
        run("ingest", as_of="2025-06-30")
    monkeypatch.delenv("LOANLENS_DB_URL", raising=False)
    assert run("pull") == 2
    assert run("reload-database", applications=".", as_of="2025-06-30") == 2


def test_failures_exit_with_code_1(run, requests, tmp_path):
    assert run("ingest", applications=tmp_path / "nowhere", as_of="2025-06-30") == 1
    assert run("features", as_of="2025-06-30") == 1
    assert run("train") == 1
    assert run("score", requests=requests) == 1


@pytest.mark.parametrize(
    ("command", "module", "job", "options"),
    [
        ("tune", training, "tune_forest", {"as_of": "2025-06-30"}),
        ("explain", scoring, "explain_requests", {"requests": "."}),
        ("train", training, "train_from_file", {"file": "own.csv"}),
        ("train-direct", training, "train_from_tables", {"as_of": "2025-06-30"}),
        (
            "what-if",
            scoring,
            "score_scenarios",
            {"requests": ".", "scenarios": '{"a": {}}'},
        ),
        (
            "score-edits",
            scoring,
            "score_proposed_edits",
            {"changes": ".", "as_of": "2025-06-30"},
        ),
        ("promote", promotion, "retrain_and_promote", RUN),
        ("report", report, "write_report", {}),
        ("fill-flags", maintenance, "fill_delinquency_flags", {}),
    ],
)
def test_command_dispatches_to_job(
    run, store, monkeypatch, command, module, job, options
):
    mock_job = create_autospec(getattr(module, job), return_value=None)
    monkeypatch.setattr(module, job, mock_job)
    assert run(command, **options) == 0
    assert mock_job.call_args.args[0].root == store.root


def test_streams_outcomes_into_new_store(run, store):
    export = sample_export("sf0.001")
    feeds = {
        "predictions": export_path(export, "pred*"),
        "observations": export_path(export, "delinq*"),
    }
    assert run("stream-outcomes", **feeds) == 0
    assert not store["prediction_outcomes"].isEmpty()


def test_csv_append_reads_values_as_strings_and_is_atomic(run, store, tmp_path):
    valid_csv = write_csv(
        tmp_path / "good.csv", [" zip_code", "gender"], [["00712", "NA"]]
    )
    invalid_csv = write_csv(
        tmp_path / "bad.csv", ["zip_code", "gender"], [["1", "male"], ["2", "M"]]
    )
    assert run("append", files=valid_csv, to="customers") == 0
    assert run("append", files=invalid_csv, to="customers") == 1
    assert [(row.zip_code, row.gender) for row in store["customers"].collect()] == [
        ("00712", None)
    ]


def test_named_query_writes_to_output_path(spark, tmp_path):
    options = [f"--export={sample_export('sf0.001')}", f"--output={tmp_path / 'out'}"]
    assert main(["query", "--name=nonsense", *options]) == 2
    assert main(["query", "--name=facts_preview", *options]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
