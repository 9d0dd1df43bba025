"""Resumable end-to-end pipeline from application files to scored requests."""

from __future__ import annotations

import logging
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from loanlens.jobs.ingest import ingest
from loanlens.jobs.scoring import score_batch
from loanlens.jobs.training import build_training_set, train_and_evaluate
from loanlens.modeling.forest import ForestSettings
from loanlens.sources.store import Store

_CHECKPOINT_NAME = "chain"

log = logging.getLogger(__name__)


def run_chain(
    store: Store,
    run_name: str,
    applications_path: str,
    requests: DataFrame,
    as_of: date,
    settings: ForestSettings = ForestSettings(),
) -> dict[str, Any]:
    """Ingest, build the training file, train and score, returning each stage's result.

    The pipeline stops at the first failure. Rerunning with the same ``run_name`` skips completed
    stages, while a new name starts over. Every stage overwrites its outputs, so repeating one
    creates no duplicates.
    """
    stages = {
        "ingest": lambda: ingest(store, applications_path, as_of),
        "features": lambda: build_training_set(store, as_of),
        "training": lambda: train_and_evaluate(store, settings),
        "scoring": lambda: score_batch(store, requests),
    }
    completed = store.snapshot().marks.get(_CHECKPOINT_NAME, {}).get(run_name, {})
    for name, stage in stages.items():
        if name in completed:
            log.info("%s: already finished", name)
            continue
        log.info("%s: starting", name)
        completed[name] = stage()
        with store.transaction() as transaction:
            transaction.marks[_CHECKPOINT_NAME] = {run_name: completed}
    return completed
