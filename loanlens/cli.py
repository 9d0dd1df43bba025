"""Run a credit-risk job. Exits with 2 on missing settings and with 1 if the job fails."""

from __future__ import annotations

import json
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql.streaming import StreamingQuery

from loanlens.commands import Command, add_commands, run_command
from loanlens.errors import SettingsError
from loanlens.jobs import (
    chain,
    feature_store,
    ingest,
    maintenance,
    promotion,
    report,
    scoring,
    training,
)
from loanlens.jobs import tables as table_jobs
from loanlens.modeling.forest import ForestSettings
from loanlens.modeling.requests import INPUT_COLUMNS
from loanlens.plans.listing import discover_queries
from loanlens.schema import TABLES
from loanlens.session import build_session
from loanlens.sources import catalog
from loanlens.sources.csv_files import read_csv_text
from loanlens.sources.database import Database, create_tables
from loanlens.sources.export import read_parquet, stream_parquet
from loanlens.sources.store import Store
from loanlens.streaming import accounts, applications, loans, requests

_CHANGE_JOBS = {
    "replay": maintenance.replay_changes,
    "append-payments": maintenance.append_payment_batches,
    "update-loans": maintenance.update_loans,
    "upsert-customers": maintenance.upsert_customers,
    "delete": maintenance.delete_rows,
    "status-history": maintenance.record_status_history,
}

# Streaming jobs that read a single Parquet directory, each with its source table or feed name.
_STREAM_JOBS = {
    "scores": (requests.score_stream, "score_requests"),
    "request-monitor": (requests.monitor_requests, "score_requests"),
    "monthly-balances": (loans.maintain_monthly_balances, "payments"),
    "default-alerts": (loans.raise_default_alerts, "delinquencies"),
    "account-changes": (accounts.follow_account_changes, "row_changes"),
}

# An option is required unless it has a default.
_OPTIONS: dict[str, dict[str, Any]] = {
    "store": {"help": "folder of the store that the job reads and writes"},
    "export": {"help": "folder that holds each table as <name>.parquet"},
    "output": {"help": "new folder for the result"},
    "applications": {"help": "CSV file, folder or pattern of loan applications"},
    "files": {
        "help": "CSV file, folder or pattern whose header names the table's columns"
    },
    "to": {"choices": list(TABLES), "help": "the table to add to"},
    "requests": {"help": "Parquet files of scoring requests"},
    "changes": {"help": "Parquet files of the change feed"},
    "source": {"help": "folder in which Parquet files arrive"},
    "predictions": {"help": "folder in which predictions arrive"},
    "observations": {"help": "folder in which delinquency observations arrive"},
    "database": {"help": "name of the database in Spark's catalog"},
    "table": {"help": "name of a table of the store"},
    "name": {"help": "name of the query, model or run"},
    "version": {"help": "version of the model"},
    "run-id": {
        "default": None,
        "help": "id of a registered model run; else the run in use",
    },
    "file": {
        "default": None,
        "help": "numeric CSV with a target column; else the store's own",
    },
    "scenarios": {
        "type": json.loads,
        "help": 'JSON such as {"longer": {"term_months": 48}}',
    },
    "run-date": {
        "type": datetime.fromisoformat,
        "help": "when the run was made, in ISO form",
    },
    "as-of": {"type": date.fromisoformat, "help": "the business date, as YYYY-MM-DD"},
    "trees": {
        "type": int,
        "default": ForestSettings.n_trees,
        "help": "trees in the forest",
    },
    "depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "depth of each tree",
    },
    "interval": {
        "default": None,
        "help": "keep running, e.g. '1 minute'; else stop when caught up",
    },
    "without": {
        "nargs": "+",
        "choices": INPUT_COLUMNS,
        "default": (),
        "help": "inputs not to learn from",
    },
    "explain": {
        "action": "store_true",
        "default": False,
        "help": "log explanations as well",
    },
    "how": {
        "choices": list(_CHANGE_JOBS),
        "help": "which changes to apply, and by which rules",
    },
    "job": {"choices": list(_STREAM_JOBS), "help": "which table to keep current"},
}


def _link_export(args: Namespace) -> None:
    """Initialize a store from the nine exported tables without copying them."""
    args.store.link_export(args.export)


def _pull_tables(args: Namespace) -> None:
    """Overwrite the store's nine tables with those from the relational database."""
    table_jobs.pull_from_database(args.store, Database.from_settings(os.environ))


def _push_tables(args: Namespace) -> None:
    """Overwrite the relational database's tables with those from the store."""
    table_jobs.push_to_database(args.store, Database.from_settings(os.environ))


def _create_database(args: Namespace) -> None:
    """Create the nine tables and their key constraints in the relational database."""
    create_tables(args.spark, Database.from_settings(os.environ))


def _reload_database(args: Namespace) -> None:
    """Clear the relational database and reload it from application files."""
    database = Database.from_settings(os.environ)
    ingest.reload_database(args.store, database, args.applications, args.as_of)


def _repair(args: Namespace) -> None:
    """Quarantine stored rows that violate schema constraints, along with their dependent rows."""
    table_jobs.repair_tables(args.store)


def _create_catalog(args: Namespace) -> None:
    """Create and load the nine tables and two views in Spark's catalog."""
    catalog.create_catalog(args.spark, args.database, args.output)
    catalog.load_catalog(args.spark, args.database, args.store.snapshot().pick(*TABLES))


def _ingest(args: Namespace) -> dict[str, int]:
    """Ingest application files, overwriting the previous load."""
    return ingest.ingest(args.store, args.applications, args.as_of)


def _append(args: Namespace) -> None:
    """Append CSV rows to one of the nine tables, unless any row violates a constraint."""
    raw_df = read_csv_text(args.spark, args.files)
    table_jobs.append_table(args.store, TABLES[args.to], raw_df, datetime.now(UTC))


def _build_features(args: Namespace) -> dict[str, int]:
    """Write the training file."""
    return training.build_training_set(args.store, args.as_of)


def _train(args: Namespace) -> dict[str, float]:
    """Fit, evaluate and save the model."""
    settings = ForestSettings(args.trees, args.depth)
    if args.file:
        return training.train_from_file(
            args.store, args.file, settings, without=args.without
        )
    return training.train_and_evaluate(args.store, settings, without=args.without)


def _train_direct(args: Namespace) -> dict[str, float]:
    """Fit, evaluate and save the model directly from the tables, without a training file."""
    settings = ForestSettings(args.trees, args.depth)
    return training.train_from_tables(args.store, args.as_of, settings)


def _tune(args: Namespace) -> None:
    """Tune the random forest's depth with cross-validation and save the best model."""
    training.tune_forest(args.store, args.as_of, ForestSettings(args.trees))


def _promote(args: Namespace) -> dict[str, Any]:
    """Retrain and promote the new model if it outperforms the current champion."""
    run = (args.name, args.version, args.run_date)
    settings = ForestSettings(args.trees, args.depth)
    return promotion.retrain_and_promote(args.store, *run, settings)


def _log_run(args: Namespace) -> dict[str, str]:
    """Register the saved model in the run table."""
    return {
        "run_id": training.log_model_run(
            args.store, args.name, args.version, args.run_date
        )
    }


def _score(args: Namespace) -> None:
    """Validate and score a table of requests."""
    scoring.score_batch(
        args.store, read_parquet(args.spark, args.requests, "score_requests")
    )


def _explain(args: Namespace) -> None:
    """Compute feature contributions to each request's score."""
    scoring.explain_requests(
        args.store, read_parquet(args.spark, args.requests, "score_requests")
    )


def _what_if(args: Namespace) -> None:
    """Rescore requests with the saved model, applying each scenario's feature overrides."""
    feed = read_parquet(args.spark, args.requests, "score_requests")
    scoring.score_scenarios(args.store, feed, args.scenarios)


def _score_edits(args: Namespace) -> None:
    """Score proposed loan and customer updates with the saved model, without applying them."""
    feed = read_parquet(args.spark, args.changes, "row_changes")
    scoring.score_proposed_edits(args.store, feed, args.as_of)


def _score_portfolio(args: Namespace) -> None:
    """Score the loan portfolio and log the predictions."""
    scoring.score_portfolio(args.store, args.run_id, args.as_of, args.explain)


def _run(args: Namespace) -> dict[str, Any]:
    """Ingest, build features, train and score, resuming any interrupted run of the same name."""
    feed = read_parquet(args.spark, args.requests, "score_requests")
    settings = ForestSettings(args.trees, args.depth)
    return chain.run_chain(
        args.store, args.name, args.applications, feed, args.as_of, settings
    )


def _report(args: Namespace) -> None:
    """Write the exploratory report on the loan portfolio."""
    report.write_report(args.store)


def _snapshot_features(args: Namespace) -> None:
    """Snapshot every loan's model inputs to the feature store."""
    feature_store.snapshot_model_inputs(args.store, args.as_of)


def _compact_features(args: Namespace) -> None:
    """Keep only the latest feature document per loan and date."""
    feature_store.compact_feature_store(args.store)


def _fill_flags(args: Namespace) -> None:
    """Recompute the 30-, 60- and 90-day delinquency flags."""
    maintenance.fill_delinquency_flags(args.store)


def _apply_changes(args: Namespace) -> None:
    """Apply a change feed to the store."""
    _CHANGE_JOBS[args.how](
        args.store, read_parquet(args.spark, args.changes, "row_changes")
    )


def _compact(args: Namespace) -> None:
    """Compact a table's small files."""
    table_jobs.compact_table(args.store, args.table)


def _list_unused_folders(args: Namespace) -> list[str]:
    """List store directories used only by earlier versions or interrupted jobs."""
    return table_jobs.unused_folders(args.store)


def _stream(args: Namespace) -> StreamingQuery:
    """Incrementally update a table from a stream of Parquet files."""
    start_stream, feed = _STREAM_JOBS[args.job]
    return start_stream(
        args.store, stream_parquet(args.spark, args.source, feed), args.interval
    )


def _stream_applications(args: Namespace) -> StreamingQuery:
    """Ingest application files into the tables as they arrive."""
    return applications.ingest_stream(
        args.store, args.applications, interval=args.interval
    )


def _stream_outcomes(args: Namespace) -> StreamingQuery:
    """Join streaming predictions to subsequent delinquency observations."""
    predictions = stream_parquet(args.spark, args.predictions, "predictions")
    observations = stream_parquet(args.spark, args.observations, "delinquencies")
    return loans.match_prediction_outcomes(
        args.store, predictions, observations, args.interval
    )


def _query(args: Namespace) -> None:
    """Run a predefined query over an export and write its result as Parquet."""
    queries = discover_queries()
    if args.name not in queries:
        raise SettingsError(
            f"there is no query '{args.name}'; 'query --help' lists them"
        )
    queries[args.name](args.spark, args.export).write.parquet(args.output)


_COMMANDS: dict[str, Command] = {
    "link": (_link_export, "store export"),
    "pull": (_pull_tables, "store"),
    "push": (_push_tables, "store"),
    "create-database": (_create_database, ""),
    "reload-database": (_reload_database, "store applications as-of"),
    "repair": (_repair, "store"),
    "catalog": (_create_catalog, "store database output"),
    "ingest": (_ingest, "store applications as-of"),
    "append": (_append, "store files to"),
    "features": (_build_features, "store as-of"),
    "train": (_train, "store file trees depth without"),
    "train-direct": (_train_direct, "store as-of trees depth"),
    "tune": (_tune, "store as-of trees"),
    "promote": (_promote, "store name version run-date trees depth"),
    "log-run": (_log_run, "store name version run-date"),
    "score": (_score, "store requests"),
    "explain": (_explain, "store requests"),
    "what-if": (_what_if, "store requests scenarios"),
    "score-edits": (_score_edits, "store changes as-of"),
    "score-portfolio": (_score_portfolio, "store run-id as-of explain"),
    "run": (_run, "store name applications requests as-of trees depth"),
    "report": (_report, "store"),
    "snapshot-features": (_snapshot_features, "store as-of"),
    "compact-features": (_compact_features, "store"),
    "fill-flags": (_fill_flags, "store"),
    "apply-changes": (_apply_changes, "store changes how"),
    "compact": (_compact, "store table"),
    "unused": (_list_unused_folders, "store"),
    "stream": (_stream, "store job source interval"),
    "stream-applications": (_stream_applications, "store applications interval"),
    "stream-outcomes": (_stream_outcomes, "store predictions observations interval"),
    "query": (_query, "name export output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result as JSON and return the exit code."""
    args = _build_parser().parse_args(argv)
    args.spark = build_session(f"loanlens {args.command}")
    if "store" in args:
        args.store = Store(args.spark, args.store)
    return run_command(args.command, partial(args.action, args))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loanlens", description=__doc__)
    commands = add_commands(parser, _COMMANDS, _OPTIONS)
    queries = discover_queries()
    help_lines = [
        f"  {name:30}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    ]
    commands["query"].epilog = "\n".join(["queries:", *help_lines])
    commands["query"].formatter_class = RawDescriptionHelpFormatter
    return parser
