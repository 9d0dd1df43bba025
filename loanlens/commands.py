"""Shared CLI helpers for table-driven subcommands, JSON output and exit codes."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql.streaming import StreamingQuery

from loanlens.errors import LoanLensError, SettingsError

# A handler and its space-separated option names. The handler's docstring is used as help text.
Command = tuple[Callable[[Namespace], Any], str]

log = logging.getLogger("loanlens")


def add_commands(
    parser: ArgumentParser,
    commands: Mapping[str, Command],
    options: Mapping[str, dict[str, Any]],
) -> Mapping[str, ArgumentParser]:
    """Register subcommands and return their parsers. Options without a default are required."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in option_names.split():
            settings = options[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    return subparsers.choices


def run_command(name: str, action: Callable[[], Any]) -> int:
    """Run the action to completion, print its result as JSON and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = action()
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            print(json.dumps(result))
    except (LoanLensError, PySparkException) as error:
        log.error("%s failed: %s", name, error)
        return 2 if isinstance(error, SettingsError) else 1
    return 0
