"""Command-line interface. Each module registers subcommands and delegates data processing."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from yardbook.cli import exports, jobs, models, reports
from yardbook.operators.scope import InvalidRequest


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yardbook").setLevel(logging.INFO)

    parser = argparse.ArgumentParser(
        "yardbook", description="American-football data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (exports, jobs, models, reports):
        module.add_commands(subparsers)

    options, unknown_args = parser.parse_known_args(argv)
    if unknown_args and "request_args" not in options:
        parser.error(f"unrecognized arguments: {' '.join(unknown_args)}")
    options.request_args = unknown_args
    try:
        return options.run(options) or 0
    except InvalidRequest as error:
        parser.error(str(error))
