"""Shared option and output helpers for CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame


def add_command(
    subparsers, name: str, run: Callable[[Namespace], int | None]
) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``run`` as its help text."""
    summary = run.__doc__.partition("\n")[0]
    parser = subparsers.add_parser(
        name, help=summary, description=run.__doc__, allow_abbrev=False
    )
    parser.set_defaults(run=run)
    return parser


def add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", default="data", help="folder of <table>.parquet (default: data)"
    )


def add_result_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )


def save_or_show(df: DataFrame, options: Namespace) -> None:
    """Write ``df`` to Parquet if ``--save`` is set; otherwise show its first rows."""
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(100, truncate=60)
