"""Commands that list and run the built-in queries."""

from __future__ import annotations

from argparse import Namespace

from yardbook.cli.common import (
    add_command,
    add_data_option,
    add_result_option,
    save_or_show,
)
from yardbook.queries import discover_queries
from yardbook.session import build_session


def add_commands(commands) -> None:
    add_command(commands, "queries", list_queries)
    query_parser = add_command(commands, "query", run_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see: queries"
    )
    add_data_option(query_parser)
    add_result_option(query_parser)


def list_queries(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def run_query(options: Namespace) -> None:
    """Run a built-in query against a data folder."""
    spark = build_session(f"yardbook {options.name}")
    save_or_show(discover_queries()[options.name](spark, options.data), options)
