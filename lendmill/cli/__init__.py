"""Command-line interface. ``python -m lendmill --help`` lists the jobs; ``<job> --help`` lists a job's options."""

import argparse
import logging
import sys
from collections.abc import Sequence

from lendmill.cli import options
from lendmill.cli.commands import COMMANDS, FAILED, SUCCEEDED, list_queries
from lendmill.session import build_session

# The only subcommand that does not need a Spark session.
_LIST_QUERIES = "list-queries"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == _LIST_QUERIES:
        list_queries(args.names)
        return SUCCEEDED
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lendmill").setLevel(logging.INFO)
    spark = build_session(f"lendmill {args.command}", dict(args.settings))
    try:
        return COMMANDS[args.command].run(spark, args) or SUCCEEDED
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"lendmill {args.command}: {error}", file=sys.stderr)
        return FAILED


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="lendmill", description="Spark jobs for a consumer lender's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        summary = command.description.partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=command.description
        )
        for option in (*command.options, *options.COMMON):
            subparser.add_argument(option, **options.DEFINITIONS[option])
        subparser.set_defaults(**command.defaults)
    list_parser = subparsers.add_parser(
        _LIST_QUERIES, help=list_queries.__doc__, description=list_queries.__doc__
    )
    list_parser.add_argument("names", nargs="*", **options.DEFINITIONS["name"])
    return parser
