"""Command-line interface with subcommands for batch jobs, streams and predefined queries."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import starsift
from starsift.cli import jobs, streams
from starsift.errors import ConcurrentWriteError, InputError, NotSettledError
from starsift.session import build_session

_USER_ERRORS = (
    InputError,
    FileNotFoundError,
    FileExistsError,
    ConcurrentWriteError,
    NotSettledError,
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starsift", description=starsift.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting; may be given several times",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*jobs.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. On a user error, print a one-line message and exit with status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(starsift.__name__).setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master, dict(args.conf)), args)
    except _USER_ERRORS as error:
        sys.exit(f"starsift: {error}")
