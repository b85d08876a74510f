"""CLI entry point: ``python -m skyledger COMMAND``, run locally or through ``spark-submit``."""

import argparse
import logging

from skyledger import __version__
from skyledger.cli import ingest, queries, streams, tables
from skyledger.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``handler`` to a ``(spark, args)`` callable."""
    parser = argparse.ArgumentParser(
        prog="skyledger",
        description="Ingest, load and report on daily observations per city.",
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (ingest, streams, tables, queries):
        module.register(subparsers)
    return parser


def main() -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    with build_session(f"skyledger {args.command}") as spark:
        args.handler(spark, args)
