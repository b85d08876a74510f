"""Argument parsing helpers shared by the CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

# Help text for each storage location of a deployment. Locations default to <root>/<name>.
_LOCATION_HELP = {
    "cursors": "the ingest's progress",
    "responses": "the landed answers of the live service",
    "rejected_requests": "the requests that gave no observation",
    "topic": "the topic: a folder, or kafka://host:port/name",
    "archive": "the append-only archive",
    "serving": "the serving table: a folder, or cassandra://host/keyspace/table",
    "rejected_messages": "the messages without a valid key",
    "checkpoints": "the load's progress",
}


def add_command(
    subparsers,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    *location_names: str,
) -> ArgumentParser:
    """Add a subcommand with one option per location, using the handler's docstring as help."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    if location_names:
        group = parser.add_argument_group("locations")
        group.add_argument(
            "--root", help="the folder under which all others lie unless given"
        )
        for location_name in location_names:
            group.add_argument(
                _flag(location_name),
                metavar="LOCATION",
                help=_LOCATION_HELP[location_name],
            )
    return parser


def place(args: Namespace, name: str) -> str:
    """Resolve a storage location from its option, falling back to ``<root>/<name>``."""
    if location := getattr(args, name):
        return location
    if not args.root:
        raise SystemExit(f"skyledger {args.command}: give {_flag(name)} or --root")
    return f"{args.root.rstrip('/')}/{name}"


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")
