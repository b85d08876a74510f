"""CLI command that runs a named query against a data directory."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from skyledger.cli.options import add_command
from skyledger.plans.catalog import named_queries
from skyledger.sources.tables import save


def register(subparsers) -> None:
    """Register the ``query`` subcommand and list the available queries in its help."""
    parser = add_command(subparsers, "query", query)
    parser.add_argument("name", choices=named_queries(), metavar="NAME")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--output", help="where to save the whole result")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:26}{inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in named_queries().items()
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows."""
    result = named_queries()[args.name](spark, args.data)
    (save(result, args.output) if args.output else result).show()
