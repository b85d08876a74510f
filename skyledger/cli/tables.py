"""CLI commands that run batch jobs on the serving table and the archive."""

from argparse import Namespace

from pyspark.sql import SparkSession

from skyledger.cli.options import add_command, place
from skyledger.jobs import archive, recovery
from skyledger.jobs.report import write_point_in_time_report, write_report
from skyledger.operators.past_report import PointInTimeReport
from skyledger.operators.report import DEFAULT_RANGE, CompareMode, Report
from skyledger.schemas import REJECTED_MESSAGE, REPORT_REQUEST
from skyledger.sources import keyed_table, locations, serving
from skyledger.sources.archive import Archive
from skyledger.sources.tables import AppendTable, VersionedTable, read_saved

_ARCHIVE_JOBS = {
    "rebuild": archive.rebuild_serving,
    "history": archive.write_history,
    "validate": archive.validate,
    "repair": archive.write_repaired,
    "compact": archive.compact,
}


def register(subparsers) -> None:
    """Register the reporting, maintenance and repair subcommands."""
    parser = add_command(subparsers, "report", report, "serving")
    selection_group = parser.add_mutually_exclusive_group()
    selection_group.add_argument("--city", help="(default: the first that has data)")
    selection_group.add_argument(
        "--requests", help="a Parquet table of selections to answer at once"
    )
    parser.add_argument(
        "--range",
        type=int,
        nargs=2,
        default=DEFAULT_RANGE,
        metavar=("FIRST", "LAST"),
        help="the city's rows to show, counted from 0 in date order (default: %(default)s)",
    )
    parser.add_argument(
        "--compare",
        choices=[mode.value for mode in CompareMode],
        default=CompareMode.NUMBERS.value,
        help="how extremes order their values (default: %(default)s)",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the report's three tables"
    )

    parser = add_command(subparsers, "report-as-of", report_as_of, "archive")
    parser.add_argument(
        "--requests", required=True, help="a Parquet table of past selections"
    )
    parser.add_argument(
        "--start", help="the serving table's rows from before the archive began"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the report's two tables"
    )

    parser = add_command(subparsers, "reconcile", reconcile, "archive", "serving")
    parser.add_argument(
        "--output", required=True, help="where to save the drift that was found"
    )

    parser = add_command(subparsers, "salvage", salvage, "rejected_messages", "serving")
    parser.add_argument(
        "--output", required=True, help="folder for the outcomes and what is left"
    )

    parser = add_command(subparsers, "archive", maintain_archive, "archive")
    parser.add_argument("job", choices=_ARCHIVE_JOBS)
    parser.add_argument("--output", required=True, help="where to save the result")

    parser = add_command(subparsers, "seed", seed, "serving")
    parser.add_argument(
        "export", help="observations in Parquet, or another serving table"
    )

    add_command(subparsers, "compact-serving", compact_serving, "serving")

    parser = add_command(subparsers, "superseded", superseded)
    parser.add_argument(
        "table", help="the folder of a serving table, of cursors or of a result"
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Save the chart points, extremes and city list for one or more report requests."""
    serving_df = locations.read_serving_rows(spark, place(args, "serving"))
    if args.requests:
        requested_report = Report(
            serving_df, read_saved(spark, args.requests, REPORT_REQUEST)
        )
    else:
        requested_report = Report.for_city(serving_df, args.city, args.range)
    write_report(requested_report, args.output, CompareMode(args.compare)).show(
        3, truncate=False, vertical=True
    )


def report_as_of(spark: SparkSession, args: Namespace) -> None:
    """Build point-in-time reports from the archive as of the time of each request."""
    archive_df = locations.read_archive_rows(spark, place(args, "archive"))
    initial_df = locations.read_serving_rows(spark, args.start) if args.start else None
    requested_report = PointInTimeReport(
        archive_df, read_saved(spark, args.requests, REPORT_REQUEST), initial_df
    )
    write_point_in_time_report(requested_report, args.output).show(
        3, truncate=False, vertical=True
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Detect drift between the archive and the serving table, and repair both."""
    table = locations.open_serving_table(spark, place(args, "serving"))
    drift_df = recovery.reconcile(
        Archive(spark, place(args, "archive")), table, args.output
    )
    drift_df.groupBy("status").count().show()


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Repair invalid-key messages and upsert them into the serving table unless superseded."""
    rejected_df = AppendTable(
        spark, place(args, "rejected_messages"), REJECTED_MESSAGE
    ).read()
    table = locations.open_serving_table(spark, place(args, "serving"))
    recovery.replay_quarantine(rejected_df, table, args.output).groupBy(
        "status"
    ).count().show()


def maintain_archive(spark: SparkSession, args: Namespace) -> None:
    """Write the archive's latest rows, its history, or a validated, repaired or compacted copy."""
    _ARCHIVE_JOBS[args.job](
        locations.read_archive_rows(spark, place(args, "archive")), args.output
    )


def seed(spark: SparkSession, args: Namespace) -> None:
    """Seed a new serving table from an export."""
    table = locations.open_serving_table(spark, place(args, "serving"))
    serving.seed(table, locations.read_serving_rows(spark, args.export))


def compact_serving(spark: SparkSession, args: Namespace) -> None:
    """Compact a Parquet serving table's changes into one snapshot to speed up reports."""
    serving.parquet_serving_table(spark, place(args, "serving")).compact()


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the table directories superseded by later writes, without deleting them."""
    version_paths = VersionedTable(spark, args.table).superseded()
    for path in version_paths + keyed_table.superseded(spark, args.table):
        print(path)
