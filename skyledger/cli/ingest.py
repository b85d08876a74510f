"""CLI commands that fetch data from the history service."""

import datetime
import logging
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from skyledger.cli.options import add_command, place
from skyledger.cli.streams import LOAD_PLACES, build_load_job
from skyledger.jobs import application
from skyledger.jobs.ingest import PublishResult, Ingest
from skyledger.operators.backfill import LOOKBACK_DAYS, in_lookback_window
from skyledger.operators.cursors import CursorRule
from skyledger.schemas import RESPONSE
from skyledger.sources import locations
from skyledger.sources.cursor_store import CursorStore
from skyledger.sources.history import HistorySource, LiveHistorySource, RecordedHistory
from skyledger.sources.http_client import CREDENTIAL_ENV_VAR
from skyledger.sources.tables import read_saved, save

_PLACES = ("cursors", "responses", "rejected_requests")

_log = logging.getLogger(__name__)


def register(subparsers) -> None:
    """Register the ``ingest``, ``refetch`` and ``run`` subcommands."""
    parser = _add_ingest_options(
        add_command(subparsers, "ingest", ingest, *_PLACES, "topic")
    )
    parser.add_argument(
        "--attempts",
        type=int,
        default=1,
        help="repeat up to this often while days stay open",
    )
    _add_ingest_options(
        add_command(subparsers, "refetch", refetch, *_PLACES, "topic", "serving")
    )
    parser = _add_ingest_options(
        add_command(subparsers, "run", run, *_PLACES, *LOAD_PLACES)
    )
    parser.add_argument(
        "--output", required=True, help="where to save the report on all cities"
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Fetch and publish each city's pending days, then advance the cursors."""
    job = _build_ingest(spark, args)
    if args.attempts == 1:
        _log_publish_result(job.run(_build_history_source(spark, args), args.run_date))
        return
    if args.recorded:
        recorded_df = read_saved(spark, args.recorded, RESPONSE)
        recent_df = recorded_df.filter(
            in_lookback_window(args.run_date, args.lookback_days)
        )
        attempt_sources = RecordedHistory.in_turn(recent_df, args.attempts)
    else:
        attempt_sources = [_build_history_source(spark, args)] * args.attempts
    for result in job.catch_up(attempt_sources, args.run_date):
        _log_publish_result(result)


def refetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch and publish days that a cursor has passed but are missing from the serving table."""
    serving_df = locations.read_serving_rows(spark, place(args, "serving"))
    _log_publish_result(
        _build_ingest(spark, args).refetch(
            _build_history_source(spark, args), args.run_date, serving_df
        )
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Ingest, load and report on every city, in that order."""
    ingest_job = _build_ingest(spark, args)
    load_job = build_load_job(spark, args)
    save(
        application.run(
            ingest_job, _build_history_source(spark, args), args.run_date, load_job
        ),
        args.output,
    ).show()


def _add_ingest_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--cities", required=True, help="Parquet with a column city, or a .txt"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--endpoint",
        help=f"URL of the live service; executors need {CREDENTIAL_ENV_VAR}",
    )
    source_group.add_argument(
        "--recorded", help="landed responses to use in place of the service"
    )
    parser.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        default=datetime.datetime.now(datetime.UTC).date(),
        help="the day after the newest one to fetch (default: today in UTC)",
    )
    parser.add_argument(
        "--lookback-days",
        type=int,
        default=LOOKBACK_DAYS,
        help="(default: %(default)s)",
    )
    parser.add_argument(
        "--cursor-rule",
        choices=[rule.value for rule in CursorRule],
        default=Ingest.rule.value,
        help="whether a cursor passes failed days or stops at them (default: %(default)s)",
    )
    parser.add_argument(
        "--progress-files", help="JSON progress files for the first run"
    )
    parser.add_argument("--fetch-tasks", type=int, help="how many tasks fetch at once")
    parser.add_argument(
        "--requests-per-second", type=float, help="a limit for all tasks together"
    )
    return parser


def _build_ingest(spark: SparkSession, args: Namespace) -> Ingest:
    return Ingest(
        cities=locations.read_city_list(spark, args.cities),
        cursor_store=CursorStore(spark, place(args, "cursors"), args.progress_files),
        topic=locations.topic(spark, place(args, "topic")),
        quarantine=place(args, "rejected_requests"),
        rule=CursorRule(args.cursor_rule),
        lookback_days=args.lookback_days,
    )


def _build_history_source(spark: SparkSession, args: Namespace) -> HistorySource:
    if args.recorded:
        return RecordedHistory.latest(read_saved(spark, args.recorded, RESPONSE))
    return LiveHistorySource(
        args.endpoint,
        landing=place(args, "responses"),
        tasks=args.fetch_tasks,
        requests_per_second=args.requests_per_second,
    )


def _log_publish_result(result: PublishResult) -> None:
    counts_by_reason = dict(result.rejected.groupBy("reason").count().collect())
    _log.info(
        "published %d observations, rejected %s",
        result.published.count(),
        counts_by_reason or 0,
    )
