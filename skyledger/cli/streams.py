"""CLI commands that run streaming jobs, either until caught up or continuously."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from skyledger.cli.options import add_command, place
from skyledger.sources import locations
from skyledger.sources.archive import Archive
from skyledger.sources.history import stream_responses
from skyledger.streaming import (
    publish_audit,
    repeats,
    replay,
    rollups,
    sessions,
    topic_health,
)
from skyledger.streaming.job import StreamJob
from skyledger.streaming.load import Load

LOAD_PLACES = ("topic", "archive", "serving", "rejected_messages", "checkpoints")

# Maps each monitor name to its job builder and input streams.
_MONITORS = {
    "drop-repeats": (repeats.drop_repeats, ["archive"]),
    "city-extremes": (rollups.city_extremes, ["archive"]),
    "weekly-summary": (rollups.weekly_summary, ["archive"]),
    "ingest-sessions": (sessions.track, ["archive"]),
    "topic-health": (topic_health.watch, ["topic"]),
    "publish-audit": (publish_audit.audit, ["responses", "topic"]),
}


def register(subparsers) -> None:
    """Register the ``load``, ``replay`` and ``monitor`` subcommands."""
    _add_follow_option(add_command(subparsers, "load", load, *LOAD_PLACES))
    parser = _add_follow_option(
        add_command(subparsers, "replay", replay_topic, "topic")
    )
    parser.add_argument(
        "--output", required=True, help="folder for the texts and the progress"
    )
    location_names = ("archive", "topic", "responses")
    parser = _add_follow_option(
        add_command(subparsers, "monitor", monitor, *location_names)
    )
    parser.add_argument("name", choices=_MONITORS)
    parser.add_argument(
        "--output", required=True, help="folder for the result and the progress"
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the archive and the serving table."""
    _run(build_load_job(spark, args).job(_read_stream(spark, args, "topic")), args)


def replay_topic(spark: SparkSession, args: Namespace) -> None:
    """Replay the topic from the earliest offset and store each message as text."""
    _run(
        replay.replay_as_text(_read_stream(spark, args, "topic"), args.output), args
    ).show(truncate=False)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a derived table up to date from the archive or the topic."""
    build_job, sources = _MONITORS[args.name]
    streams = [_read_stream(spark, args, source) for source in sources]
    _run(build_job(*streams, args.output), args).show()


def build_load_job(spark: SparkSession, args: Namespace) -> Load:
    """Build the load job from the location options in ``LOAD_PLACES``."""
    return Load(
        spark,
        archive=place(args, "archive"),
        serving=locations.open_serving_table(spark, place(args, "serving")),
        quarantine=place(args, "rejected_messages"),
        checkpoints=place(args, "checkpoints"),
    )


def _add_follow_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep running at an interval such as '1 minute' (default: stop when caught up)",
    )
    return parser


def _read_stream(spark: SparkSession, args: Namespace, source: str) -> DataFrame:
    location = place(args, source)
    if source == "topic":
        return locations.topic(spark, location).stream()
    if source == "responses":
        return stream_responses(spark, location)
    return Archive(spark, location).stream()


def _run(job: StreamJob, args: Namespace) -> DataFrame:
    return job.follow(args.follow) if args.follow else job.drain()
