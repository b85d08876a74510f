"""End-to-end ingest runs that replay recorded responses instead of calling the API."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import application
from skyledger.jobs.ingest import Ingest, IngestRun
from skyledger.operators import backfill, cursors
from skyledger.operators.backfill import LOOKBACK_DAYS
from skyledger.operators.cursors import CursorRule
from skyledger.plans.planning import RUN_DATE
from skyledger.session import new_workspace
from skyledger.sources.datasets import read_table, table_path
from skyledger.sources.history import RecordedHistory
from skyledger.streaming.load import Load


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
    days: int = LOOKBACK_DAYS,
    rule: CursorRule = CursorRule.ANY_SUCCESS,
) -> DataFrame:
    """Run the daily ingest and return the published observations."""
    output = output or new_workspace(spark, "ingest")
    ingest = _build_ingest(spark, data_dir, output, rule=rule, lookback_days=days)
    history = RecordedHistory.latest(read_table(spark, data_dir, "api_responses"))
    return ingest.run(history, run_date).published


def cursor_advance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
    rule: CursorRule = CursorRule.FIRST_FAILURE,
) -> DataFrame:
    """Compute each city's cursor after a run under both rules, and save the one for ``rule``."""
    store = _build_ingest(
        spark, data_dir, output or new_workspace(spark, "cursor-advance")
    ).cursor_store
    cities = read_table(spark, data_dir, "cities")
    previous_cursors = store.read()
    history = RecordedHistory.latest(read_table(spark, data_dir, "api_responses"))
    results = history.results(backfill.plan(cities, previous_cursors, run_date))
    ledger = cursors.advance_cursors(cities, previous_cursors, results, run_date, rule)
    return store.save(ledger).selectExpr(
        "city",
        "string(cursor_before) AS old_cursor",
        "n_planned",
        *[
            f"string({cursor_rule.column}) AS {cursor_rule.column}"
            for cursor_rule in CursorRule
        ],
    )


def ingest_rerun(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
) -> DataFrame:
    """Run the ingest on the day before ``run_date``, on ``run_date``, and again after a restart.

    Each run resumes from the stored cursors only. The scheduled runs replay each request's first
    recorded attempt, and the rerun replays its last. Returns each catalogued city's progress per run.
    """
    output = output or new_workspace(spark, "ingest-rerun")
    recorded = read_table(spark, data_dir, "api_responses")
    earliest = RecordedHistory.earliest(recorded)
    latest = RecordedHistory.latest(recorded)
    schedule = [
        (earliest, run_date - datetime.timedelta(days=1)),
        (earliest, run_date),
        (latest, run_date),
    ]
    runs = [
        _build_ingest(spark, data_dir, output, rule=CursorRule.ANY_SUCCESS).run(
            history, day
        )
        for history, day in schedule
    ]
    listed = _union_run_ledgers(runs).filter("is_listed")
    return listed.selectExpr(
        "run",
        "city",
        "cursor_before",
        "n_planned",
        "n_accepted AS n_published",
        "cursor_date AS cursor_after",
    )


def backfill_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
    max_attempts: int = 5,
) -> DataFrame:
    """Run the ingest until no days are pending, up to ``max_attempts``, never skipping failed days.

    Returns one row per city and attempt in which the city had at least one request.
    """
    output = output or new_workspace(spark, "catch-up")
    recorded = read_table(spark, data_dir, "api_responses").filter(
        backfill.in_lookback_window(run_date)
    )
    attempts = RecordedHistory.in_turn(recorded, max_attempts)
    runs = _build_ingest(spark, data_dir, output).catch_up(attempts, run_date)
    active = _union_run_ledgers(runs).filter("n_planned > 0")
    return active.selectExpr(
        "city", "run AS round", "n_planned", "n_accepted", "cursor_date AS cursor_after"
    )


def ingest_load_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
) -> DataFrame:
    """Run the full pipeline from a cold start, ignoring the cursor files."""
    output = output or new_workspace(spark, "application")
    ingest = Ingest.under(read_table(spark, data_dir, "cities"), output)
    history = RecordedHistory.latest(read_table(spark, data_dir, "api_responses"))
    return application.run(ingest, history, run_date, Load.under(spark, output))


def _build_ingest(spark: SparkSession, data_dir: str, output: str, **options) -> Ingest:
    cities = read_table(spark, data_dir, "cities")
    return Ingest.under(cities, output, table_path(data_dir, "cursor_files"), **options)


def _union_run_ledgers(runs: list[IngestRun]) -> DataFrame:
    ledgers = [
        run.ledger.withColumn("run", F.lit(run_number))
        for run_number, run in enumerate(runs, 1)
    ]
    return reduce(DataFrame.unionByName, ledgers)
