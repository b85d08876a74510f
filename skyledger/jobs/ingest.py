"""Ingest job: plan each city's pending days, fetch and publish them, and advance the cursors."""

import datetime
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import backfill, cursors, messages, responses
from skyledger.operators.cursors import CursorRule
from skyledger.schemas import REJECTED_REQUEST, REQUEST_KEY, VALUES
from skyledger.session import materialize
from skyledger.sources.cursor_store import CursorStore
from skyledger.sources.history import HistorySource
from skyledger.sources.tables import AppendTable
from skyledger.sources.topics import FolderTopic, Topic


@dataclass(frozen=True)
class PublishResult:
    """The outcome of a batch of requests, read back from storage.

    ``published`` holds each published observation with its ``request_date``, and ``rejected``
    holds every other request with its ``reason``.
    """

    published: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class IngestRun(PublishResult):
    """A run's publish result plus ``ledger``, the saved :func:`cursors.advance_cursors` output."""

    ledger: DataFrame


@dataclass(frozen=True)
class Ingest:
    """Ingests observations for ``cities`` into ``topic``. Runs share only persisted state.

    Every planned request is either published or appended to the table at ``quarantine``.
    Cursors are saved last, so an interrupted run can simply be retried: the serving table
    deduplicates any messages that are sent twice.
    """

    cities: DataFrame
    cursor_store: CursorStore
    topic: Topic
    quarantine: str
    rule: CursorRule = CursorRule.FIRST_FAILURE
    lookback_days: int = backfill.LOOKBACK_DAYS

    @classmethod
    def under(
        cls, cities: DataFrame, root: str, progress_files: str | None = None, **options
    ) -> "Ingest":
        """Create an ingest job that stores its cursors, topic and quarantine under ``root``."""
        spark = cities.sparkSession
        return cls(
            cities,
            cursor_store=CursorStore(spark, f"{root}/cursors", progress_files),
            topic=FolderTopic(spark, f"{root}/topic"),
            quarantine=f"{root}/rejected_requests",
            **options,
        )

    def run(self, history: HistorySource, run_date: datetime.date) -> IngestRun:
        """Request each pending day in the lookback window before ``run_date`` once."""
        previous_cursors = self.cursor_store.read()
        plan = backfill.plan(
            self.cities, previous_cursors, run_date, self.lookback_days
        )
        results = _fetch_responses(history, plan)
        delivery = self._deliver(results)
        ledger = cursors.advance_cursors(
            self.cities, previous_cursors, results, run_date, self.rule
        )
        return IngestRun(
            delivery.published, delivery.rejected, self.cursor_store.save(ledger)
        )

    def catch_up(
        self, attempts: Iterable[HistorySource], run_date: datetime.date
    ) -> list[IngestRun]:
        """Run once per element of ``attempts``, stopping early when no city has pending days."""
        if self.rule is not CursorRule.FIRST_FAILURE:
            raise ValueError(
                "Catching up needs the cursor rule that stops at a failed day"
            )
        runs = []
        for history in attempts:
            runs.append(self.run(history, run_date))
            is_lagging = F.col("is_listed") & (F.col("cursor_date") < run_date)
            if runs[-1].ledger.filter(is_lagging).isEmpty():
                break
        return runs

    def refetch(
        self, history: HistorySource, run_date: datetime.date, existing: DataFrame
    ) -> PublishResult:
        """Backfill days before the cursors that ``existing`` lacks, leaving cursors unchanged."""
        progress = backfill.with_cursors(self.cities, self.cursor_store.read())
        plan = backfill.skipped_days(progress, existing, run_date, self.lookback_days)
        return self._deliver(_fetch_responses(history, plan))

    def rejects(self) -> AppendTable:
        """Return the rejected requests from all runs, each with its response and ``reason``."""
        return AppendTable(self.cities.sparkSession, self.quarantine, REJECTED_REQUEST)

    def _deliver(self, results: DataFrame) -> PublishResult:
        accepted = results.filter(responses.is_accepted()).select(
            *REQUEST_KEY, "date", *VALUES
        )
        newest_first = -F.unix_date("request_date")
        self.topic.publish(messages.encode(accepted, send_order=newest_first))
        rejected = results.filter(~responses.is_accepted()).withColumnRenamed(
            "outcome", "reason"
        )
        return PublishResult(accepted, self.rejects().append(rejected))


def _fetch_responses(history: HistorySource, plan: DataFrame) -> DataFrame:
    """Fetch each request's classified response, materialized once for all downstream steps."""
    return materialize(history.results(plan), "ingest")
