"""Live and recorded sources for the history service, which takes one request per city and day."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.wire import request_url
from skyledger.operators import responses
from skyledger.operators.keyed import latest_per_key
from skyledger.schemas import REQUEST_KEY, RESPONSE
from skyledger.session import materialize
from skyledger.sources import files
from skyledger.sources.http_client import HttpClient
from skyledger.sources.tables import StreamableTable, VersionedTable

_RESPONSE_WITHOUT_ID = StructType(
    [column for column in RESPONSE if column.name != "response_id"]
)


class HistorySource(Protocol):
    """Interface for fetching history service responses."""

    def fetch(self, plan_df: DataFrame) -> DataFrame:
        """Return one ``schemas.RESPONSE`` row per distinct ``(city, request_date)`` in ``plan_df``.

        Requests without a response have a null ``response_id``.
        """

    def results(self, plan_df: DataFrame) -> DataFrame:
        """Fetch the responses and flatten them with :func:`responses.flatten`."""
        return responses.flatten(self.fetch(plan_df))


@dataclass(frozen=True)
class RecordedHistory(HistorySource):
    """Replays recorded responses for reprocessing and dry runs.

    ``choose`` selects one attempt per request. In ``results`` it receives flattened attempts
    (from ``stored`` if already materialized) to avoid shuffling the bodies of accepted responses.
    """

    recorded: DataFrame
    choose: Callable[[DataFrame], DataFrame]
    stored: DataFrame | None = None

    @classmethod
    def latest(cls, recorded_df: DataFrame) -> "RecordedHistory":
        """Create a source that replays the latest recorded attempt for each request."""
        return cls(recorded_df, _last_attempt)

    @classmethod
    def earliest(cls, recorded_df: DataFrame) -> "RecordedHistory":
        """Create a source that replays the earliest recorded attempt for each request."""
        inverted_id = F.bitwise_not("response_id")
        return cls(
            recorded_df, partial(latest_per_key, keys=REQUEST_KEY, order=[inverted_id])
        )

    @classmethod
    def in_turn(cls, recorded_df: DataFrame, n_sources: int) -> list["RecordedHistory"]:
        """Create ``n_sources`` sources, where source k replays each request's k-th attempt.

        Requests with fewer than k attempts use their last one. Attempts are parsed and
        materialized once, then shared by all sources.
        """
        attempts = responses.flatten(recorded_df).dropDuplicates(["response_id"])
        stored_df = materialize(attempts, "attempts")
        return [
            cls(recorded_df, partial(_nth_or_last_attempt, turn=n), stored_df)
            for n in range(1, n_sources + 1)
        ]

    def fetch(self, plan_df: DataFrame) -> DataFrame:
        return self._answer(plan_df, self.recorded).select(*RESPONSE.names)

    def results(self, plan_df: DataFrame) -> DataFrame:
        attempts = (
            responses.flatten(self.recorded) if self.stored is None else self.stored
        )
        return self._answer(plan_df, attempts).fillna({"outcome": responses.UNANSWERED})

    def _answer(self, plan_df: DataFrame, attempts: DataFrame) -> DataFrame:
        # Force a sort-merge join: bodies are far larger in memory than on disk, so Spark could
        # wrongly choose to broadcast them.
        responses_df = self.choose(attempts).hint("merge")
        return plan_df.select(*REQUEST_KEY).join(
            responses_df, list(REQUEST_KEY), "left"
        )


@dataclass(frozen=True)
class LiveHistorySource(HistorySource):
    """Fetches responses from ``endpoint`` and appends them to the table at ``landing``.

    Fetching has side effects, so all downstream steps read from the landing table. Responses are
    committed in slices of about ``requests_per_slice``, and after an interruption the next fetch
    requests only what is still missing. A retried task resends its requests, but only one task
    attempt is committed. At most ``tasks * client.connections_per_task`` requests are in flight
    at a time, and their combined rate is limited to ``requests_per_second``.
    """

    endpoint: str
    landing: str
    client: HttpClient = field(default_factory=HttpClient)
    tasks: int | None = None
    requests_per_second: float | None = None
    requests_per_slice: int = 100_000

    def fetch(self, plan_df: DataFrame) -> DataFrame:
        spark = plan_df.sparkSession
        join_keys = list(REQUEST_KEY)
        landing_table = StreamableTable(spark, self.landing, RESPONSE)
        # Each version is an empty marker, numbered after the last slice of a completed fetch.
        marker_table = VersionedTable(spark, f"{self.landing}/finished", RESPONSE)
        requests_df = materialize(plan_df.select(*join_keys), "requests")
        last_completed = marker_table.last_number()
        pending_df = requests_df.join(
            landing_table.scan(landing_table.writes(last_completed)),
            join_keys,
            "left_anti",
        )
        n_slices = pending_df.count() // self.requests_per_slice + 1
        with_slice_df = pending_df.withColumn(
            "slice", F.pmod(F.xxhash64(*join_keys), F.lit(n_slices))
        )
        slices_df = materialize(
            with_slice_df.sortWithinPartitions("slice"), "request-slices"
        )
        for slice_id in range(n_slices):
            landing_table.append(
                self._ask(
                    slices_df.filter(F.col("slice") == slice_id),
                    _max_response_id(landing_table) + 1,
                )
            )
        marker_table.replace(
            files.empty_dataframe(spark, RESPONSE), version=landing_table.last_number()
        )
        responses_df = landing_table.scan(landing_table.writes(last_completed))
        return responses_df.join(requests_df, join_keys, "left_semi").select(
            *RESPONSE.names
        )

    def _ask(self, requests_df: DataFrame, first_id: int) -> DataFrame:
        url = request_url(self.endpoint, F.col("city"), F.col("request_date"))
        n_tasks = self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        return (
            requests_df.select(*REQUEST_KEY, url.alias("url"))
            .repartition(n_tasks, *REQUEST_KEY)
            .mapInArrow(self._paced_client(n_tasks).fetch, _RESPONSE_WITHOUT_ID)
            .withColumn("response_id", F.monotonically_increasing_id() + first_id)
        )

    def _paced_client(self, n_tasks: int) -> HttpClient:
        if self.requests_per_second is None:
            return self.client
        interval = n_tasks * self.client.connections_per_task / self.requests_per_second
        return replace(self.client, seconds_between_requests=interval)


def stream_responses(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream existing and future responses from a :class:`LiveHistorySource` landing table."""
    return StreamableTable(spark, landing_path, RESPONSE).stream()


def _last_attempt(attempts: DataFrame) -> DataFrame:
    return latest_per_key(attempts, REQUEST_KEY, ["response_id"])


def _nth_or_last_attempt(attempts: DataFrame, turn: int) -> DataFrame:
    rank = F.dense_rank().over(Window.partitionBy(*REQUEST_KEY).orderBy("response_id"))
    return _last_attempt(
        attempts.withColumn("turn", rank).filter(f"turn <= {turn}").drop("turn")
    )


def _max_response_id(landing_table: StreamableTable) -> int:
    """Return the maximum response ID, or 0 if the table is empty.

    IDs increase across writes, so the latest non-empty write contains the maximum.
    """
    for write in landing_table.writes():
        if max_id := landing_table.scan([write]).agg(F.max("response_id")).first()[0]:
            return max_id
    return 0
