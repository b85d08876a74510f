"""Sessionize rows by ingestion time to reconstruct each city's ingest runs."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from skyledger.functions.dates import MICROS_PER_SECOND, time_bucket
from skyledger.operators.keyed import latest_per_key, filter_valid_keys
from skyledger.schemas import record
from skyledger.session import cached
from skyledger.sources.keyed_table import KeyedTable
from skyledger.streaming.job import StreamJob, batch_sink

_SESSION_SCHEMA = record(
    city=StringType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    n_rows=LongType(),
    oldest_date=DateType(),
    newest_date=DateType(),
)
# Keying on session_end lets the scan skip sessions that are too old to merge with a batch.
_SESSION_KEY = ("city", "session_end")


def track(log: DataFrame, output: str, gap_minutes: int = 30) -> StreamJob:
    """Maintain a table of sessions per city, with consecutive events at most ``gap_minutes`` apart.

    Without a watermark, ``session_window`` rewrites all sessions in every batch, and it shuffles
    all rows of a city to one task. This job merges each batch only with adjacent stored sessions,
    and a late row can still bridge two of them. Superseded sessions get a tombstone (``n_rows = 0``).
    """
    spark = log.sparkSession
    gap_seconds = gap_minutes * 60
    table = KeyedTable(spark, f"{output}/result", _SESSION_SCHEMA, _SESSION_KEY)

    def read_sessions() -> DataFrame:
        return table.read().filter("n_rows > 0")

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.upsert(
                _link(_build_partial_sessions(batch, gap_seconds), gap_seconds),
                batch_id,
            )
            return
        with cached(
            _build_partial_sessions(batch, gap_seconds)
        ) as partial_sessions, cached(
            _find_adjacent_sessions(read_sessions(), partial_sessions, gap_seconds)
        ) as adjacent:
            merged = _link(partial_sessions.union(adjacent), gap_seconds)
            tombstones = adjacent.withColumn("n_rows", F.lit(0))
            table.upsert(
                latest_per_key(merged.union(tombstones), _SESSION_KEY, ["n_rows"]),
                batch_id,
            )

    events = filter_valid_keys(log).select("city", "date", "ingested_at")
    return StreamJob(
        spark,
        [batch_sink(events, upsert_sessions, f"{output}/checkpoint")],
        read_sessions,
    )


def _build_partial_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate events into one partial session per city and ``gap_seconds`` time bucket.

    Rows in the same bucket always share a session. The output size per city is bounded by the
    number of buckets, regardless of its row count.
    """
    single_event_sessions = events.selectExpr(
        "city",
        "ingested_at AS session_start",
        "ingested_at AS session_end",
        "1L AS n_rows",
        "date AS oldest_date",
        "date AS newest_date",
    )
    return _merge_sessions(
        single_event_sessions.groupBy(
            "city", time_bucket(F.col("session_start"), gap_seconds)
        )
    )


def _find_adjacent_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions within ``gap_seconds`` of the time range of their city's partial sessions."""
    time_ranges = partial_sessions.groupBy("city").agg(
        (F.min(F.unix_seconds("session_start")) - gap_seconds).alias("since"),
        (F.max(F.unix_seconds("session_end")) + gap_seconds).alias("until"),
    )
    earliest = F.timestamp_seconds(F.lit(time_ranges.agg(F.min("since")).first()[0]))
    recent = sessions.filter(F.col("session_end") >= earliest).join(time_ranges, "city")
    is_adjacent = (
        "unix_seconds(session_end) >= since AND unix_seconds(session_start) <= until"
    )
    return recent.filter(is_adjacent).select(*_SESSION_SCHEMA.names)


def _link(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each city's sessions that overlap or are at most ``gap_seconds`` apart."""
    city_window = Window.partitionBy("city").orderBy("session_start")
    preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = F.unix_micros("session_start") - F.unix_micros(
        F.max("session_end").over(preceding_window)
    )
    new_session_start = F.when(
        idle_micros <= gap_seconds * MICROS_PER_SECOND, None
    ).otherwise(F.col("session_start"))
    with_boundaries = sessions.withColumn("opens_at", new_session_start)
    with_session_ids = with_boundaries.withColumn(
        "chain", F.max("opens_at").over(city_window)
    )
    return _merge_sessions(with_session_ids.groupBy("city", "chain"))


def _merge_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_rows").alias("n_rows"),
        F.min("oldest_date").alias("oldest_date"),
        F.max("newest_date").alias("newest_date"),
    ).select(*_SESSION_SCHEMA.names)
