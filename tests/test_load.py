"""Tests for the streaming load: restarts, redelivery and sink failures."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.operators import keyed, revisions
from skyledger.plans.load import serving_sink
from skyledger.schemas import MESSAGE, OBSERVATION_COLUMNS
from skyledger.sources.archive import Archive
from skyledger.sources.datasets import stream_table
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import rollups
from skyledger.streaming.job import StreamJob, batch_sink, parquet_sink
from skyledger.streaming.load import Load
from tests.builders import add_parquet_file, after_noon, jan, message, observation
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def load(spark, tmp_path):
    return Load.under(spark, str(tmp_path))


def test_archive_keeps_all_records_and_serving_table_keeps_latest(topic, load):
    assert load.job(topic.stream()).drain().count() == 0

    add_parquet_file(
        topic.path, MESSAGE, [message(0, observation(date=jan(9))), message(1, "null")]
    )
    load.job(topic.stream()).drain()
    revised_row = observation(date=jan(9), humidity=None)
    late_row = observation(date=jan(-999))
    add_parquet_file(
        topic.path, MESSAGE, [message(2, revised_row), message(3, late_row)]
    )
    load.job(topic.stream()).drain()
    serving_df = load.job(topic.stream()).drain()

    assert collect_tuples(serving_df, "date", "humidity") == [
        (jan(-999), 61.0),
        (jan(9), None),
    ]
    assert collect_tuples(load.read_archive(), "msg_offset") == [(0,), (1,), (2,), (3,)]
    assert collect_tuples(load.rejects().read(), "reason", "msg_value") == [
        ("not_object", b"null")
    ]
    rebuilt_df = keyed.get_latest_records(load.read_archive())
    assert_same_rows(
        rebuilt_df.select(*OBSERVATION_COLUMNS), serving_df.select(*OBSERVATION_COLUMNS)
    )


def test_upsert_orders_by_timestamp_then_partition_then_offset_across_batches(
    topic, load
):
    latest_message = message(5, observation(), partition=1)
    stale_messages = [
        message(9, observation(), partition=2, at=after_noon(microseconds=-1)),
        message(9, observation(), partition=0),
        message(4, observation(), partition=1),
    ]
    for batch in ([latest_message, latest_message], stale_messages):
        add_parquet_file(topic.path, MESSAGE, batch)
        serving_df = load.serving_job(topic.stream()).drain()
    assert collect_tuples(serving_df, "msg_partition", "msg_offset") == [(1, 5)]


@pytest.mark.usefixtures("small_hot_keys")
def test_archive_matches_serving_order_when_offsets_and_timestamps_disagree(
    spark, topic, load, tmp_path
):
    earlier = [
        message(90 + n, observation(humidity=1.0), 0, after_noon(seconds=-9))
        for n in range(3)
    ]
    add_parquet_file(
        topic.path,
        MESSAGE,
        [*earlier, message(5, observation(humidity=2.0), partition=1)],
    )
    assert collect_tuples(load.job(topic.stream()).drain(), "humidity") == [(2.0,)]

    assert collect_tuples(
        keyed.get_latest_records(load.read_archive()), "humidity"
    ) == [(2.0,)]
    versions_df = revisions.history(load.read_archive())
    assert collect_tuples(versions_df, "version", "n_deliveries", "humidity") == [
        (1, 3, 1.0),
        (2, 1, 2.0),
    ]
    extremes_job = rollups.city_extremes(
        Archive(spark, load.archive).stream(), f"{tmp_path}/extremes"
    )
    assert collect_tuples(extremes_job.drain(), "min_humidity") == [(2.0,)]


def test_serving_table_can_be_rebuilt_from_sample_archive(spark, data_root, load):
    serving_df = load.job(
        stream_table(spark, str(data_root / "sf0.1"), "topic_messages")
    ).drain()
    rebuilt_df = keyed.get_latest_records(load.read_archive())
    assert_same_rows(
        rebuilt_df.select(*OBSERVATION_COLUMNS), serving_df.select(*OBSERVATION_COLUMNS)
    )


def test_resumed_sink_is_not_reseeded(spark, odd_dir, tmp_path):
    serving_sink(spark, odd_dir, str(tmp_path))
    initial_files = set(tmp_path.rglob("*.parquet"))
    serving_sink(spark, odd_dir, str(tmp_path))
    assert set(tmp_path.rglob("*.parquet")) == initial_files


def test_batch_without_rejects_does_not_write_to_quarantine(topic, load):
    add_parquet_file(topic.path, MESSAGE, [message(0, observation())])
    load.serving_job(topic.stream()).drain()
    assert list(load.rejects().writes()) == []


class FailAfterWriteTable:
    def __init__(self, table):
        self.table, self.read = table, table.read

    def upsert(self, df):
        self.table.upsert(df)
        raise OSError("connection lost")


def test_serving_sink_failure_fails_job_and_restart_writes_no_duplicates(
    spark, topic, load
):
    add_parquet_file(topic.path, MESSAGE, [message(0, observation()), message(1, "{}")])
    failing_load = replace(load, serving=FailAfterWriteTable(load.serving))
    with pytest.raises(StreamingQueryException, match="connection lost"):
        failing_load.job(topic.stream()).follow("1 second")
    assert spark.streams.active == []

    assert load.job(topic.stream()).drain().count() == 1
    assert (load.read_archive().count(), load.rejects().read().count()) == (2, 1)


def test_file_sink_failure_stops_other_sinks(spark, topic, tmp_path):
    add_parquet_file(topic.path, MESSAGE, [message(0, observation())])
    failing_df = topic.stream().select(
        F.raise_error("disk full").cast("string").alias("text")
    )
    sinks = [
        batch_sink(topic.stream(), lambda *_: None, f"{tmp_path}/healthy"),
        parquet_sink(failing_df, f"{tmp_path}/out", f"{tmp_path}/failing"),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        StreamJob(spark, sinks, topic.read).follow("1 second")
    assert spark.streams.active == []
