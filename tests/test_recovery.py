"""Tests for sink reconciliation and quarantine replay. Malformed messages are synthetic."""

import json

import pytest

from skyledger.jobs import recovery
from skyledger.operators import keyed
from skyledger.schemas import MESSAGE, OBSERVATION, OBSERVATION_COLUMNS
from skyledger.sources import serving
from skyledger.sources.archive import Archive
from skyledger.sources.tables import read_saved
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import replay
from skyledger.streaming.load import Load
from tests.builders import (
    NAN,
    add_parquet_file,
    after_noon,
    make_df,
    jan,
    message,
    observation,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def load(spark, tmp_path):
    return Load.under(spark, str(tmp_path / "sinks"))


def create_topic_stream(spark, tmp_path, records):
    return FolderTopic(
        spark, add_parquet_file(tmp_path / "topic", MESSAGE, records)
    ).stream()


def list_sink_files(tmp_path):
    return set((tmp_path / "sinks").rglob("*.parquet"))


def test_reconcile_repairs_both_sinks_and_is_idempotent(spark, tmp_path, load):
    # Partition 1 is excluded from the archive, and partition 2 from the serving table.
    writes = [
        (2, observation("only archived")),
        (1, observation("only served")),
        (0, observation("old in serving")),
        (2, observation("old in serving", humidity=None, wind_kph=NAN)),
        (0, observation("old in archive", wind_kph=NAN)),
        (1, observation("old in archive", wind_kph=NAN, condition_text="fair")),
        (0, observation("sent again")),
        (1, observation("sent again")),
        (2, observation("")),
    ]
    records = [
        message(n, payload, partition, after_noon(hours=n))
        for n, (partition, payload) in enumerate(writes)
    ]
    stream_df = create_topic_stream(spark, tmp_path, records)
    archive = Archive(spark, load.archive)
    serving.seed(load.serving, make_df(spark, OBSERVATION, [observation("seeded")]))
    load.archive_job(stream_df.filter("msg_partition != 1")).drain()
    load.serving_job(stream_df.filter("msg_partition != 2")).drain()

    drift_df = recovery.reconcile(archive, load.serving, f"{tmp_path}/drift")
    assert collect_tuples(
        drift_df, "city", "status", "n_differing", "archive_time", "serving_time"
    ) == [
        (
            "old in archive",
            "archive_stale",
            1,
            after_noon(hours=4),
            after_noon(hours=5),
        ),
        (
            "old in serving",
            "serving_stale",
            2,
            after_noon(hours=3),
            after_noon(hours=2),
        ),
        ("only archived", "not_served", None, after_noon(), None),
        ("only served", "not_archived", None, None, after_noon(hours=1)),
        ("seeded", "not_archived", None, None, None),
    ]
    assert archive.read().count() == 6 + 4
    latest_dfs = keyed.get_latest_records(archive.read()), load.serving.read()
    assert_same_rows(*(df.select(*OBSERVATION_COLUMNS) for df in latest_dfs))
    assert_same_rows(
        replay.mirror(archive.stream(), f"{tmp_path}/copy").drain(), archive.read()
    )

    files_after_repair = list_sink_files(tmp_path)
    assert recovery.reconcile(archive, load.serving, f"{tmp_path}/drift").isEmpty()
    assert list_sink_files(tmp_path) == files_after_repair


def test_quarantine_replay_upserts_repaired_messages_unless_superseded(
    spark, tmp_path, load
):
    cases = [
        ('[ {"city": "A", "date": "2024-01-01", "humidity": 1} ]', "applied"),
        (
            '{"CITY": "x", "City": "B", "Date": "02.01.2024", "humidity": 2}',
            "superseded",
        ),
        (
            '[{"city": "B", "CITY": "x", "date": "02.01.2024", "Humidity": 3}]',
            "applied",
        ),
        ('{"city": "C", "date": "03.01.2024", "humidity": 4}', "superseded"),
        ('{"city": "C", "date": "2024-01-03", "humidity": 5}', None),
        ('{"city": null, "City": "D", "date": "2024-01-01"}', "unrepairable"),
        ('{"cİty": "D", "date": "2024-01-01"}', "unrepairable"),
        ('{"city": "D", "date": "30.02.2024"}', "unrepairable"),
        ('{"city": "D", "date": "01.02.2024 10:00"}', "unrepairable"),
        (json.dumps([{"city": "D", "date": "2024-01-01"}] * 2), "unrepairable"),
        (json.dumps([[{"city": "D", "date": "2024-01-01"}]]), "unrepairable"),
        (b"\xff", "unrepairable"),
        (None, "unrepairable"),
    ]
    records = [message(offset, payload) for offset, (payload, _) in enumerate(cases)]
    load.serving_job(create_topic_stream(spark, tmp_path, records)).drain()

    files_by_run = []
    rejected_df = load.rejects().read()
    for _ in range(2):
        outcomes_df = recovery.replay_quarantine(
            rejected_df, load.serving, f"{tmp_path}/out"
        )
        expected = [
            (offset, status) for offset, (_, status) in enumerate(cases) if status
        ]
        assert collect_tuples(outcomes_df, "msg_offset", "status") == expected
        files_by_run.append(list_sink_files(tmp_path))
    assert files_by_run[0] == files_by_run[1]
    expected_serving = [("A", jan(1), 1.0), ("B", jan(2), None), ("C", jan(3), 5.0)]
    assert (
        collect_tuples(load.serving.read(), "city", "date", "humidity")
        == expected_serving
    )
    quarantined = collect_tuples(
        read_saved(spark, f"{tmp_path}/out/quarantine"), "msg_offset", "msg_value"
    )
    assert quarantined == [
        (record["msg_offset"], record["msg_value"]) for record in records[5:]
    ]
