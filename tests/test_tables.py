"""Tests for output tables, topics and their location URIs."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from skyledger.schemas import LOADED_OBSERVATION, MESSAGE, record
from skyledger.session import overriding
from skyledger.sources import files, locations, tables, topics
from skyledger.sources.serving import ConnectorTable
from tests.builders import after_noon, make_df, message, observation
from tests.support import collect_dicts, collect_tuples

ROW_SCHEMA = record(key=StringType(), seq=LongType(), value=StringType())
OUTGOING_MESSAGE_SCHEMA = record(
    msg_key=BinaryType(), send_order=LongType(), msg_value=BinaryType()
)


def rows(spark, *values, schema=ROW_SCHEMA):
    return make_df(spark, schema, [dict(zip(schema.names, value)) for value in values])


def test_save_replaces_table_without_affecting_existing_readers(spark, tmp_path):
    with pytest.raises(AnalysisException):
        tables.read_saved(spark, str(tmp_path))
    original_df = tables.save(rows(spark, ("a", 1, "old")), str(tmp_path))
    tables.save(original_df.withColumn("value", F.lit("new")), str(tmp_path))
    assert collect_tuples(tables.read_saved(spark, str(tmp_path)), "value") == [
        ("new",)
    ]
    assert collect_tuples(original_df, "value") == [("old",)]


def test_append_is_idempotent_per_batch_and_ignores_uncommitted_writes(spark, tmp_path):
    table = tables.AppendTable(spark, str(tmp_path), ROW_SCHEMA)
    table.append(rows(spark, ("a", 1, "unfinished")), batch_id=0)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    for batch_id, value in [(0, "first"), (1, "second"), (0, "repeat")]:
        table.append(rows(spark, ("a", 1, value)), batch_id)
    assert collect_tuples(table.read(), "value") == [("first",), ("second",)]


def test_file_listing_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    for batch_id in range(1005):
        batch_dir = (
            tmp_path / f"from-0/from-{batch_id // 100 * 100}/batch-{batch_id:08d}-0"
        )
        batch_dir.mkdir(parents=True)
        (batch_dir / "_SUCCESS").touch()
    listed_paths = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.extend(paths := original_matching(*args)) or paths,
    )
    table = tables.AppendTable(spark, str(tmp_path), ROW_SCHEMA)
    table.append(rows(spark, ("a", 1, "new")), batch_id=1005)
    assert listed_paths == []
    assert table.last_number() == 1005 and len(listed_paths) < 20


def test_connector_upserts_latest_record_per_key_with_write_time(spark, tmp_path):
    table = ConnectorTable(spark, {"path": str(tmp_path)}, connector="orc")
    loaded_rows = [
        observation(humidity=float(n), msg_time=after_noon(seconds=-n))
        for n in (2, 1, 3)
    ]
    table.upsert(
        make_df(spark, LOADED_OBSERVATION, [*loaded_rows, observation("Seeded")])
    )
    assert collect_dicts(table.read().orderBy("city")) == [
        observation(humidity=1.0, write_time=after_noon(seconds=-1).timestamp() * 1e6),
        observation("Seeded", write_time=0),
    ]


def test_publish_does_not_read_existing_messages(spark, tmp_path):
    topic = topics.FolderTopic(spark, str(tmp_path), partitions=1)
    outgoing_df = rows(
        spark, (b"a", 1, b""), (b"b", 1, b""), schema=OUTGOING_MESSAGE_SCHEMA
    )
    topic.publish(outgoing_df)
    for expired_file in tmp_path.glob("*.parquet"):
        expired_file.unlink()
    topic.publish(outgoing_df.limit(0))
    topic.publish(outgoing_df)
    assert collect_tuples(topic.read(), "msg_offset") == [(2,), (3,)]


def test_publish_continues_partition_offsets_and_preserves_per_key_order(
    spark, tmp_path
):
    topic = topics.FolderTopic(spark, str(tmp_path), partitions=2)
    future_timestamp = after_noon(days=36500)
    topic.append(
        make_df(spark, MESSAGE, [message(9, None, p, future_timestamp) for p in (0, 1)])
    )
    outgoing = [(b"hot", n * 100_000) for n in range(-20, 20)]
    outgoing += [(b"city %d" % n, order) for n in range(20) for order in (2, 1)]
    for batch in (0, 1):
        values = [(key, order, b"%d %d" % (batch, order)) for key, order in outgoing]
        topic.publish(rows(spark, *values, schema=OUTGOING_MESSAGE_SCHEMA))

    published = collect_dicts(
        topic.read().filter("msg_key IS NOT NULL").orderBy("msg_offset")
    )
    assert len(published) == 160 and {m["msg_time"] for m in published} == {
        future_timestamp
    }
    for partition in (0, 1):
        offsets = [
            m["msg_offset"] for m in published if m["msg_partition"] == partition
        ]
        assert offsets == list(range(10, 10 + len(offsets)))
    for key in {key for key, _ in outgoing}:
        key_messages = [m for m in published if m["msg_key"] == key]
        order = [tuple(map(int, m["msg_value"].split())) for m in key_messages]
        assert (
            order == sorted(order)
            and len({m["msg_partition"] for m in key_messages}) == 1
        )


def test_location_uris_resolve_to_connectors_or_directories(spark):
    assert locations.topic(spark, "hdfs://nn/t") == topics.FolderTopic(
        spark, "hdfs://nn/t"
    )
    assert locations.topic(
        spark, "kafka://a:1,b:2/days?minPartitions=9"
    ) == topics.KafkaTopic(spark, "a:1,b:2", "days", {"minPartitions": "9"})
    assert locations.open_serving_table(
        spark, "cassandra://db/climate/days"
    ).options == {
        "spark.cassandra.connection.host": "db",
        "spark.cassandra.connection.port": "9042",
        "keyspace": "climate",
        "table": "days",
    }
    with pytest.raises(ValueError, match="keyspace/table"):
        locations.open_serving_table(spark, "cassandra://db/climate")
