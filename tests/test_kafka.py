"""Tests for KafkaTopic, using a file-backed data source in place of the Kafka connector."""

import datetime
import pickle
import sys
import uuid
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from skyledger.operators import messages
from skyledger.schemas import MESSAGE, OBSERVATION
from skyledger.sources.topics import KafkaTopic
from skyledger.streaming.load import Load
from tests.builders import make_df, observation
from tests.support import collect_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaDataSource(DataSource):
    """Mimic the Kafka connector's schema and options, using a local directory as the broker."""

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset long,"
            " timestamp timestamp, timestampType int"
        )

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def reader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        return FakeKafkaBatchReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )

    def simpleStreamReader(self, schema):
        return FakeKafkaStreamReader(self.reader(schema))


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        self.folder.mkdir(exist_ok=True)
        records = [(row["key"], row["value"]) for row in rows]
        (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(records))
        return WriterCommitMessage()


class FakeKafkaBatchReader(DataSourceReader):
    def __init__(self, folder):
        self.folder = folder

    def read(self, _):
        sent_at = datetime.datetime(2024, 1, 31, tzinfo=datetime.UTC)
        files = sorted(self.folder.iterdir())
        records = [
            record for file in files for record in pickle.loads(file.read_bytes())
        ]
        for offset, (key, value) in enumerate(records):
            yield key, value, self.folder.name, 0, offset, sent_at, 0


class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, consumer):
        self.consumer = consumer

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        records = list(self.consumer.read(None))
        return iter(records[start["next"] :]), {"next": len(records)}


def test_published_observations_are_consumed_in_order_and_loaded(spark, tmp_path):
    spark.dataSource.register(FakeKafkaDataSource)
    topic = KafkaTopic(
        spark, str(tmp_path), "days", connector=FakeKafkaDataSource.name()
    )
    revisions_df = make_df(
        spark, OBSERVATION, [observation(humidity=h) for h in (2.0, 3.0, 1.0)]
    )
    topic.publish(
        messages.encode(revisions_df, send_order=F.col("humidity").cast("long"))
    )

    assert topic.read().schema.simpleString() == MESSAGE.simpleString()
    received = collect_tuples(
        messages.decode(topic.read()), "msg_offset", "topic", "msg_key", "humidity"
    )
    assert received == [(offset, "days", b"Arby", offset + 1.0) for offset in range(3)]
    serving_df = (
        Load.under(spark, f"{tmp_path}/load").serving_job(topic.stream()).drain()
    )
    assert collect_tuples(serving_df, "humidity") == [(3.0,)]
