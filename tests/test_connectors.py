"""Tests for the Kafka and keyed-store adapters, using fake data sources that record their calls."""

import json

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from headcount.jobs import relay
from headcount.operators import records
from headcount.operators.serving import GROUPS_BY_CITY
from headcount.sources.log import LOG_COLUMNS, FileLog, KafkaLog, open_log
from headcount.sources.serving_store import ConnectorStore, Releases, open_store
from headcount.streaming.relay import start_mirror
from tests.builders import make_log_df, make_message, to_datetime, table


@pytest.fixture(scope="module")
def connector(spark) -> str:
    """Register a fake data source and return its format name.

    Reads return one message containing the options. Writes append the options and rows to the
    file given by the ``notes`` option.
    """

    class FakeReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield None, json.dumps(self.options).encode(), 0, 0, None

        def write(self, iterator):
            with open(self.options["notes"], "a") as capture_file:
                for row in iterator:
                    entry = {"options": self.options, "row": row.asDict()}
                    print(
                        json.dumps(entry, default=lambda value: value.decode()),
                        file=capture_file,
                    )
            return WriterCommitMessage()

    class FakeStreamReaderWriter(
        FakeReaderWriter, DataSourceStreamReader, DataSourceStreamWriter
    ):
        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": 1}

        def partitions(self, start, end):
            return [InputPartition(0)]

        def commit(self, *_):
            pass

    class FakeDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeReaderWriter(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return FakeReaderWriter(self.options)

        def streamReader(self, schema):
            return FakeStreamReaderWriter(self.options)

        def streamWriter(self, schema, overwrite):
            return FakeStreamReaderWriter(self.options)

    spark.dataSource.register(FakeDataSource)
    return FakeDataSource.name()


def test_adapter_is_selected_by_uri_scheme(spark):
    log = open_log(spark, "kafka://one:9092,two:9092/rsvps?minPartitions=64")
    assert log == KafkaLog(spark, "one:9092,two:9092", "rsvps", {"minPartitions": "64"})
    assert open_log(spark, "hdfs://cluster/log") == FileLog(spark, "hdfs://cluster/log")
    assert open_store(spark, "cassandra://rsvps") == ConnectorStore(
        spark, {"keyspace": "rsvps"}
    )
    assert open_store(spark, "tables") == Releases(spark, "tables")


def test_kafka_topic_is_read_from_earliest_offset(spark, connector):
    messages_df = KafkaLog(spark, "broker:9092", "rsvps", connector=connector).read()
    assert messages_df.columns == LOG_COLUMNS
    assert json.loads(messages_df.first().value) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "rsvps",
        "startingoffsets": "earliest",
    }


def test_kafka_messages_are_published_without_keys(spark, connector, tmp_path):
    capture_path = tmp_path / "notes"
    lines_df = table(
        spark,
        "feed_lines",
        [{"line_id": 1, "received_at": to_datetime(0), "line": "é"}],
    )
    relay.publish(
        lines_df,
        KafkaLog(
            spark, "broker:9092", "rsvps", {"notes": str(capture_path)}, connector
        ),
    )
    captured = json.loads(capture_path.read_text())
    assert (captured["options"]["topic"], captured["row"]) == (
        "rsvps",
        {"value": '"\\u00e9"'},
    )


def test_mirror_streams_between_kafka_topics(spark, connector, tmp_path):
    capture_path = tmp_path / "notes"
    source = KafkaLog(spark, "broker:9092", "rsvps", connector=connector)
    target = KafkaLog(
        spark, "broker:9092", "copy", {"notes": str(capture_path)}, connector
    )
    start_mirror(source, target, str(tmp_path / "progress"), None).awaitTermination()
    captured = json.loads(capture_path.read_text())
    assert captured["options"]["topic"] == "copy"
    read_options = json.loads(captured["row"].pop("value"))
    assert read_options["subscribe"] == "rsvps"
    assert int(read_options["maxoffsetspertrigger"]) > 0
    assert captured["row"] == {}


def test_upsert_writes_one_row_per_key(spark, connector, tmp_path):
    capture_path = tmp_path / "notes"
    batch_df = records.from_log(
        make_log_df(spark, [make_message(), make_message(group_name="Renamed")])
    )
    store = ConnectorStore(
        spark, {"notes": str(capture_path)}, connector, {"groups_by_city": "listings"}
    )
    store.upsert(GROUPS_BY_CITY, GROUPS_BY_CITY.writes(batch_df))
    captured = json.loads(capture_path.read_text())
    assert captured["options"]["table"] == "listings"
    assert captured["row"] == {
        "group_city": "Reno",
        "group_id": 8,
        "group_name": "Renamed",
    }
