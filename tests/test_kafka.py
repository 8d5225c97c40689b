"""Test the Kafka pipeline from relay to report using a fake connector. No broker is required."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from changetide.cli import main
from changetide.sources.topic import KafkaTopic
from tests.builders import event, payload
from tests.compare import rows

# Source schema of Spark's Kafka connector.
CONNECTOR_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


@pytest.fixture
def connected(spark, tmp_path, monkeypatch):
    """Return a session with a fake Kafka connector that stores one file per record under ``<brokers>/<topic>``."""

    class FakeKafkaWriter(DataSourceStreamWriter):
        def __init__(self, topic_dir: Path):
            self.topic = topic_dir

        def write(self, records):
            self.topic.mkdir(parents=True, exist_ok=True)
            for (value,) in records:
                (self.topic / uuid.uuid4().hex).write_bytes(value)
            return WriterCommitMessage()

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, topic_dir: Path, starting_offsets: str):
            self.topic = topic_dir
            self.start = starting_offsets

        def initialOffset(self):
            return {"next": 0 if self.start == "earliest" else len(self.records())}

        def read(self, start):
            return iter(self.records()[start["next"] :]), {"next": len(self.records())}

        def readBetweenOffsets(self, start, end):
            return iter(self.records()[start["next"] : end["next"]])

        def records(self):
            files = enumerate(sorted(self.topic.iterdir()))
            return [
                (None, file.read_bytes(), self.topic.name, 0, offset, None, 0)
                for offset, file in files
            ]

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return CONNECTOR_SCHEMA

        def streamWriter(self, schema, overwrite):
            return FakeKafkaWriter(
                tmp_path
                / self.options["kafka.bootstrap.servers"]
                / self.options["topic"]
            )

        def simpleStreamReader(self, schema):
            topic_dir = (
                tmp_path
                / self.options["kafka.bootstrap.servers"]
                / self.options["subscribe"]
            )
            return FakeKafkaReader(
                topic_dir, self.options.get("startingOffsets", "latest")
            )

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "changetide.sources.topic.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    return spark


def test_consumer_receives_relayed_events(connected, tmp_path, out, monkeypatch):
    monkeypatch.setenv("KAFKA_SERVERS", "broker.example")
    captures_dir = tmp_path / "captures"
    captures_dir.mkdir()
    (captures_dir / "1.txt").write_text(
        "".join(f"data: {payload(event(server_name=name))}\n\n" for name in "abb")
    )
    assert (
        main(["relay", str(captures_dir), "--output", out, "--backlog"], connected) == 0
    )
    assert len(list((tmp_path / "broker.example" / "sse-topic").iterdir())) == 3
    assert (
        main(["consume", "--server-counts", "--output", out, "--backlog"], connected)
        == 0
    )
    assert rows(
        connected.read.json(f"{out}/server_counts").select("server_name", "count")
    ) == [("b", 2), ("a", 1)]


def test_missing_connector_error_names_required_package(spark, monkeypatch):
    monkeypatch.setattr("changetide.sources.topic.KAFKA_FORMAT", "no_such_connector")
    with pytest.raises(
        RuntimeError, match="--packages org.apache.spark:spark-sql-kafka"
    ):
        KafkaTopic(spark).stream()
