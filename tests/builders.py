"""Test data builders. All users, pages and comments are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from changetide.schema import (
    CHANGE_EVENT,
    JSON_NAMES,
    TOPIC_RECORD_SCHEMA,
    event_schema,
)
from changetide.sources.files import stream_parquet
from changetide.sources.topic import FolderTopic

# Midnight UTC on 30 March 2025.
T0 = 1_743_292_800

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}
UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _to_arrow_fields(fields: dict) -> list:
    return [
        (
            name,
            (
                pa.struct(_to_arrow_fields(data_type))
                if isinstance(data_type, dict)
                else ARROW_TYPES[data_type]
            ),
        )
        for name, data_type in fields.items()
    ]


SCHEMAS = {
    "wiki_changes": pa.schema(_to_arrow_fields(CHANGE_EVENT)),
    "topic_records": pa.schema(
        {
            "offset": pa.int64(),
            "partition": pa.int32(),
            "topic": pa.string(),
            "timestamp": UTC_TIMESTAMP_TYPE,
            "key": pa.binary(),
            "value": pa.binary(),
        }
    ),
    "recorded_lines": pa.schema(
        {"recording_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "feed_captures": pa.schema(
        {"capture_id": pa.int64(), "opened_at": UTC_TIMESTAMP_TYPE, "body": pa.string()}
    ),
}


def event(
    at: int | None = 0,
    sizes: tuple | None = (100, 150),
    uid: str | None = None,
    **fields,
) -> dict:
    """Build a non-bot edit ``at`` seconds after ``T0``. ``uid`` sets ``meta.id``; ``fields`` override the defaults."""
    return {
        "meta": None if uid is None else {"id": uid},
        "id": 1,
        "type": "edit",
        "title": "Page",
        "timestamp": None if at is None else T0 + at,
        "user": "ann",
        "bot": False,
        "server_name": "en.wikipedia.org",
        "length": sizes and dict(zip(("old", "new"), sizes)),
        **fields,
    }


def create_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(events), SCHEMAS["wiki_changes"]), event_schema()
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame as a local relation, avoiding the Python workers that a list of tuples would need."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def payload(change: dict) -> str:
    return json.dumps(
        {JSON_NAMES.get(name, name): value for name, value in change.items()},
        ensure_ascii=False,
    )


def envelope(data: dict | str | None) -> bytes:
    return json.dumps(
        {
            "data": payload(data) if isinstance(data, dict) else data,
            "event_type": "message",
        }
    ).encode()


def make_topic_record(
    value: dict | bytes | None, offset: int, partition: int = 0, arrived: float = 0
) -> dict:
    """Build a topic record from an event or raw bytes, timestamped ``arrived`` seconds after ``T0``."""
    return {
        "offset": offset,
        "partition": partition,
        "topic": "sse-topic",
        "timestamp": int((T0 + arrived) * 1_000_000),
        "value": envelope(value) if isinstance(value, dict) else value,
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class TopicFolder:
    """A file-backed topic that tests can append to between job runs."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.topic = FolderTopic(spark, str(folder))
        self._sent = 0

    def send(
        self, *values: dict | bytes | None, partition: int = 0, arrived: float = 0
    ) -> None:
        records = [
            make_topic_record(value, self._sent + index, partition, arrived)
            for index, value in enumerate(values)
        ]
        path = f"{self.topic.path}/{self._sent}.parquet"
        pq.write_table(pa.Table.from_pylist(records, SCHEMAS["topic_records"]), path)
        self._sent += len(records)

    def stream(self) -> DataFrame:
        """Stream all records sent since the last run as a single micro-batch."""
        return stream_parquet(self.topic.spark, self.topic.path, TOPIC_RECORD_SCHEMA)

    def stream_by_file(self) -> DataFrame:
        """Stream one micro-batch per ``send`` call."""
        return FolderTopic(self.topic.spark, self.topic.path, max_per_batch=1).stream()


def delete_last_commit(folder: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(folder, "_checkpoint", "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
