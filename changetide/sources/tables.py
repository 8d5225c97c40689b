"""Readers for the four tables that store the feed in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changetide.schema import (
    FEED_CAPTURE_SCHEMA,
    RECORDED_LINE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    event_schema,
)
from changetide.session import session_settings
from changetide.sources.files import (
    UNBOUNDED,
    batch_limit_options,
    max_batch_bytes,
    stream_parquet,
)
from changetide.storage.folders import Folder

# Hostname suffix of the encyclopedia servers in the stored tables. The session config can override it.
SERVER_SUFFIX_SETTING = "spark.changetide.serverSuffix"
SERVER_SUFFIX = "quorpedia.example"

# The Parquet reader loads 4,096 rows at a time by default, and a single capture can be several megabytes.
CAPTURE_READER_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}


@dataclass(frozen=True)
class Tables:
    """Reader for the ``<name>.parquet`` tables in a data directory. Each is a single file or a directory."""

    spark: SparkSession
    path: str

    @property
    def server_suffix(self) -> str:
        return self.spark.conf.get(SERVER_SUFFIX_SETTING, SERVER_SUFFIX)

    def archive(self) -> DataFrame:
        """Read the decoded events."""
        return self._read("wiki_changes", event_schema())

    def topic(self, streaming: bool = False) -> DataFrame:
        """Read the message topic records."""
        return self._read("topic_records", TOPIC_RECORD_SCHEMA, streaming)

    def recordings(self) -> DataFrame:
        """Read the lines of the JSON Lines recordings."""
        return self._read("recorded_lines", RECORDED_LINE_SCHEMA)

    @contextmanager
    def feed(self, streaming: bool = False) -> Iterator[DataFrame]:
        """Yield the raw feed captures. Consume them inside the block, where the reduced reader batch size applies."""
        with session_settings(self.spark, CAPTURE_READER_CONF):
            yield self._read("feed_captures", FEED_CAPTURE_SCHEMA, streaming)

    def _read(self, name: str, schema: str, streaming: bool = False) -> DataFrame:
        table = Folder(self.spark, self.path) / f"{name}.parquet"
        if not streaming:
            return self.spark.read.schema(schema).parquet(table.path)
        # Stored tables are static, so a table that fits in one micro-batch needs no explicit limit.
        limit_options = (
            batch_limit_options(self.spark)
            if table.size() > max_batch_bytes(self.spark)
            else UNBOUNDED
        )
        return stream_parquet(self.spark, table.path, schema, limit_options)
