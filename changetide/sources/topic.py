"""Message topics backed by Kafka or by a Parquet directory that emulates a broker."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from changetide.schema import TOPIC_RECORD_SCHEMA
from changetide.sources.files import batch_limit_options, stream_parquet
from changetide.storage.folders import Folder
from changetide.storage.versions import VersionedFolder
from changetide.streaming.jobs import CHECKPOINT_DIR, StreamJob
from changetide.streaming.sinks import batch_sink

KAFKA_FORMAT = "kafka"
DEFAULT_TOPIC = "sse-topic"
DEFAULT_BROKERS = "localhost:9092"
BATCH_RECORDS_PER_CORE = 2_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    brokers: str = DEFAULT_BROKERS
    name: str = DEFAULT_TOPIC
    max_per_batch: int | None = None

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split the offset ranges of hot partitions, which would otherwise get one task each.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def stream_options(self) -> dict[str, str]:
        max_offsets = (
            self.max_per_batch
            or BATCH_RECORDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {**self.read_options(), "maxOffsetsPerTrigger": str(max_offsets)}

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.name}

    def read(self) -> DataFrame:
        """Read the records currently in the topic."""
        with self._connector():
            return (
                self.spark.read.format(KAFKA_FORMAT)
                .options(**self.read_options())
                .load()
            )

    def stream(self) -> DataFrame:
        """Stream from the earliest offset, with at most ``max_per_batch`` records per micro-batch."""
        with self._connector():
            return (
                self.spark.readStream.format(KAFKA_FORMAT)
                .options(**self.stream_options())
                .load()
            )

    def publish(self, df: DataFrame) -> None:
        """Write the ``value`` column to the topic as records without a key."""
        with self._connector():
            df.select("value").write.format(KAFKA_FORMAT).options(
                **self.write_options()
            ).save()

    def publisher(self, df: DataFrame, checkpoint_root: str | None) -> StreamJob:
        """Build a job that streams the ``value`` column to Kafka. Delivery is at-least-once after a failure."""
        if not checkpoint_root:
            raise ValueError(
                "publishing to Kafka needs a folder for the job's progress"
            )
        writer = (
            df.select("value")
            .writeStream.format(KAFKA_FORMAT)
            .options(**self.write_options())
        )
        return StreamJob(Folder(self.spark, checkpoint_root), writer, self.read)

    @contextmanager
    def _connector(self) -> Iterator[None]:
        """Raise an error naming the required package if the Kafka connector is missing."""
        try:
            yield
        except (AnalysisException, Py4JJavaError) as error:
            if not re.search("Failed to find (the )?data source", str(error)):
                raise
            package = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{self.spark.version}"
            raise RuntimeError(
                f"Kafka needs its connector: start Spark with --packages {package}"
            ) from error


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files with Kafka's columns. Supports a single publisher per directory."""

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    max_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the records currently in the topic."""
        return self.spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream from the start of the topic, with at most ``max_per_batch`` files per micro-batch."""
        return stream_parquet(
            self.spark,
            self.path,
            TOPIC_RECORD_SCHEMA,
            batch_limit_options(self.spark, self.max_per_batch),
        )

    def publish(self, df: DataFrame) -> None:
        """Atomically append the ``value`` column to the topic as records without a key."""
        log = self._log()
        if (log.root / CHECKPOINT_DIR).exists():
            raise ValueError(f"{self.path} is already fed by a stream")
        version = log.next_version()
        log.root.create()
        log.publish(self._as_records(df, version), version)

    def publisher(self, df: DataFrame, checkpoint_root: str | None = None) -> StreamJob:
        """Build a job that appends each ``value`` exactly once. It always checkpoints in the topic directory."""
        log = self._log()
        log.root.create()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            log.publish(self._as_records(batch_df, batch_id), batch_id)

        return batch_sink(df, self.path, "append", write_batch, log.has, self.read)

    def _log(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path, TOPIC_RECORD_SCHEMA)

    def _as_records(self, df: DataFrame, version: int) -> DataFrame:
        """Add Kafka metadata columns. Offsets increase within a partition, with gaps between versions."""
        rows_per_task = 2**33
        return df.select(
            (
                monotonically_increasing_id() % rows_per_task + version * rows_per_task
            ).alias("offset"),
            spark_partition_id().alias("partition"),
            lit(self.name).alias("topic"),
            current_timestamp().alias("timestamp"),
            lit(None).cast("binary").alias("key"),
            "value",
        )


Topic = KafkaTopic | FolderTopic
