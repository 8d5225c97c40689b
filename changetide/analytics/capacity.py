"""Topic capacity reports: throughput, partition skew and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    lit,
    octet_length,
    shiftright,
    struct,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from changetide.functions.clock import MINUTE, is_valid_epoch, period_start
from changetide.functions.events import is_save
from changetide.operators.codec import decode_records
from changetide.operators.events import filter_not_null
from changetide.operators.joins import null_safe_join
from changetide.operators.sequences import (
    with_sequence_columns,
    lag_struct,
    running_sum,
)
from changetide.storage.scratch import materialize


def partition_load(records: DataFrame, window_seconds: int = 10 * MINUTE) -> DataFrame:
    """Count records and bytes per partition and record-time window, with ``load`` relative to the partition average.

    The average covers every partition seen in the topic's records, including those idle during the window.
    """
    keys = ["topic", "window_start"]
    partition_stats = materialize(
        records.withColumn(
            "window_start", period_start(window_seconds, unix_seconds("timestamp"))
        )
        .groupBy(*keys, "partition")
        .agg(
            count("*").alias("records"),
            F.sum(zeroifnull(octet_length("value"))).alias("bytes"),
        ),
        "partition-loads",
    )
    partition_counts = (
        partition_stats.select("topic", "partition").distinct().groupBy("topic").count()
    )
    totals = null_safe_join(
        partition_stats.groupBy(*keys).agg(F.sum("records").alias("total")),
        partition_counts,
        ["topic"],
    )
    averages = totals.select(*keys, (col("total") / col("count")).alias("even"))
    return null_safe_join(partition_stats, averages, keys).select(
        *partition_stats.columns, (col("records") / col("even")).alias("load")
    )


def topic_outages(records: DataFrame, max_gap_seconds: int = MINUTE) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` in which no partition of a topic received a record.

    ``delayed_events`` counts events that occurred during the gap and still reached the topic, which
    distinguishes a stall from data loss. It is derived from a per-second running sum to avoid a range join.
    """
    arrival_marker = struct(
        unix_seconds("record_time").alias("second"), lit(True).alias("is_arrival")
    )
    event_marker = struct(
        col("timestamp").alias("second"), lit(False).alias("is_arrival")
    )
    per_second = materialize(
        decode_records(records, ["timestamp"], keep=["topic"])
        .select("topic", inline(array(arrival_marker, event_marker)))
        .filter(col("is_arrival") | is_valid_epoch("second"))
        .groupBy("topic", "second")
        .agg(
            bool_or("is_arrival").alias("has_arrival"),
            count_if(~col("is_arrival")).alias("happened"),
        ),
        "topic-seconds",
    )
    time_bucket = shiftright("second", 16)
    running_totals = with_sequence_columns(
        per_second,
        ["topic"],
        ["second"],
        {"so_far": running_sum("happened")},
        time_bucket,
    )
    return (
        with_sequence_columns(
            running_totals.filter("has_arrival"),
            ["topic"],
            ["second"],
            {"before": lag_struct("second", "so_far")},
            time_bucket,
        )
        .select(
            "topic",
            timestamp_seconds("before.second").alias("quiet_since"),
            timestamp_seconds("second").alias("resumed_at"),
            (col("second") - col("before.second")).alias("seconds"),
            (col("so_far") - col("happened") - col("before.so_far")).alias(
                "delayed_events"
            ),
        )
        .filter(col("seconds") > max_gap_seconds)
    )


def save_fan_out(events: DataFrame) -> DataFrame:
    """Summarize the number of distinct events per save on each server, correlated by ``meta.request_id``."""
    save_requests = (
        filter_not_null(events, "server_name", "meta.request_id", "meta.id")
        .groupBy("server_name", "meta.request_id")
        .agg(
            countDistinct("meta.id").alias("events"),
            bool_or(is_save()).alias("is_save"),
        )
        .filter("is_save")
    )
    return save_requests.groupBy("server_name").agg(
        count("*").alias("saves"),
        F.sum("events").alias("events"),
        avg("events").alias("events_per_save"),
        F.max("events").alias("most_events"),
    )
