"""Audit the completeness and latency of event delivery from the feed to the topic and the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    bit_get,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    sequence,
    struct,
    try_add,
    unix_seconds,
    when,
    zeroifnull,
)

from changetide.functions.clock import MINUTE, floor_to, period_start
from changetide.functions.sse import DEFAULT_EVENT_TYPE
from changetide.operators.codec import (
    decode_changes,
    decode_envelope,
    decode_records,
    extract_feed_payloads,
    has_payload,
    parse_sse_frames,
)
from changetide.operators.events import filter_not_null, filter_valid_timestamps
from changetide.operators.joins import prefilter_by_keys
from changetide.operators.percentiles import cumulative_histogram, percentile
from changetide.operators.sequences import with_sequence_columns, max_before
from changetide.storage.scratch import materialize

# Watermark delays to compare by default, in seconds.
CANDIDATE_WATERMARK_DELAYS = (0, 30, 60, 120, 300, 900, 3600)

SOURCE_PARTITION_KEY = ("source_topic", "source_partition")


def feed_frame_audit(captures: DataFrame) -> DataFrame:
    """Return each feed connection's total and relayed frame counts, truncation flag and ID to resume from."""
    resumable_frame_no = when(
        col("finished") & col("frame_id").isNotNull(), col("frame_no")
    )
    frame_stats = (
        parse_sse_frames(captures, keep=["capture_id"])
        .groupBy("capture_id")
        .agg(
            count("*").alias("frames"),
            count_if(has_payload()).alias("relayed"),
            count_if(has_payload() & (col("event_type") != DEFAULT_EVENT_TYPE)).alias(
                "other_events"
            ),
            bool_or(~col("finished")).alias("broke_off"),
            max_by("frame_id", resumable_frame_no).alias("resume_id"),
        )
    )
    empty_capture_defaults = {
        "frames": 0,
        "relayed": 0,
        "other_events": 0,
        "broke_off": False,
    }
    return (
        captures.select("capture_id")
        .join(frame_stats, "capture_id", "left")
        .fillna(empty_capture_defaults)
    )


def relay_loss_audit(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile feed events with the topic, marking each as 'delivered', 'doubled', 'lost' or 'pending'.

    A missing event is pending only if it was sent after the latest event in the topic.
    """
    feed_payloads = extract_feed_payloads(captures).select(
        "data", lit(True).alias("in_feed")
    )
    topic_payloads = decode_envelope(records).select(
        "data", lit(False).alias("in_feed")
    )
    in_feed = col("in_feed")
    sent_at = col("meta.dt")
    events = filter_not_null(
        decode_changes(
            feed_payloads.union(topic_payloads), ["meta.id", "meta.dt"], ["in_feed"]
        ),
        "meta.id",
    )
    event_stats = materialize(
        events.groupBy(col("meta.id").alias("event_id")).agg(
            count_if(in_feed).alias("frames"),
            count_if(~in_feed).alias("records"),
            F.min(when(in_feed, sent_at)).alias("first_in_feed"),
            F.max(when(~in_feed, sent_at)).alias("last_in_topic"),
        ),
        "relay-tallies",
    )
    status = (
        when(col("records") > col("frames"), "doubled")
        .when(col("records") > 0, "delivered")
        .when(
            col("first_in_feed") > event_stats.agg(F.max("last_in_topic")).scalar(),
            "pending",
        )
        .otherwise("lost")
    )
    return event_stats.filter(col("frames") > 0).select(
        "event_id", "frames", "records", status.alias("status")
    )


def feed_offset_gaps(events: DataFrame) -> DataFrame:
    """Find missing offset ranges in each source partition, such as those left by an outage."""
    offset_key = [*SOURCE_PARTITION_KEY, "offset"]
    source_offsets = (
        filter_not_null(events, "meta.topic", "meta.partition", "meta.offset")
        .select("meta.topic", "meta.partition", "meta.offset", "meta.dt")
        .toDF(*offset_key, "dt")
    )
    gaps = materialize(_find_offset_gaps(source_offsets), "offset-jumps")
    resume_times = (
        prefilter_by_keys(source_offsets, gaps, offset_key)
        .groupBy(*offset_key)
        .agg(F.min("dt").alias("resumed_dt"))
    )
    lower, upper = col("lower"), col("offset")
    return gaps.join(resume_times, offset_key).select(
        *SOURCE_PARTITION_KEY,
        (lower + 1).alias("first_missing"),
        (upper - 1).alias("last_missing"),
        (upper - lower - 1).alias("missing"),
        "resumed_dt",
    )


def delivery_lag(records: DataFrame, period: int = 10 * MINUTE) -> DataFrame:
    """Compute exact percentiles of the lag from event time to arrival, in seconds, per record-time window."""
    arrival_time = unix_seconds("record_time")
    events = filter_valid_timestamps(decode_records(records, ["timestamp"])).withColumn(
        "window_start", period_start(period, arrival_time)
    )
    return (
        cumulative_histogram(events, ["window_start"], arrival_time - col("timestamp"))
        .groupBy("window_start")
        .agg(
            F.sum("rows_at").alias("records"),
            *(percentile(percent).alias(f"lag_p{percent}") for percent in (50, 95, 99)),
            F.max("value").alias("lag_max"),
            F.sum(when(col("value") > 2 * MINUTE, col("rows_at")).otherwise(0)).alias(
                "over_two_minutes"
            ),
        )
    )


def lateness_limit_tradeoff(
    records: DataFrame, delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """Count the events that each watermark delay would drop and the one-minute windows affected.

    A record is too late if its window ended at least ``delay`` seconds before the maximum event
    time of the preceding records in its partition.
    """
    event_times = filter_valid_timestamps(
        decode_records(records, ["timestamp"])
    ).select("partition", "offset", "timestamp")
    event_times = materialize(event_times, "event-times")
    minute_end = floor_to(MINUTE) + MINUTE
    lateness = col("high_mark") - minute_end
    minute_counts = (
        with_sequence_columns(
            event_times,
            ["partition"],
            ["offset"],
            {"high_mark": max_before("timestamp")},
        )
        .groupBy(minute_end)
        .agg(
            count("*").alias("events"),
            array(*(count_if(lateness >= delay) for delay in delays)).alias("late"),
        )
    )
    delay_stats = (
        struct(
            lit(delay).alias("limit_seconds"),
            zeroifnull(F.sum("events")).alias("events"),
            zeroifnull(F.sum(col("late")[index])).alias("too_late"),
            count_if(col("late")[index] > 0).alias("minutes_affected"),
        )
        for index, delay in enumerate(delays)
    )
    return minute_counts.select(inline(array(*delay_stats)))


def _find_offset_gaps(source_offsets: DataFrame) -> DataFrame:
    """Return each ``offset`` that exceeds the previous offset in its partition (``lower``) by more than one.

    Offsets are dense, so they are packed into 64-bit bitmaps for the shuffle and sort.
    """
    bit_mask = expr("shiftleft(1L, int(offset & 63))")
    bitmaps = materialize(
        source_offsets.groupBy(
            *SOURCE_PARTITION_KEY, floor_to(64, "offset").alias("block")
        ).agg(bit_or(bit_mask).alias("bits"), F.max("offset").alias("last")),
        "offset-blocks",
    )
    block_offsets = F.filter(
        sequence("block", "last"), lambda _, index: bit_get("bits", index) == 1
    )
    return (
        with_sequence_columns(
            bitmaps, SOURCE_PARTITION_KEY, ["block"], {"before": max_before("last")}
        )
        .withColumn("offset", block_offsets)
        .withColumn("lower", array_prepend("offset", col("before")))
        .select(*SOURCE_PARTITION_KEY, inline(arrays_zip("lower", "offset")))
        .filter(try_add("lower", lit(1)) < col("offset"))
    )
