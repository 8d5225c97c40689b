"""Streaming jobs for page activity. Each takes a stream of topic records and an output folder."""

from __future__ import annotations

from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from changetide.functions.clock import MINUTE, interval_string
from changetide.functions.columns import all_of, int_div
from changetide.operators.aggregates import (
    time_window,
    with_watermark,
    with_window_bounds,
)
from changetide.operators.codec import decode_records
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_by_type,
    filter_saves,
    filter_valid_timestamps,
)
from changetide.schema import PAGE_KEY
from changetide.storage.folders import Folder
from changetide.streaming.backlog import with_lateness_limit
from changetide.streaming.jobs import (
    LARGE_STATE_CONF,
    SKIP_NO_DATA_BATCHES_CONF,
    WRITE_HEAVY_STATE,
    StreamJob,
)
from changetide.streaming.shuffles import with_exchange_reuse, deduplicate_events
from changetide.streaming.sinks import archive_sink, upsert_sink

# Follow-up join time bucket size, in multiples of ``within``. The legacy value applies to checkpoints saved without one.
PERIOD_IN_SPANS = 1
LEGACY_PERIOD_IN_SPANS = 4
MIN_LANES = 4


def page_state_job(records: DataFrame, path: str) -> StreamJob:
    """Upsert each page's latest change, creation time and change count.

    All three aggregates are order-independent, so late events are never dropped and an older event
    never overwrites newer state.
    """
    events = decode_records(
        records, [*PAGE_KEY, "type", "timestamp", "id", "user", "length.new"]
    )
    pages = (
        filter_valid_timestamps(filter_not_null(filter_saves(events), *PAGE_KEY))
        .groupBy(*PAGE_KEY)
        .agg(
            F.max(struct("timestamp", "id", "user", "length.new")).alias("latest"),
            F.min(when(col("type") == "new", col("timestamp"))).alias("created"),
            count("*").alias("changes"),
        )
        .select(
            *PAGE_KEY,
            timestamp_seconds("latest.timestamp").alias("last_changed"),
            col("latest.id").alias("last_id"),
            col("latest.user").alias("last_user"),
            col("latest.new").alias("size"),
            timestamp_seconds("created").alias("created_at"),
            "changes",
        )
    )
    return upsert_sink(pages, path, PAGE_KEY).with_settings(LARGE_STATE_CONF)


def hot_pages_job(
    records: DataFrame,
    path: str,
    min_editors: int = 3,
    size: int = 10 * MINUTE,
    slide: int = 5 * MINUTE,
    lateness: int = 2 * MINUTE,
) -> StreamJob:
    """Upsert pages with at least ``min_editors`` human editors in a sliding window, a sign of breaking news.

    Exact distinct counts come from deduplicating by window, page and user, then counting rows. This
    avoids a per-page set of user names, which would grow too large during a traffic spike.
    """
    events = decode_records(records, [*PAGE_KEY, "type", "bot", "user", "timestamp"])
    human_saves = with_exchange_reuse(
        filter_not_null(humans(filter_saves(events)), *PAGE_KEY, "user")
    )
    group_keys = ["window", *PAGE_KEY]

    def find_hot_pages(watermark_delay: int) -> DataFrame:
        edits = with_watermark(human_saves, watermark_delay).withColumn(
            "window", time_window(size, slide)
        )
        first_edits = deduplicate_events(edits, [*group_keys, "user"]).select(
            *group_keys, lit(True).alias("is_first")
        )
        counts = (
            first_edits.union(edits.select(*group_keys, lit(False)))
            .groupBy(*group_keys)
            .agg(
                count_if("is_first").alias("editors"),
                count_if(~col("is_first")).alias("edits"),
            )
        )
        return with_window_bounds(counts).filter(col("editors") >= min_editors)

    sink = partial(upsert_sink, keys=["window_start", *PAGE_KEY])
    return with_lateness_limit(find_hot_pages, lateness, path, sink).with_settings(
        LARGE_STATE_CONF
    )


def followups_job(
    records: DataFrame,
    path: str,
    within: int = 30 * MINUTE,
    lateness: int = 2 * MINUTE,
    spread: int | None = None,
) -> StreamJob:
    """Join page creations to other users' edits up to ``within`` seconds later, and append the matches.

    Either side may arrive first; both stay in state until the watermark rules out a match. To reduce
    skew from hot pages, the join key includes a time bucket (``period``) and one of ``spread`` salts
    (``lane``). Each edit gets one key, while the much rarer creations are replicated to every key they
    could match. Since creations are stored once per salt, the default salt count grows only with the
    square root of the core count. Checkpointed state contains these keys, so ``within`` must not change
    for an output folder, and the salt count and bucket size are persisted there on the first run.
    """
    events = decode_records(records, [*PAGE_KEY, "type", "user", "timestamp"])
    events = with_exchange_reuse(
        filter_valid_timestamps(
            filter_not_null(filter_saves(events), *PAGE_KEY, "user")
        )
    )
    build_join = partial(
        _join_followups,
        events,
        within,
        *_join_layout(Folder(records.sparkSession, path), spread),
    )
    job = with_lateness_limit(
        build_join, lateness, path, partial(archive_sink, file_format="parquet")
    )
    return job.with_settings({**WRITE_HEAVY_STATE, **SKIP_NO_DATA_BATCHES_CONF})


def _join_layout(job_folder: Folder, spread: int | None) -> tuple[int, int]:
    """Return the salt count and time bucket size (in multiples of ``within``), persisting them on the first run."""
    layout_folder = job_folder / "_lanes"
    if not layout_folder.numbered("count"):
        num_cores = job_folder.spark.sparkContext.defaultParallelism
        (layout_folder / f"spans={PERIOD_IN_SPANS}").create()
        (layout_folder / f"count={spread or max(MIN_LANES, isqrt(num_cores))}").create()
    (num_salts,) = layout_folder.numbered("count")
    return num_salts, max(
        layout_folder.numbered("spans"), default=LEGACY_PERIOD_IN_SPANS
    )


def _join_followups(
    events: DataFrame, within: int, spread: int, spans: int, lateness: int
) -> DataFrame:
    def time_bucket(offset_seconds: int = 0) -> Column:
        """Return the time bucket index, staggered by salt to avoid state size spikes at bucket boundaries."""
        bucket_seconds = within * spans
        return int_div(
            col("timestamp")
            + offset_seconds
            + int_div(col("lane") * bucket_seconds, spread),
            bucket_seconds,
        )

    creations = (
        _distinct_saves(events, "new", lateness)
        .withColumn("lane", explode(sequence(lit(0), lit(spread - 1))))
        .withColumn("period", explode(sequence(time_bucket(), time_bucket(within))))
        .alias("creation")
    )
    edits = (
        _distinct_saves(events, "edit", lateness)
        .withColumn("lane", pmod(F.hash("user", "timestamp"), lit(spread)))
        .withColumn("period", time_bucket())
        .alias("edit")
    )
    return creations.join(edits, _followup_join_condition(within)).select(
        "creation.server_name",
        "creation.title",
        col("creation.user").alias("creator"),
        timestamp_seconds("creation.timestamp").alias("created_at"),
        col("edit.user").alias("editor"),
        timestamp_seconds("edit.timestamp").alias("edited_at"),
    )


def _distinct_saves(events: DataFrame, change_type: str, lateness: int) -> DataFrame:
    # Shift event time forward one second: the initial watermark is the epoch and would drop events at timestamp 0.
    timestamped = filter_by_type(events, change_type).withColumn(
        "clock", timestamp_seconds(col("timestamp") + 1)
    )
    return deduplicate_events(
        timestamped.withWatermark("clock", interval_string(lateness)),
        [*PAGE_KEY, "user", "timestamp", "clock"],
    )


def _followup_join_condition(within: int) -> Column:
    creation_time = col("creation.clock")
    return all_of(
        [
            *(
                col(f"creation.{key}") == col(f"edit.{key}")
                for key in (*PAGE_KEY, "period", "lane")
            ),
            col("creation.user") != col("edit.user"),
            col("edit.clock").between(
                creation_time,
                creation_time + expr(f"INTERVAL {interval_string(within)}"),
            ),
        ]
    )
