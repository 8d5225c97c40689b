"""Editor profiles, edit rates and retention. Each report takes a DataFrame of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from changetide.functions.clock import HOUR, MINUTE, floor_to
from changetide.functions.columns import int_div, to_decimal
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_saves,
    filter_valid_timestamps,
)
from changetide.operators.joins import null_safe_join
from changetide.operators.percentiles import cumulative_histogram, percentile
from changetide.operators.sequences import with_distinct_sequence_columns, lag_struct
from changetide.operators.timelines import with_trailing_aggregates

SERVERS_PER_BLOCK = 32


def editor_profiles(events: DataFrame, max_gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Build one profile per user, including bots, with event counts, home server and session statistics.

    Gaps are measured between consecutive distinct timestamps; one above ``max_gap_seconds`` ends a session.
    """
    events = filter_valid_timestamps(filter_not_null(events, "user"))
    profiles = _compute_volume_stats(events).join(
        _compute_session_stats(events, max_gap_seconds), "user", "left"
    )
    return profiles.fillna({"sessions": 1, "active_seconds": 0})


def fast_unflagged_editors(
    events: DataFrame, min_rate: int = 10, window_seconds: int = MINUTE
) -> DataFrame:
    """Find users without the bot flag who save at least ``min_rate`` times within ``window_seconds``."""
    per_second = (
        filter_valid_timestamps(
            filter_not_null(humans(filter_saves(events)), "user", "meta.id")
        )
        .groupBy("user", "timestamp")
        .agg(countDistinct("meta.id").alias("edits"))
    )
    return (
        with_trailing_aggregates(
            per_second, ["user"], "timestamp", window_seconds, {"rate": F.sum("edits")}
        )
        .groupBy("user")
        .agg(
            F.sum("edits").alias("edits"),
            F.max("rate").alias("peak_rate"),
            timestamp_seconds(
                min_by("timestamp", struct(-col("rate"), "timestamp"))
            ).alias("peak_at"),
        )
        .filter(col("peak_rate") >= min_rate)
    )


def editor_retention(events: DataFrame) -> DataFrame:
    """Compute hourly retention for cohorts of human users, grouped by the hour of their first event."""
    active_hours = (
        filter_valid_timestamps(filter_not_null(humans(events), "user"))
        .select("user", floor_to(HOUR).alias("hour"))
        .distinct()
    )
    # Every user is active in their first hour, so a cohort's maximum active count equals its size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
    return (
        active_hours.withColumn(
            "cohort", F.min("hour").over(Window.partitionBy("user"))
        )
        .groupBy("cohort", "hour")
        .agg(count("*").alias("active_users"))
        .select(
            timestamp_seconds("cohort").alias("cohort_hour"),
            int_div(col("hour") - col("cohort"), HOUR).cast("int").alias("hours_later"),
            cohort_size.alias("cohort_size"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
        )
    )


def editor_concentration(events: DataFrame) -> DataFrame:
    """Measure how concentrated human activity is on each server.

    Reports the top editor's share, the number of editors covering half of the events, and the Gini
    coefficient. Users are bucketed by event count. T events produce at most sqrt(2T) buckets, so
    the window sort stays small even on the largest server.
    """
    histogram = (
        filter_not_null(humans(events), "server_name", "user")
        .groupBy("server_name", "user")
        .agg(count("*").alias("each"))
        .groupBy("server_name", "each")
        .agg(count("*").alias("users"), F.sum("each").alias("events"))
    )
    server_window = Window.partitionBy("server_name")
    descending_window = server_window.orderBy(desc("each"))
    running_totals = histogram.withColumns(
        {
            "users_so_far": F.sum("users").over(descending_window),
            "events_so_far": F.sum("events").over(descending_window),
            "all_events": F.sum("events").over(server_window),
        }
    )
    scaled_excess = 2 * col("events_so_far") - col("all_events")
    editors_for_half = when(
        scaled_excess >= 0,
        col("users_so_far") - int_div(scaled_excess, 2 * col("each")),
    )
    pairwise_diffs = to_decimal("users") * (
        col("events_so_far") - col("users_so_far") * col("each")
    )
    return running_totals.groupBy("server_name").agg(
        F.sum("users").alias("editors"),
        F.sum("events").alias("events"),
        (F.max("each") / F.sum("events")).alias("top_share"),
        max_by(editors_for_half, when(scaled_excess >= 0, col("each"))).alias(
            "editors_for_half"
        ),
        (F.sum(pairwise_diffs).cast("double") / F.sum("users") / F.sum("events")).alias(
            "gini"
        ),
    )


def server_editor_overlap(events: DataFrame) -> DataFrame:
    """Count shared human editors for each pair of servers with at least one in common.

    To limit skew, an editor's servers are hashed into blocks of about ``SERVERS_PER_BLOCK`` and each
    block pair gets its own join key, so no row or task holds all servers of a widely active editor.
    Editors with the same block pair are aggregated into one weighted row before the servers are paired.
    """
    memberships = (
        filter_not_null(humans(events), "server_name", "user")
        .select("server_name", "user")
        .distinct()
    )
    editor_counts = memberships.groupBy("server_name").count()
    overlap_counts = (
        _build_server_block_pairs(memberships)
        .groupBy("servers", "others", "is_same")
        .agg(count("*").alias("editors"))
        .withColumn("one", explode("servers"))
        .withColumn("other", explode("others"))
        .filter(~col("is_same") | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("server_a"),
            greatest("one", "other").alias("server_b"),
        )
        .agg(F.sum("editors").alias("shared"))
    )
    jaccard = col("shared") / (col("editors_a") + col("editors_b") - col("shared"))
    return (
        overlap_counts.join(editor_counts.toDF("server_a", "editors_a"), "server_a")
        .join(editor_counts.toDF("server_b", "editors_b"), "server_b")
        .select(
            "server_a",
            "server_b",
            "editors_a",
            "editors_b",
            "shared",
            jaccard.alias("jaccard"),
        )
    )


def _build_server_block_pairs(memberships: DataFrame) -> DataFrame:
    """Return ``(servers, others, is_same)`` for each block pair of a multi-server editor, including self-pairs."""
    server_counts = memberships.groupBy("user").count().filter(col("count") > 1)
    blocks = (
        null_safe_join(
            memberships,
            server_counts.select(
                "user", ceil(col("count") / SERVERS_PER_BLOCK).alias("of")
            ),
            ["user"],
        )
        .groupBy("user", "of", pmod(xxhash64("server_name"), col("of")).alias("block"))
        .agg(sort_array(collect_list("server_name")).alias("servers"))
    )
    column_index = explode(sequence("block", col("of") - 1))
    row_index = explode(sequence(lit(0), "block"))
    left_blocks = blocks.select(
        "user", col("block").alias("row"), column_index.alias("column"), "servers"
    )
    right_blocks = blocks.select("user", row_index, "block", "servers").toDF(
        "user", "row", "column", "others"
    )
    is_same_block = (col("row") == col("column")).alias("is_same")
    return left_blocks.join(
        right_blocks.hint("merge"), ["user", "row", "column"]
    ).select("servers", "others", is_same_block)


def _compute_volume_stats(events: DataFrame) -> DataFrame:
    per_server = events.groupBy("user", "server_name").agg(
        count("*").alias("events"),
        count_if("bot").alias("bot_events"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    server_sort_key = when(
        col("server_name").isNotNull(), struct(-col("events"), "server_name")
    )
    return per_server.groupBy("user").agg(
        F.sum("events").alias("events"),
        F.sum("bot_events").alias("bot_events"),
        count("server_name").alias("servers"),
        F.min(server_sort_key).server_name.alias("home_server"),
        timestamp_seconds(F.min("first")).alias("first_seen"),
        timestamp_seconds(F.max("last")).alias("last_seen"),
    )


def _compute_session_stats(events: DataFrame, max_gap_seconds: int) -> DataFrame:
    timestamps = events.select("user", "timestamp")
    lagged = with_distinct_sequence_columns(
        timestamps, ["user"], ["timestamp"], {"before": lag_struct("timestamp")}
    )
    # A user's gaps sum to less than 130 years, so there are fewer than 100,000 distinct values.
    gap = col("timestamp") - col("before.timestamp")
    gap_histogram = cumulative_histogram(
        lagged.filter(col("before").isNotNull()), ["user"], gap, few_values=True
    )
    ends_session = col("value") > max_gap_seconds
    return gap_histogram.groupBy("user").agg(
        (F.sum(when(ends_session, col("rows_at")).otherwise(0)) + 1).alias("sessions"),
        F.sum(when(ends_session, 0).otherwise(col("value") * col("rows_at"))).alias(
            "active_seconds"
        ),
        percentile(50).alias("median_pause"),
    )
