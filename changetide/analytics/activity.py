"""Activity metrics by server, user and time. Each function takes a DataFrame of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    countDistinct,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_element_at,
    when,
)

from changetide.functions.clock import HOUR, MINUTE, floor_to, period_start
from changetide.functions.columns import to_decimal
from changetide.functions.events import hashtags, is_human
from changetide.operators.events import filter_not_null, humans, filter_valid_timestamps
from changetide.operators.ranking import top_per_key

# Cap the number of per-partition frequent-item summaries, because a single task merges them all.
MAX_SUMMARIES = 4096


def activity_rollup(events: DataFrame) -> DataFrame:
    """Roll up bot and human event counts from hour, server and type (``level`` 3) to the grand total (0)."""
    dimensions = ["hour_start", "server_name", "type"]
    count_exprs = {
        "events": F.count("*"),
        "bot_events": count_if("bot"),
        "human_events": count_if(is_human()),
    }
    # Pre-aggregate by user so the rollup's 4x row expansion is not applied to the raw events.
    per_user = (
        filter_valid_timestamps(events)
        .withColumn("hour_start", period_start(HOUR))
        .groupBy(*dimensions, "user")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        per_user.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            *(F.sum(name).alias(name) for name in count_exprs),
            countDistinct("user").alias("users"),
        )
        .select("level", *dimensions, *count_exprs, "users")
    )


def top_users_per_minute(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most active human users per minute, with their share of that minute's human events."""
    human_events = filter_valid_timestamps(
        filter_not_null(humans(events), "user")
    ).withColumn("window_start", period_start(MINUTE))
    per_user = human_events.groupBy("window_start", "user").agg(
        F.count("*").alias("activity_count")
    )
    per_minute = human_events.groupBy("window_start").agg(
        F.count("*").alias("minute_events")
    )
    share = col("activity_count") / col("minute_events")
    return (
        top_per_key(per_user, ["window_start"], [desc("activity_count"), "user"], top_n)
        .join(per_minute, "window_start")
        .select("window_start", "place", "user", "activity_count", share.alias("share"))
    )


def edit_rate_series(events: DataFrame, smoothing_minutes: int = 5) -> DataFrame:
    """Count human events per server and minute, with a moving average and running total.

    Missing minutes are zero-filled within each active hour.
    """
    counts_by_hour = (
        _count_human_events_per_minute(events)
        .groupBy("server_name", floor_to(HOUR, "minute").alias("hour"))
        .agg(map_from_entries(collect_list(struct("minute", "events"))).alias("counts"))
    )
    minutes_in_hour = explode(
        sequence("hour", col("hour") + HOUR - MINUTE, lit(MINUTE))
    )
    cumulative_window = Window.partitionBy("server_name").orderBy("minute")
    trailing_window = cumulative_window.rangeBetween(
        -(smoothing_minutes - 1) * MINUTE, 0
    )
    return (
        counts_by_hour.withColumn("minute", minutes_in_hour)
        .withColumn("events", coalesce(try_element_at("counts", "minute"), lit(0)))
        .select(
            "server_name",
            timestamp_seconds("minute").alias("minute_start"),
            "events",
            (F.sum("events").over(trailing_window) / smoothing_minutes).alias(
                "moving_avg"
            ),
            F.sum("events").over(cumulative_window).alias("running_total"),
        )
    )


def edit_rate_spikes(
    events: DataFrame,
    baseline_minutes: int = 30,
    z_threshold: int = 3,
    min_events: int = 5,
) -> DataFrame:
    """Find minutes in which the z-score of a server's human event count exceeds ``z_threshold``.

    The baseline is the preceding ``baseline_minutes``. The inequality is multiplied by
    ``baseline_minutes`` and squared so that it can be evaluated in exact integer arithmetic.
    """
    baseline_window = (
        Window.partitionBy("server_name")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes * MINUTE, -MINUTE)
    )
    count = to_decimal("events")
    total = col("total")
    sum_squares = col("squares")
    scaled_deviation = count * baseline_minutes - total
    scaled_variance = sum_squares * baseline_minutes - total * total
    return (
        _count_human_events_per_minute(events)
        .withColumn("total", coalesce(F.sum(count).over(baseline_window), lit(0)))
        .withColumn(
            "squares", coalesce(F.sum(count * count).over(baseline_window), lit(0))
        )
        .filter(
            (count >= min_events)
            & (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "server_name",
            timestamp_seconds("minute").alias("minute_start"),
            "events",
            (total.cast("double") / baseline_minutes).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_minutes).alias("baseline_sd"),
        )
    )


def comment_hashtags(events: DataFrame) -> DataFrame:
    """Count events, users and servers per comment hashtag. Campaigns and tools use hashtags to mark their changes."""
    tagged_events = events.filter(col("comment").contains("#")).withColumn(
        "tag", explode(hashtags())
    )
    return tagged_events.groupBy("tag").agg(
        F.count("*").alias("events"),
        count_if("bot").alias("bot_events"),
        countDistinct("user").alias("users"),
        countDistinct("server_name").alias("servers"),
    )


def heavy_users(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: users with at least ``min_share`` of the events that have a non-null user.

    A Misra-Gries summary finds the candidates regardless of row order, using ``2 / min_share``
    counters instead of one per user. A second pass computes exact counts for those candidates only.
    """
    users = filter_not_null(events, "user").select("user")
    candidates = (
        users.coalesce(MAX_SUMMARIES).freqItems(["user"], min_share / 2).first()[0]
    )
    counts = users.groupBy(
        when(col("user").isin(candidates), col("user")).alias("user")
    ).count()
    return (
        counts.agg(
            collect_list(struct("user", "count")).alias("users"),
            F.sum("count").alias("total_events"),
        )
        .select(inline("users").alias("user", "events"), "total_events")
        .filter(
            col("user").isNotNull() & (col("events") / col("total_events") >= min_share)
        )
    )


def _count_human_events_per_minute(events: DataFrame) -> DataFrame:
    """Count human events per server and minute. Rows per server are bounded by the time range, not event volume."""
    human_events = filter_valid_timestamps(
        filter_not_null(humans(events), "server_name")
    )
    return human_events.groupBy("server_name", floor_to(MINUTE).alias("minute")).agg(
        F.count("*").alias("events")
    )
