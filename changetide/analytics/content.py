"""Page activity and size change reports, computed from DataFrames of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    hll_union_agg,
    lit,
    percentile_approx,
    timestamp_seconds,
    when,
)

from changetide.analytics.reports import SIZE_SLIDE, SIZE_WINDOW
from changetide.functions.clock import HOUR, event_date, floor_to, period_start
from changetide.functions.columns import to_decimal
from changetide.functions.events import length_delta
from changetide.functions.sketches import distinct_estimate, distinct_sketch
from changetide.operators.aggregates import time_window
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_by_type,
    filter_saves,
    filter_valid_timestamps,
    with_event_time,
)
from changetide.operators.percentiles import (
    at_least_percentile,
    at_most_percentile,
    cumulative_histogram,
    percentile,
)
from changetide.operators.ranking import top_per_key
from changetide.schema import PAGE_KEY


def top_pages_per_server(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most edited pages per server, breaking ties by editor count and then by title."""
    saves_by_page = filter_not_null(filter_saves(events), *PAGE_KEY).groupBy(*PAGE_KEY)
    page_stats = saves_by_page.agg(
        count("*").alias("edits"), countDistinct("user").alias("editors")
    )
    top_pages = top_per_key(
        page_stats, ["server_name"], [desc("edits"), desc("editors"), "title"], top_n
    )
    return top_pages.select("server_name", "place", "title", "edits", "editors")


def trending_pages(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's pages with the largest hour-over-hour increase in distinct human editors."""
    human_saves = filter_valid_timestamps(
        filter_not_null(humans(filter_saves(events)), *PAGE_KEY, "user")
    )
    hourly_editors = human_saves.select(
        *PAGE_KEY, "user", floor_to(HOUR).alias("hour")
    ).distinct()
    # Emit each row for its own hour and as the next hour's baseline to avoid a self-join.
    editor_gains = (
        hourly_editors.withColumn("later", explode(lit([0, HOUR])))
        .groupBy(
            timestamp_seconds(col("hour") + col("later")).alias("hour_start"), *PAGE_KEY
        )
        .agg(
            count_if(col("later") == 0).alias("editors"),
            count_if(col("later") > 0).alias("editors_before"),
        )
        .withColumn("gain", col("editors") - col("editors_before"))
        .filter(col("gain") > 0)
    )
    top_pages = top_per_key(
        editor_gains, ["hour_start"], [desc("gain"), *PAGE_KEY], top_n
    )
    return top_pages.select(
        "hour_start", "place", *PAGE_KEY, "editors", "editors_before", "gain"
    )


def content_growth(events: DataFrame) -> DataFrame:
    """Count pages created and bytes added and removed per day, server and namespace."""
    is_new = col("type") == "new"
    size_delta = when(is_new, col("length.new")).otherwise(length_delta())
    return (
        filter_valid_timestamps(filter_saves(events))
        .groupBy(event_date().alias("event_date"), "server_name", "namespace")
        .agg(
            count_if(is_new).alias("pages_created"),
            count_if(~is_new).alias("edits"),
            count_if(size_delta.isNull()).alias("unknown_size"),
            F.sum(greatest(size_delta, lit(0))).alias("bytes_added"),
            F.sum(greatest(-size_delta, lit(0))).alias("bytes_removed"),
        )
        .withColumn("net_bytes", col("bytes_added") - col("bytes_removed"))
    )


def edit_size_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles and the p5-p95 trimmed mean of size changes per server and bot flag."""
    group_keys = ["server_name", "bot"]
    in_range_count = when(
        at_least_percentile(5) & at_most_percentile(95), col("rows_at")
    )
    return (
        cumulative_histogram(
            _filter_edits_with_length(events), group_keys, length_delta()
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_at").alias("edits"),
            *(percentile(percent).alias(f"p{percent:02}") for percent in (5, 50, 95)),
            (
                F.sum(to_decimal("value") * in_range_count).cast("double")
                / F.sum(in_range_count)
            ).alias("trimmed_mean"),
        )
    )


def edit_size_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate size change quantiles per sliding window, with a relative rank error of at most ``1 / accuracy``."""
    percents = (10, 50, 90, 99)
    quantiles = percentile_approx(
        length_delta(), [percent / 100 for percent in percents], accuracy
    )
    return (
        with_event_time(filter_valid_timestamps(_filter_edits_with_length(events)))
        .groupBy(time_window(SIZE_WINDOW, SIZE_SLIDE))
        .agg(count("*").alias("edits"), quantiles.alias("quantiles"))
        .select(
            col("window.start").alias("window_start"),
            "edits",
            *(
                col("quantiles")[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def page_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a bounded-size HyperLogLog sketch of distinct pages per server and hour."""
    return (
        filter_valid_timestamps(filter_not_null(events, *PAGE_KEY))
        .groupBy("server_name", period_start(HOUR).alias("hour_start"))
        .agg(count("*").alias("events"), distinct_sketch(*PAGE_KEY).alias("sketch"))
    )


def distinct_pages_rollup(sketches: DataFrame) -> DataFrame:
    """Merge ``page_sketches`` output to estimate distinct pages per server-hour, per server, per hour and overall."""
    scope = lit(["server_hour", "server", "hour", "all"])[grouping_id().cast("int")]
    return (
        sketches.cube("server_name", "hour_start")
        .agg(
            scope.alias("scope"),
            F.sum("events").alias("events"),
            distinct_estimate(hll_union_agg("sketch")).alias("pages"),
        )
        .select("scope", "server_name", "hour_start", "events", "pages")
    )


def _filter_edits_with_length(events: DataFrame) -> DataFrame:
    return filter_not_null(filter_by_type(events, "edit"), "length.old", "length.new")
