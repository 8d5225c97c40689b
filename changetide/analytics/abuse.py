"""Cross-wiki abuse detection reports. Each function takes a DataFrame of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    countDistinct,
    min_by,
    struct,
    trim,
)

from changetide.functions.clock import MINUTE
from changetide.operators.aggregates import aggregate_by_window, time_window
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_saves,
    filter_valid_timestamps,
    with_event_time,
)
from changetide.operators.joins import null_safe_join
from changetide.storage.scratch import materialize


def cross_wiki_sprees(
    events: DataFrame,
    min_servers: int = 4,
    window_seconds: int = 10 * MINUTE,
    slide_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Find non-bot users who save on at least ``min_servers`` servers in a sliding window, with their peak window."""
    human_saves = with_event_time(
        filter_valid_timestamps(
            filter_not_null(humans(filter_saves(events)), "user", "server_name")
        )
    )
    aggregations = [countDistinct("server_name").alias("servers")]
    return (
        aggregate_by_window(
            human_saves,
            time_window(window_seconds, slide_seconds),
            aggregations,
            ["user"],
        )
        .filter(col("servers") >= min_servers)
        .groupBy("user")
        .agg(
            count("*").alias("windows"),
            F.max("servers").alias("peak_servers"),
            min_by("window_start", struct(-col("servers"), "window_start")).alias(
                "peak_start"
            ),
        )
    )


def lookalike_accounts(events: DataFrame) -> DataFrame:
    """Find accounts whose name differs from a more active one's only in case, surrounding spaces or Unicode form.

    Each account is matched only to the most active variant of its name, so the output grows
    linearly with the number of variants.
    """
    accounts = materialize(
        filter_not_null(events, "user").groupBy("user").agg(count("*").alias("events")),
        "accounts",
    )
    accounts = accounts.withColumn("looks", collate(trim("user"), "UNICODE_CI"))
    most_active = min_by(struct("user", "events"), struct(-col("events"), "user"))
    originals = accounts.groupBy("looks").agg(
        most_active.alias("original"), count("*").alias("spellings")
    )
    return (
        null_safe_join(accounts, originals.filter(col("spellings") > 1), ["looks"])
        .filter(col("user") != col("original.user"))
        .select("user", "events", "original.*")
        .toDF("user", "events", "resembles", "resembled_events")
    )
