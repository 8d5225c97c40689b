"""Patrol backlog, latency and review sampling reports. Each function takes a DataFrame of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from changetide.functions.clock import sent_at
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_saves,
    filter_valid_timestamps,
)
from changetide.operators.percentiles import cumulative_histogram, percentile
from changetide.operators.ranking import top_per_key


def patrol_backlog(events: DataFrame) -> DataFrame:
    """Return the count and oldest timestamp of unpatrolled changes for each server that uses patrolling.

    Events are re-sent once patrolled, so a change counts as patrolled if any of its copies is.
    """
    changes = (
        filter_valid_timestamps(
            filter_not_null(filter_saves(events), "server_name", "meta.id", "patrolled")
        )
        .groupBy("server_name", "meta.id")
        .agg(
            (~bool_or("patrolled")).alias("is_waiting"),
            F.min("timestamp").alias("made"),
        )
    )
    return changes.groupBy("server_name").agg(
        count("*").alias("changes"),
        count_if("is_waiting").alias("waiting"),
        (count_if("is_waiting") / count("*")).alias("waiting_share"),
        timestamp_seconds(F.min(when(col("is_waiting"), col("made")))).alias(
            "oldest_waiting"
        ),
    )


def patrol_delay(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of patrol delay per server.

    The delay is the number of seconds from a change's first unpatrolled send to its first patrolled send.
    """
    is_patrolled = col("patrolled")
    delays = (
        filter_not_null(filter_saves(events), "server_name", "meta.id", "patrolled")
        .groupBy("server_name", "meta.id")
        .agg(
            (
                F.min(when(is_patrolled, sent_at()))
                - F.min(when(~is_patrolled, sent_at()))
            ).alias("wait")
        )
        .filter(col("wait") >= 0)
    )
    return (
        cumulative_histogram(delays, ["server_name"], col("wait"))
        .groupBy("server_name")
        .agg(
            F.sum("rows_at").alias("patrols"),
            *(percentile(percent).alias(f"wait_p{percent}") for percent in (50, 90)),
            F.max("value").alias("wait_max"),
        )
    )


def review_sample(events: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a uniform sample of human saves per server, with weights for scaling up to the population.

    Distinct event ids are ranked by a seeded hash, so row order and duplicates do not affect the sample.
    """
    human_saves = filter_not_null(
        humans(filter_saves(events)), "server_name", "meta.id"
    )
    event_ids = human_saves.select(
        "server_name", col("meta.id").alias("event_id")
    ).distinct()
    population_sizes = event_ids.groupBy("server_name").agg(
        count("*").alias("population")
    )
    weight = col("population") / least("population", lit(sample_size))
    return (
        top_per_key(
            event_ids,
            ["server_name"],
            [xxhash64(lit(seed), *event_ids.columns), "event_id"],
            sample_size,
            "draw",
        )
        .join(population_sizes, "server_name")
        .select("server_name", "draw", "event_id", "population", weight.alias("weight"))
    )
