"""Operational queries for monitoring topic load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics import capacity
from changetide.plans import sql
from changetide.sources.tables import Tables


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and bytes per partition and ten-minute window, to find the partition most likely to lag.

    ``load`` is relative to the mean across all of the topic's partitions, including idle ones:
    1 is an even share and 2 is twice that.
    """
    return capacity.partition_load(Tables(spark, data_dir).topic())


TOPIC_PARTITION_LOAD_SQL = f"""
    SELECT *, records * count(DISTINCT ["partition"]) OVER (PARTITION BY topic)
                      / sum(records) OVER (PARTITION BY topic, window_start) AS load
    FROM (
        SELECT topic, {sql.to_timestamp(sql.period_start(600, "arrived"))} AS window_start, "partition", count(*) AS records,
               coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
        FROM {sql.TOPIC_PAYLOADS} GROUP BY ALL
    )
"""


def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages in which the topic received no records for more than a minute.

    These gaps explain dips in every report. ``delayed_events`` counts events that occurred during
    the outage but were still delivered. A low or zero count means that the relay resumed without
    backfilling.
    """
    return capacity.topic_outages(Tables(spark, data_dir).topic())


TOPIC_OUTAGES_SQL = f"""
    WITH events AS (SELECT topic, arrived, "timestamp" FROM {sql.TOPIC_EVENTS}), pauses AS (
        SELECT topic, lag(arrived) OVER (PARTITION BY topic ORDER BY arrived) AS since, arrived AS resumed
        FROM events QUALIFY resumed - since > 60
    )
    SELECT topic, {sql.to_timestamp("since")} AS quiet_since, {sql.to_timestamp("resumed")} AS resumed_at,
           resumed - since AS seconds, (
               SELECT count(*) FROM events
               WHERE events.topic = pauses.topic AND {sql.HAS_VALID_TIMESTAMP} AND "timestamp" > since AND "timestamp" < resumed
           ) AS delayed_events
    FROM pauses
"""


def save_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number of events emitted per save on each server.

    A save that changes categories emits an event for each category. Reports count all of these, so
    ``events_per_save`` is the factor by which a server's event counts overstate its edit activity.
    """
    return capacity.save_fan_out(Tables(spark, data_dir).archive())


SAVE_FAN_OUT_SQL = f"""
    SELECT server_name, count(*) AS saves, sum(sent)::BIGINT AS events, avg(sent) AS events_per_save,
           max(sent) AS most_events
    FROM (
        SELECT server_name, count(DISTINCT meta.id) AS sent FROM wiki_changes
        WHERE server_name IS NOT NULL AND meta.request_id IS NOT NULL AND meta.id IS NOT NULL
        GROUP BY server_name, meta.request_id HAVING count(*) FILTER ({sql.IS_SAVE}) > 0
    )
    GROUP BY server_name
"""
