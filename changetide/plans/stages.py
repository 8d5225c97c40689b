"""Individual stages of the relay and the standard reports.

Use these to inspect intermediate output when debugging a result. Transport stages read the feed
and the topic; report stages read the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changetide.analytics.reports import SIZE_SLIDE, SIZE_WINDOW, get_standard_reports
from changetide.functions.clock import MINUTE
from changetide.operators import aggregates, codec, events
from changetide.plans import sql
from changetide.schema import POSITION_COLUMNS
from changetide.sources.tables import SERVER_SUFFIX, Tables
from changetide.storage.scratch import materialize


def sse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into SSE frames, including comments and pings."""
    with Tables(spark, data_dir).feed() as captures:
        return materialize(
            codec.parse_sse_frames(captures, ["capture_id"]).drop("frame_no"), "frames"
        )


SSE_FRAMES_SQL = (
    f"SELECT capture_id, data, event_type, frame_id, finished FROM {sql.FEED_FRAMES}"
)


def filter_nonempty_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep frames with a non-empty payload."""
    with Tables(spark, data_dir).feed() as captures:
        return materialize(codec.extract_feed_payloads(captures), "payloads")


FILTER_NONEMPTY_PAYLOAD_SQL = f"SELECT * FROM {sql.FEED_PAYLOADS}"


def encode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize payloads into the envelopes that the relay would publish."""
    return codec.encode_envelope(filter_nonempty_payload(spark, data_dir))


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload from each topic record's envelope."""
    return codec.decode_envelope(Tables(spark, data_dir).topic(), POSITION_COLUMNS)


DECODE_ENVELOPE_SQL = (
    f'SELECT "partition", "offset", data, event_type FROM {sql.TOPIC_PAYLOADS}'
)


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into typed event columns."""
    return codec.decode_changes(decode_envelope(spark, data_dir), keep=POSITION_COLUMNS)


DECODE_CHANGES_SQL = (
    f'SELECT "partition", "offset", {sql.EVENT_SELECT_LIST} FROM {sql.TOPIC_EVENTS}'
)


def filter_humans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events whose bot flag is false."""
    return events.humans(Tables(spark, data_dir).archive())


FILTER_HUMANS_SQL = "SELECT * FROM wiki_changes WHERE bot = false"


def filter_server_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events whose server name ends with the encyclopedia suffix."""
    tables = Tables(spark, data_dir)
    return events.filter_by_server_suffix(tables.archive(), tables.server_suffix)


FILTER_SERVER_SUFFIX_SQL = (
    f"SELECT * FROM wiki_changes WHERE ends_with(server_name, '{SERVER_SUFFIX}')"
)


def filter_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events with a non-null user."""
    return events.filter_not_null(Tables(spark, data_dir).archive(), "user")


FILTER_KNOWN_USERS_SQL = 'SELECT * FROM wiki_changes WHERE "user" IS NOT NULL'


def filter_change_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep edit events, excluding page creations."""
    return events.filter_by_type(Tables(spark, data_dir).archive(), "edit")


FILTER_CHANGE_TYPE_SQL = "SELECT * FROM wiki_changes WHERE type = 'edit'"


def filter_has_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events with a non-null ``length`` struct, even if both of its fields are null."""
    return events.filter_not_null(Tables(spark, data_dir).archive(), "length")


FILTER_HAS_LENGTH_SQL = "SELECT * FROM wiki_changes WHERE length IS NOT NULL"


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all filters of the ``edits_per_minute`` report."""
    return events.filter_valid_timestamps(
        events.humans(filter_server_suffix(spark, data_dir))
    )


FILTER_CONJUNCTION_SQL = (
    f"SELECT * FROM wiki_changes WHERE {sql.IS_HUMAN_ENCYCLOPEDIA_EVENT}"
)


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``event_time`` column used for windowing."""
    return events.with_event_time(Tables(spark, data_dir).archive())


WITH_EVENT_TIME_SQL = f"SELECT *, {sql.EVENT_TIME} AS event_time FROM wiki_changes"


def with_length_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's length change as ``delta_length``."""
    return events.with_length_delta(Tables(spark, data_dir).archive())


WITH_LENGTH_DELTA_SQL = (
    f"SELECT *, {sql.LENGTH_DELTA} AS delta_length FROM wiki_changes"
)


def _assign_windows_sql(size: int, slide: int) -> str:
    return f"""
        SELECT {sql.to_timestamp("start")} AS window_start, {sql.to_timestamp(f"start + {size}")} AS window_end,
               meta.id AS event_id, "timestamp"
        FROM (SELECT *, {sql.window_starts(size, slide)} AS start FROM wiki_changes WHERE {sql.HAS_VALID_TIMESTAMP})
    """


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event with a valid timestamp to a one-minute tumbling window."""
    return _assign_windows(spark, data_dir, MINUTE, MINUTE)


TUMBLING_WINDOW_SQL = _assign_windows_sql(60, 60)


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event with a valid timestamp to its four sliding windows, one row per window."""
    return _assign_windows(spark, data_dir, SIZE_WINDOW, SIZE_SLIDE)


SLIDING_WINDOW_SQL = _assign_windows_sql(120, 30)


def count_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all archived events per server."""
    return aggregates.count_by(Tables(spark, data_dir).archive(), "server_name")


COUNT_BY_SERVER_SQL = sql.server_counts("wiki_changes")


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all archived events per change type, including bot events."""
    return aggregates.count_by(Tables(spark, data_dir).archive(), "type")


COUNT_BY_TYPE_SQL = "SELECT type, count(*) AS count FROM wiki_changes GROUP BY ALL"


def count_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived human changes per minute on encyclopedia servers."""
    return _build_report(spark, data_dir, "edits_per_minute")


COUNT_BY_WINDOW_SQL = sql.edits_per_minute("wiki_changes")


def count_by_window_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events per human user and minute, without sorting."""
    return _build_report(spark, data_dir, "user_counts_per_minute")


COUNT_BY_WINDOW_KEY_SQL = sql.user_counts_per_minute("wiki_changes")


def avg_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average length change of archived edits per sliding window."""
    return _build_report(spark, data_dir, "avg_edit_length_change")


AVG_BY_WINDOW_SQL = sql.avg_edit_length_change("wiki_changes")


def sort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the archive's server counts in the order used by report snapshots."""
    return count_by_server(spark, data_dir).orderBy(
        *get_standard_reports()["server_counts"].order()
    )


SORT_TOTALS_SQL = COUNT_BY_SERVER_SQL


def sort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the archive's counts per user and minute in descending order across all minutes."""
    return count_by_window_key(spark, data_dir).orderBy(
        *get_standard_reports()["user_counts_per_minute"].order()
    )


SORT_ACTIVITY_SQL = COUNT_BY_WINDOW_KEY_SQL


def _assign_windows(
    spark: SparkSession, data_dir: str, size: int, slide: int
) -> DataFrame:
    window = aggregates.time_window(size, slide)
    event_id = col("meta.id").alias("event_id")
    return aggregates.with_window_bounds(
        with_event_time(spark, data_dir).select(window, event_id, "timestamp")
    )


def _build_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return get_standard_reports(tables.server_suffix)[name].build(tables.archive())
