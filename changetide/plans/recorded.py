"""Jobs over JSON Lines recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics.acceptance import check_results
from changetide.analytics.profiling import infer_schema
from changetide.analytics.reports import get_standard_reports
from changetide.consumer import consume
from changetide.maintenance.backfill import RecordedArchive
from changetide.operators.codec import extract_line_payloads
from changetide.plans import sql
from changetide.schema import EVENT_COLUMNS, leaf_fields
from changetide.sources.tables import Tables
from changetide.storage.scratch import scratch_path


def server_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded events per server, sorted by count descending.

    Includes bots and duplicates. Blank lines are skipped, and other unparseable lines are counted
    under a null server.
    """
    return _run_report(spark, data_dir, "server_counts")


SERVER_COUNTS_SQL = sql.server_counts(sql.RECORDED_EVENTS)


def edits_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded human changes per minute on encyclopedia servers.

    Includes all change types, not only edits. Minutes with no changes are omitted.
    """
    return _run_report(spark, data_dir, "edits_per_minute")


EDITS_PER_MINUTE_SQL = sql.edits_per_minute(sql.RECORDED_EVENTS)


def edits_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded human events per change type, sorted by count descending.

    Unknown and null types each get their own row.
    """
    return _run_report(spark, data_dir, "edits_by_type")


EDITS_BY_TYPE_SQL = sql.edits_by_type(sql.RECORDED_EVENTS)


def user_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded events per human user and minute, sorted by count descending.

    The sort is global across all minutes, so the largest bursts come first.
    """
    return _run_report(spark, data_dir, "user_counts_per_minute")


USER_COUNTS_PER_MINUTE_SQL = sql.user_counts_per_minute(sql.RECORDED_EVENTS)


def avg_edit_length_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average length change of recorded edits per sliding window.

    Windows are two minutes long and slide every 30 seconds. Includes bots and excludes page
    creations.
    """
    return _run_report(spark, data_dir, "avg_edit_length_change")


AVG_EDIT_LENGTH_CHANGE_SQL = sql.avg_edit_length_change(sql.RECORDED_EVENTS)


def recorded_result_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five reports over the recordings and count acceptance rule violations.

    Returns one row per report and rule: the rows ``checked``, the ``violations`` among them and
    whether the rule ``passed``. Incorrect column names or row ordering are logged.
    """
    return check_results(_consume_recordings(spark, data_dir, *get_standard_reports()))


RECORDED_RESULT_CHECKS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{job}' AS job, '{rule}' AS rule, count(*) AS checked,
           count(*) FILTER (({predicate}) IS NOT TRUE) AS violations, violations = 0 AS passed
    FROM ({report_sql})
    """
    for job, report_sql, rule, predicate in (
        (
            "server_counts",
            SERVER_COUNTS_SQL,
            "server_present",
            "server_name IS NOT NULL",
        ),
        (
            "edits_per_minute",
            EDITS_PER_MINUTE_SQL,
            "count_not_negative",
            "edits_per_minute >= 0",
        ),
        (
            "edits_per_minute",
            EDITS_PER_MINUTE_SQL,
            "lasts_60s",
            "epoch(minute_end - minute_start) = 60",
        ),
        ("edits_by_type", EDITS_BY_TYPE_SQL, "type_present", "type IS NOT NULL"),
        (
            "edits_by_type",
            EDITS_BY_TYPE_SQL,
            "type_known",
            "type IN ('edit', 'new', 'log', 'categorize')",
        ),
        (
            "user_counts_per_minute",
            USER_COUNTS_PER_MINUTE_SQL,
            "user_present",
            '"user" IS NOT NULL',
        ),
        (
            "user_counts_per_minute",
            USER_COUNTS_PER_MINUTE_SQL,
            "count_positive",
            "activity_count > 0",
        ),
        (
            "avg_edit_length_change",
            AVG_EDIT_LENGTH_CHANGE_SQL,
            "lasts_120s",
            "epoch(window_end - window_start) = 120",
        ),
    )
)


def recorded_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new archive from the recordings, loading twice to exercise idempotency, and read it back.

    Returns one row per recorded event, including the ``event_date`` partition column.
    """
    archive = RecordedArchive(spark, scratch_path(spark, "recorded-archive"))
    for _ in range(2):
        archive.load(Tables(spark, data_dir).recordings())
    return archive.read()


RECORDED_ARCHIVE_BACKFILL_SQL = f"SELECT {sql.EVENT_SELECT_LIST}, {sql.EVENT_DATE} AS event_date FROM {sql.RECORDED_EVENTS}"


def recorded_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of recorded events and compare it with the declared schema.

    Returns one row per field ``path``, up to two levels deep: its inferred type (``kind``), its
    non-null count (``filled``), and whether it is ``declared``.
    """
    return infer_schema(Tables(spark, data_dir).recordings())


RECORDED_SCHEMA_INFERENCE_SQL = f"""
    WITH top AS (
        SELECT member.key AS parent, member.type, member.value
        FROM (SELECT {sql.json_object("line")} AS doc FROM recorded_lines), json_each(doc) AS member
    ), found AS (
        SELECT parent, NULL AS child, type FROM top
        UNION ALL
        SELECT holder, member.key, member.type
        FROM (SELECT parent AS holder, value AS doc FROM top WHERE type = 'OBJECT'), json_each(doc) AS member
    ), paths AS (
        SELECT parent, child, count(nullif(type, 'NULL')) AS filled, CASE
            WHEN filled = 0 THEN 'string'
            WHEN bool_and(type IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'long'
            WHEN bool_and(type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(type IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_and(type IN ('NULL', 'OBJECT')) THEN 'struct'
            WHEN bool_and(type IN ('NULL', 'ARRAY')) THEN 'array'
            ELSE 'string' END AS kind
        FROM found GROUP BY parent, child
    )
    SELECT concat_ws('.', parent, child) AS path, kind, filled,
           path = '$schema' OR (path <> 'schema_uri' AND path IN {(*EVENT_COLUMNS, *leaf_fields())}) AS declared
    FROM paths
    WHERE child IS NULL OR parent IN (SELECT parent FROM paths WHERE child IS NULL AND kind = 'struct')
"""


def _consume_recordings(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return consume(
        extract_line_payloads(tables.recordings()),
        names,
        server_suffix=tables.server_suffix,
    )


def _run_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _consume_recordings(spark, data_dir, name)[name]
