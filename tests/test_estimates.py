"""Test approximate aggregations and sampling against exact results."""

from __future__ import annotations

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit, struct

from changetide.analytics import activity, content, patrol
from changetide.functions.sketches import distinct_estimate, distinct_sketch
from changetide.plans import content as stored
from changetide.plans import monitors, sql
from tests.builders import T0, event, create_events_df
from tests.compare import assert_same_rows, connect_duckdb, rows


def assert_estimates_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    estimates, exact_values = (
        {row[:-1]: row[-1] for row in records} for records in (actual, expected)
    )
    assert len(actual) == len(expected) and estimates.keys() == exact_values.keys()
    assert all(
        abs(estimates[key] - exact) <= max(2, 0.05 * exact)
        for key, exact in exact_values.items()
    )


def assert_quantiles_close(quantiles: list[int], sorted_values: list[int]) -> None:
    assert quantiles == sorted(quantiles)
    for percentile, value in zip((10, 50, 90, 99), quantiles):
        min_rank = bisect.bisect_left(sorted_values, value) + 1
        max_rank = bisect.bisect_right(sorted_values, value)
        target_rank = percentile * len(sorted_values) / 100
        tolerance = 0.01 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_active_editor_estimates_are_within_tolerance(spark, any_dir):
    reference_sql = f"""
        SELECT start, start + 3600, count(*), count(DISTINCT "user") FROM (
            SELECT *, {sql.window_starts(3600, 600)} AS start FROM {sql.TOPIC_EVENTS}
            WHERE {sql.IS_KNOWN_HUMAN} AND {sql.HAS_VALID_TIMESTAMP}
        ) GROUP BY start
    """
    assert_estimates_close(
        rows(monitors.active_editors_approx_stream(spark, any_dir)),
        connect_duckdb(any_dir).sql(reference_sql).fetchall(),
    )


def test_distinct_page_estimates_are_within_tolerance(spark, any_dir):
    reference_sql = f"""
        SELECT ['server_hour', 'server', 'hour', 'all'][grouping(server_name, hour) + 1], server_name, hour,
               count(*), count(DISTINCT page)
        FROM (
            SELECT server_name, (server_name, title) AS page, {sql.period_start(3600)} AS hour
            FROM wiki_changes WHERE {sql.HAS_PAGE} AND {sql.HAS_VALID_TIMESTAMP}
        ) GROUP BY CUBE (server_name, hour)
    """
    assert_estimates_close(
        rows(stored.distinct_pages_rollup_approx(spark, any_dir)),
        connect_duckdb(any_dir).sql(reference_sql).fetchall(),
    )


@pytest.mark.parametrize("count", [1_000, 20_000, 300_000])
def test_sketch_has_bounded_size_and_ignores_order_and_duplicates(spark, count):
    distinct_df = spark.range(0, count, numPartitions=1)
    results = [
        df.agg(distinct_sketch("id").alias("s"))
        .select(distinct_estimate("s"), length("s"))
        .first()
        for df in (
            distinct_df,
            spark.range(count - 1, -1, -1, 1),
            spark.range(count, numPartitions=5).union(distinct_df),
        )
    ]
    assert len({estimate for estimate, _ in results}) == 1
    assert all(
        estimate == pytest.approx(count, rel=0.05) and size < 17_000
        for estimate, size in results
    )


def test_edit_size_quantiles(spark, any_dir):
    reference_sql = f"""
        SELECT start, list_sort(list(change)) FROM (
            SELECT {sql.window_starts(120, 30)} AS start, {sql.LENGTH_DELTA} AS change FROM wiki_changes
            WHERE {sql.IS_EDIT_WITH_LENGTH} AND change IS NOT NULL
        ) GROUP BY start
    """
    deltas_by_window = dict(connect_duckdb(any_dir).sql(reference_sql).fetchall())
    actual = rows(stored.edit_size_quantiles_approx(spark, any_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (start, len(values)) for start, values in deltas_by_window.items()
    )
    for start, _, *quantiles in actual:
        assert_quantiles_close(quantiles, deltas_by_window[start])


def test_edit_size_quantiles_for_high_volume_window(spark):
    length_col = struct(lit(0).alias("old"), F.hash("id").alias("new"))
    edits_df = spark.range(100_000).withColumns(
        {"type": lit("edit"), "timestamp": lit(T0), "length": length_col}
    )
    deltas = sorted(delta for (delta,) in rows(edits_df.select("length.new")))
    for _, _, *quantiles in rows(content.edit_size_quantiles(edits_df)):
        assert_quantiles_close(quantiles, deltas)


@pytest.mark.parametrize("is_heavy", ["id < 1000", "id >= 199000", "id % 200 = 0"])
def test_heavy_hitter_at_threshold_is_detected_in_any_row_order(spark, is_heavy):
    users_df = spark.range(200_000).select(
        expr(f"if({is_heavy}, 'heavy', string(id))").alias("user")
    )
    assert rows(activity.heavy_users(users_df)) == [("heavy", 1000, 200_000)]


def test_review_sample_is_stratified_by_server(spark, any_dir):
    reference_sql = f"""
        SELECT server_name, list(DISTINCT meta.id) FROM wiki_changes
        WHERE {sql.IS_SAVE} AND NOT bot AND server_name IS NOT NULL AND meta.id IS NOT NULL GROUP BY ALL
    """
    populations = dict(connect_duckdb(any_dir).sql(reference_sql).fetchall())
    sample = rows(stored.review_sample(spark, any_dir))
    expected = [
        (server, rank + 1, len(ids), len(ids) / min(len(ids), 20))
        for server, ids in populations.items()
        for rank in range(min(len(ids), 20))
    ]
    assert_same_rows(
        [(server, rank, size, weight) for server, rank, _, size, weight in sample],
        expected,
    )
    sampled_keys = {(server, event_id) for server, _, event_id, *_ in sample}
    assert len(sampled_keys) == len(sample) and all(
        event_id in populations[server] for server, event_id in sampled_keys
    )


def test_review_sample_is_uniform_and_deterministic_per_seed(spark):
    events = [
        event(seconds, uid=f"{seconds:03}", server_name=f"server{server}")
        for server in range(30)
        for seconds in range(100)
    ]
    sample = rows(patrol.review_sample(create_events_df(spark, events)))
    assert (
        0.4
        < Counter(event_id < "050" for _, _, event_id, *_ in sample)[True] / len(sample)
        < 0.6
    )
    assert_same_rows(
        patrol.review_sample(create_events_df(spark, events[::-1] + events[:50] * 9)),
        sample,
    )
    assert set(
        rows(patrol.review_sample(create_events_df(spark, events), seed=1))
    ) != set(sample)
