"""Test the skew-handling operators against plain Python reference implementations."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from changetide.operators import percentiles, sequences, timelines
from changetide.session import session_settings
from tests.builders import create_df
from tests.compare import assert_same_rows, rows


@pytest.fixture(scope="module")
def steps():
    """Return skewed ``(key, major, minor, value)`` rows: half share a key, and most of those share a ``major``."""
    rng = random.Random(1)
    keys = ["hot"] * 30 + ["warm"] * 10 + [f"cold{i}" for i in range(20)]
    return [
        (
            rng.choice(keys),
            rng.choice([None, "", "é", *"mmmmmm"]),
            minor,
            rng.randrange(-50, 50),
        )
        for minor in range(1200)
    ]


def create_steps_df(spark, steps):
    return create_df(spark, steps, "key string, major string, minor int, value long")


@pytest.mark.parametrize(
    ("slice_rows", "max_cuts"), [(1, 5000), (40, 5000), (2, 30), (100_000, 5000)]
)
def test_sequence_functions_are_independent_of_slice_boundaries(
    spark, steps, monkeypatch, slice_rows, max_cuts
):
    expected = []
    for key in {row[0] for row in steps}:
        sorted_rows = sorted(
            (row for row in steps if row[0] == key),
            key=lambda r: (r[1] is not None, r[1] or "", r[2]),
        )
        values = [row[3] for row in sorted_rows]
        for i, row in enumerate(sorted_rows):
            lag = tuple(values[max(i - 1, 0) : i]) or None
            lead = tuple(values[i + 1 : i + 2]) or None
            aggregates = (
                sum(values[: i + 1]),
                sum(values),
                max(values[:i], default=None),
            )
            expected.append((*row, i + 1, lag, lead, *aggregates))

    monkeypatch.setattr(sequences, "MAX_CUTS", max_cuts)
    input_df = create_steps_df(spark, steps)
    order_cols = ["major", "minor"]
    with session_settings(spark, {sequences.SLICE_ROWS_SETTING: str(slice_rows)}):
        slices = sequences.balanced_slices(input_df, ["key"], order_cols)
    functions = {
        "position": sequences.position(),
        "before": sequences.lag_struct("value"),
        "after": sequences.lead_struct("value"),
        "so_far": sequences.running_sum("value"),
        "total": sequences.total("value"),
        "high": sequences.max_before("value"),
    }
    assert_same_rows(
        sequences.with_sequence_columns(
            input_df, ["key"], order_cols, functions, slices
        ),
        expected,
    )


def test_only_hot_keys_are_split_into_balanced_slices(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    input_df = spark.range(90_000, numPartitions=8).select(
        key.alias("key"), lit(7).alias("second"), "id"
    )
    with session_settings(spark, {sequences.SLICE_ROWS_SETTING: "1000"}):
        slices = sequences.balanced_slices(input_df, ["key"], ["second", "id"])
    slice_sizes = rows(input_df.groupBy("key", slices).count())
    assert max(count for *_, count in slice_sizes) < 3000
    assert {key for key, slice_id, _ in slice_sizes if slice_id is not None} == {-1}


def test_percentiles_are_exact_across_slices_and_for_null_keys(spark):
    rng = random.Random(2)
    base_values = [0, 0, 1, -1, 65_535, 65_536, 2**32, -(2**32)]
    data = [
        (key, rng.choice(base_values) + rng.randrange(3))
        for key in (None, "a")
        for _ in range(137)
    ] + [("one", 5)]
    histogram_df = percentiles.cumulative_histogram(
        create_df(spark, data, "key string, x long"), ["key"], col("x")
    )
    percents = (1, 5, 50, 95, 100)
    expected = []
    for key in (None, "a", "one"):
        values = sorted(x for row_key, x in data if row_key == key)
        expected.append(
            (
                key,
                *(
                    values[math.ceil(percent * len(values) / 100) - 1]
                    for percent in percents
                ),
            )
        )
    actual_df = histogram_df.groupBy("key").agg(
        *(percentiles.percentile(percent).alias(str(percent)) for percent in percents)
    )
    assert_same_rows(actual_df, expected)


def test_trailing_sums_span_time_buckets(spark):
    rng = random.Random(3)
    data = [
        (key, time, rng.randrange(9))
        for key in "ab"
        for time in rng.sample(range(1500), 900)
    ]
    expected = [
        (
            key,
            time,
            count,
            sum(
                n
                for row_key, row_time, n in data
                if row_key == key and time - 4 <= row_time <= time
            ),
        )
        for key, time, count in data
    ]
    counts_df = create_df(spark, data, "key string, time long, n long")
    assert_same_rows(
        timelines.with_trailing_aggregates(
            counts_df, ["key"], "time", 5, {"sum": F.sum("n")}
        ),
        expected,
    )


def test_intervals_merge_unless_max_gap_is_exceeded(spark):
    intervals = [
        (0, 0),
        (10, 10),
        (20, 20),
        (31, 31),
        (31, 100),
        (50, 50),
        (105, 105),
        (116, 116),
    ]
    input_df = create_df(
        spark,
        [("k", *interval, 1) for interval in intervals],
        "key string, first long, last long, n long",
    )
    expected = [("k", 0, 20, 3), ("k", 31, 105, 4), ("k", 116, 116, 1)]
    assert_same_rows(timelines.merge_intervals(input_df, ["key"], 10, ["n"]), expected)
