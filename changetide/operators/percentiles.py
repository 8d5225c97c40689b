"""Exact integer percentiles, computed from a histogram to avoid sorting the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, struct, when, zeroifnull

from changetide.operators.sequences import (
    with_sequence_columns,
    running_sum,
    total,
    single_slice,
)


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, few_values: bool = False
) -> DataFrame:
    """Build a cumulative histogram with one row per key and non-null ``value``.

    ``rows_at`` is the value's frequency, ``rows_up_to`` is the inclusive cumulative frequency, and
    ``rows_in_all`` is the group's row count. Keys may be null. Set ``few_values`` for groups known
    to have low cardinality. Otherwise, counts are accumulated in slices of at most 65,536
    consecutive values; sizes and values in seconds produce at most 131,072 such slices.
    """
    counts = df.groupBy(*keys, value.alias("value")).agg(count("*").alias("rows_at"))
    # A non-nullable slice ID leaves no filter to push down, so both consumers of the counts share one scan.
    slice_id = single_slice() if few_values else shiftright(zeroifnull("value"), 16)
    sums = {"rows_up_to": running_sum("rows_at"), "rows_in_all": total("rows_at")}
    return with_sequence_columns(
        counts.withColumn("_group", struct(*keys)),
        ["_group"],
        ["value"],
        sums,
        slice_id,
    ).drop("_group")


def at_least_percentile(percent: int) -> Column:
    """Return whether a histogram row's value is at or above the given percentile."""
    return col("rows_up_to") * 100 >= col("rows_in_all") * percent


def at_most_percentile(percent: int) -> Column:
    """Return whether a histogram row's value is at or below the given percentile."""
    return (col("rows_up_to") - col("rows_at")) * 100 < col("rows_in_all") * percent


def percentile(percent: int) -> Column:
    """Aggregate a histogram to its nearest-rank percentile, the value at rank ``ceiling(percent * n / 100)``."""
    return F.min(when(at_least_percentile(percent), col("value")))


def overall_percentile(df: DataFrame, column: str, percent: int) -> int | None:
    """Return an exact percentile of a non-null column, or None if the input is empty."""
    single_group = df.select(column, col(column).isNull().alias("_missing"))
    return (
        cumulative_histogram(single_group, ["_missing"], col(column))
        .agg(percentile(percent))
        .first()[0]
    )
