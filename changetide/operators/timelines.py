"""Per-key time series operations that pre-aggregate events into time buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, sequence

from changetide.functions.clock import floor_to
from changetide.functions.columns import int_div

# Time bucket size, in multiples of the lookback. One row in this many is replicated to the next bucket.
SPANS_PER_BUCKET = 64


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    agg_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add per-key rolling aggregates over the last ``lookback`` seconds, including the current row.

    ``df`` must have one row per key and non-negative ``time_col`` value. Each timeline is split
    into buckets, and the end of each bucket is replicated into the next, so window partitions stay
    bounded regardless of the timeline's length.
    """
    bucket_size = lookback * SPANS_PER_BUCKET
    row_bucket = int_div(time_col, bucket_size)
    last_bucket = int_div(col(time_col) + lookback - 1, bucket_size)
    window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(time_col)
        .rangeBetween(1 - lookback, 0)
    )
    return (
        df.withColumn("_stretch", explode(sequence(row_bucket, last_bucket)))
        .withColumns(
            {name: agg_expr.over(window) for name, agg_expr in agg_exprs.items()}
        )
        .filter(col("_stretch") == row_bucket)
        .drop("_stretch")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge intervals (``first`` to ``last``, in seconds) at most ``max_gap`` apart, summing ``count_cols``.

    An event is a zero-length interval. Intervals that start in the same ``max_gap``-second bucket
    always merge, so they are aggregated before the shuffle, and the window processes one row per
    bucket even for hot keys.
    """
    agg_exprs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    window = Window.partitionBy(*keys).orderBy("first")
    gap = col("first") - F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, floor_to(max_gap, "first").alias("_slot"))
        .agg(*agg_exprs)
        .withColumn("_starts_spell", gap > max_gap)
        .withColumn("_spell", count_if("_starts_spell").over(window))
        .groupBy(*keys, "_spell")
        .agg(*agg_exprs)
        .drop("_spell")
    )
