"""Skew-resistant window functions over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. This module range-partitions
long sequences into consecutive slices. The window runs within each slice, each slice is aggregated
to one summary row, and a second window over those summaries supplies the values from preceding and
following slices. Slice boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from changetide.functions.columns import ColumnOrName
from changetide.storage.scratch import cached

# Approximate minimum number of rows per slice.
SLICE_ROWS_SETTING = "spark.changetide.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Slice size scales with the input, targeting a few slices per task and at most about MAX_CUTS boundaries per plan.
SLICES_PER_TASK = 8
MAX_CUTS = 20_000
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class SequenceFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: str) -> SequenceFunction:
    """Get the previous row's ``columns`` as a struct; null for the first row."""
    row = struct(*columns)
    return SequenceFunction(
        within=lambda window: lag(row).over(window),
        summarise=lambda order: max_by(row, order),
        across=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def lead_struct(*columns: str) -> SequenceFunction:
    """Get the next row's ``columns`` as a struct; null for the last row."""
    row = struct(*columns)
    return SequenceFunction(
        within=lambda window: lead(row).over(window),
        summarise=lambda order: min_by(row, order),
        across=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def running_sum(value: ColumnOrName) -> SequenceFunction:
    """Sum a non-null value up to and including the current row."""
    return SequenceFunction(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarise=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _preceding_rows_frame(window)
        ),
        combine=lambda slice_sum, preceding_sum: slice_sum
        + coalesce(preceding_sum, lit(0)),
    )


def position() -> SequenceFunction:
    """Compute the 1-based row number as a 64-bit integer."""
    return running_sum(lit(1))


def total(value: ColumnOrName) -> SequenceFunction:
    """Sum a value over the whole sequence."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SequenceFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        summarise=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda slice_total, key_total: coalesce(key_total, slice_total),
    )


def max_before(value: ColumnOrName) -> SequenceFunction:
    """Compute the maximum value over preceding rows; null for the first row."""
    return SequenceFunction(
        within=lambda window: F.max(value).over(_preceding_rows_frame(window)),
        summarise=lambda order: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            _preceding_rows_frame(window)
        ),
        combine=greatest,
    )


def with_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, SequenceFunction],
    slice_id: Column | None = None,
) -> DataFrame:
    """Add one column per function, computed over each key's rows in ascending ``order``.

    Keys must be non-null, and ``order`` must be unique within a key. ``slice_id`` must be
    non-decreasing in ``order``, and is null for every row of an unsplit key. If omitted, it is
    computed by ``balanced_slices``, which takes an extra pass over ``rows``.
    """
    sliced = rows.withColumn(
        "_slice", balanced_slices(rows, keys, order) if slice_id is None else slice_id
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    summaries = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            *(
                function.summarise(struct(*order)).alias(name)
                for name, function in functions.items()
            )
        )
    )
    context = struct(
        *(
            function.across(col(name), summary_window).alias(name)
            for name, function in functions.items()
        )
    )
    combined = {
        name: function.combine(col(name), col("_context")[name])
        for name, function in functions.items()
    }
    return (
        sliced.withColumns(
            {
                name: function.within(slice_window)
                for name, function in functions.items()
            }
        )
        .join(
            summaries.select(*keys, "_slice", context.alias("_context")),
            [*keys, "_slice"],
            "left",
        )
        .withColumns(combined)
        .drop("_slice", "_context")
    )


def with_distinct_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, SequenceFunction],
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order``, then apply ``with_sequence_columns``.

    Duplicates are merged by taking the maximum of each remaining column.
    """
    boundaries = _sample_slice_boundaries(rows, keys, order)
    sliced = rows.withColumn("_slice", _slice_number(rows, keys, order, boundaries))
    # Both steps share one shuffle, unless a row's duplicates fill a slice and must be aggregated before shuffling.
    if len(set(boundaries)) == len(boundaries):
        sliced = (
            sliced.repartition(*keys, "_slice")
            if boundaries
            else sliced.repartition(*keys)
        )
    max_exprs = [
        F.max(name).alias(name) for name in rows.columns if name not in (*keys, *order)
    ]
    deduplicated = (
        sliced.groupBy(*keys, *order, "_slice").agg(*max_exprs)
        if max_exprs
        else sliced.distinct()
    )
    return with_sequence_columns(deduplicated, keys, order, functions, col("_slice"))


def single_slice() -> Column:
    """Return a null slice ID for sequences known to be short, so that Spark plans a regular window."""
    return lit(None).cast("int")


def balanced_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Return a slice ID that splits only long sequences, at per-key quantiles."""
    return _slice_number(rows, keys, order, _sample_slice_boundaries(rows, keys, order))


def _slice_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: Sequence[Row],
) -> Column:
    """Count the boundaries at or before each row using binary search; null for keys without boundaries."""
    if not boundaries:
        return single_slice()
    boundaries_json = f"[{','.join(boundary.place for boundary in boundaries)}]"
    boundary_array = from_json(
        lit(boundaries_json), ArrayType(rows.select(*keys, *order).schema)
    )
    sort_key = struct(*keys, *order)
    strides = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def bisect(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    is_split_key = xxhash64(*keys).isin(
        sorted({boundary.key_hash for boundary in boundaries})
    )
    # A non-nullable search result lets the optimizer skip the search wherever only ``is_split_key`` is needed.
    return when(is_split_key, zeroifnull(aggregate(strides, lit(0), bisect)))


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Row]:
    """Return the sorted slice start boundaries, taking every nth row per key from a bounded-size sample."""
    spark = rows.sparkSession
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    target_sample_size = samples_per_slice * min(SLICES_PER_TASK * num_tasks, MAX_CUTS)
    with cached(
        rows.select(*keys, *order).sample(samples_per_slice / rows_per_slice, seed=0)
    ) as sample:
        if (sample_size := sample.count()) < samples_per_slice:
            return []
        return (
            sample.sample(min(target_sample_size / sample_size, 1.0), seed=1)
            .withColumn(
                "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .filter(col("_rank") % samples_per_slice == 0)
            .orderBy(*keys, *order)
            .select(
                xxhash64(*keys).alias("key_hash"),
                to_json(struct(*keys, *order)).alias("place"),
            )
            .collect()
        )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
