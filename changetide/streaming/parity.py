"""Check that reports produce the same rows in batch and streaming mode."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from changetide.analytics.reports import Report, get_required_fields
from changetide.consumer import build_report_job
from changetide.functions.columns import all_of
from changetide.streaming.replay import Replay

RELATIVE_TOLERANCE = 1e-9


def check_parity(
    events: DataFrame, reports: Mapping[str, Report], path: str, num_batches: int = 3
) -> DataFrame:
    """Replay events in event-time order and compare each report's streaming output with its batch result."""
    events = events.select(*get_required_fields(reports.values()))
    boundaries = events.approxQuantile(
        "timestamp", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        (when(col("timestamp") > boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )
    replay = Replay(events, batch_index, f"{path}/replay")
    jobs = {
        name: build_report_job(report, replay.stream(), path)
        for name, report in reports.items()
    }
    replay.run(jobs.values())
    comparisons = (
        compare_results(report.build(events), jobs[name].result(), report.keys).select(
            lit(name).alias("job"), "*"
        )
        for name, report in reports.items()
    )
    return reduce(DataFrame.union, comparisons)


def compare_results(
    batch_df: DataFrame, stream_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two results on ``keys`` and return one row with their row counts and the number of unmatched rows."""

    def pack_with_key(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            struct(*keys).alias("key"), struct(*batch_df.columns).alias(side)
        )

    all_columns_match = all_of(
        _values_match(col("batch")[name], col("stream")[name], dtype)
        for name, dtype in batch_df.dtypes
    )
    matched_count = count_if(
        col("batch").isNotNull() & col("stream").isNotNull() & all_columns_match
    )
    return (
        pack_with_key(batch_df, "batch")
        .join(pack_with_key(stream_df, "stream"), "key", "full")
        .agg(
            count("batch").alias("batch_rows"),
            count("stream").alias("stream_rows"),
            (count("batch") + count("stream") - 2 * matched_count).alias(
                "differing_rows"
            ),
        )
    )


def _values_match(left: Column, right: Column, dtype: str) -> Column:
    if dtype != "double":
        return left.eqNullSafe(right)
    return left.eqNullSafe(right) | (
        F.abs(left - right) <= RELATIVE_TOLERANCE * greatest(F.abs(left), F.abs(right))
    )
