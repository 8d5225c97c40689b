"""Data quality checks for the standard reports. Violations are reported but do not fail the job."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    unix_seconds,
)

from changetide.functions.events import KNOWN_TYPES

log = logging.getLogger(__name__)

# The columns that downstream consumers of each report depend on.
REPORT_COLUMNS = {
    "server_counts": ["server_name", "count"],
    "edits_per_minute": ["minute_start", "minute_end", "edits_per_minute"],
    "edits_by_type": ["type", "count"],
    "user_counts_per_minute": ["window_start", "window_end", "user", "activity_count"],
    "avg_edit_length_change": ["window_start", "window_end", "avg_delta_length"],
}
DESCENDING_SORT_COLUMNS = {
    "server_counts": "count",
    "user_counts_per_minute": "activity_count",
}


def get_row_rules() -> dict[str, dict[str, Column]]:
    """Return the row-level validation rules for each report."""

    def has_duration(prefix: str, seconds: int) -> Column:
        return (
            unix_seconds(f"{prefix}_end") - unix_seconds(f"{prefix}_start") == seconds
        )

    return {
        "server_counts": {"server_present": col("server_name").isNotNull()},
        "edits_per_minute": {
            "count_not_negative": col("edits_per_minute") >= 0,
            "lasts_60s": has_duration("minute", 60),
        },
        "edits_by_type": {
            "type_present": col("type").isNotNull(),
            "type_known": col("type").isin(*KNOWN_TYPES),
        },
        "user_counts_per_minute": {
            "user_present": col("user").isNotNull(),
            "count_positive": col("activity_count") > 0,
        },
        "avg_edit_length_change": {"lasts_120s": has_duration("window", 120)},
    }


def check_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return checked-row and violation counts per report and rule, and log any layout errors."""
    for error in find_layout_errors(results):
        log.warning(error)
    rules = get_row_rules()
    rule_results = reduce(
        DataFrame.union,
        (_count_violations(name, df, rules[name]) for name, df in results.items()),
    )
    return rule_results.withColumn("passed", col("violations") == 0)


def find_layout_errors(results: Mapping[str, DataFrame]) -> list[str]:
    """Return an error message for each report with unexpected columns or sort order."""
    errors = []
    for name, df in results.items():
        if df.columns != REPORT_COLUMNS[name]:
            errors.append(
                f"{name} has columns {df.columns}, not {REPORT_COLUMNS[name]}"
            )
        elif name in DESCENDING_SORT_COLUMNS and not is_sorted_descending(
            df, DESCENDING_SORT_COLUMNS[name]
        ):
            errors.append(
                f"{name} is not ordered by {DESCENDING_SORT_COLUMNS[name]}, largest first"
            )
    return errors


def is_sorted_descending(df: DataFrame, sort_column: str) -> bool:
    """Check whether ``df`` is in descending order of ``sort_column``. The check sorts only distinct values."""
    row_ranges = (
        df.withColumn("_row", monotonically_increasing_id())
        .groupBy(sort_column)
        .agg(F.min("_row").alias("first"), F.max("_row").alias("last"))
    )
    is_out_of_order = col("first") < lag("last").over(Window.orderBy(desc(sort_column)))
    return (
        row_ranges.withColumn("overtakes", is_out_of_order)
        .filter("overtakes")
        .isEmpty()
    )


def _count_violations(
    job_name: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    rule_results = (
        struct(
            lit(job_name).alias("job"),
            lit(rule_name).alias("rule"),
            count("*").alias("checked"),
            (count("*") - count_if(condition)).alias("violations"),
        )
        for rule_name, condition in rules.items()
    )
    return df.select(inline(array(*rule_results)))
