"""Rebuild page revision histories from decoded events and detect reverts from size changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    timestamp_seconds,
)

from changetide.functions.clock import HOUR, MINUTE
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_saves,
    filter_valid_timestamps,
)
from changetide.operators.sequences import (
    SequenceFunction,
    with_distinct_sequence_columns,
    lead_struct,
    position,
    lag_struct,
)
from changetide.operators.timelines import merge_intervals
from changetide.schema import PAGE_KEY

# Fields that uniquely identify a revision within a page, in sort order. ``old`` and ``new`` are page sizes.
REVISION_FIELDS = ("timestamp", "id", "user", "old", "new")


def get_page_revisions(
    events: DataFrame,
    sequence_functions: Mapping[str, SequenceFunction],
    **extra_columns: Column,
) -> DataFrame:
    """Return each page's deduplicated revisions with ``revision_no`` and a column per sequence function.

    If duplicate rows of a revision differ in one of the ``extra_columns``, the maximum value is kept.
    """
    saves = (
        filter_valid_timestamps(
            filter_not_null(filter_saves(events), *PAGE_KEY, "id", "user", "length.new")
        )
        .select("*", "length.*")
        .withColumns(extra_columns)
    )
    functions = {"revision_no": position(), **sequence_functions}
    return with_distinct_sequence_columns(
        saves.select(*PAGE_KEY, *REVISION_FIELDS, *extra_columns),
        PAGE_KEY,
        REVISION_FIELDS,
        functions,
    )


def current_revision() -> Column:
    return struct(*REVISION_FIELDS)


def is_revert(later: Column, earlier: Column) -> Column:
    """Check whether ``later`` is by another user and exactly undoes the size change of ``earlier``. Never null."""
    restores_size = (
        (later.old == earlier.new)
        & (later.new == earlier.old)
        & (earlier.old != earlier.new)
    )
    return coalesce(restores_size & (later.user != earlier.user), lit(False))


def page_size_history(events: DataFrame) -> DataFrame:
    """Return each revision's size and validity interval; ``chain_break`` flags gaps in the history."""
    history = get_page_revisions(
        events, {"before": lag_struct("new"), "after": lead_struct("timestamp")}
    )
    return history.select(
        *PAGE_KEY,
        "revision_no",
        "id",
        "user",
        col("new").alias("size"),
        timestamp_seconds("timestamp").alias("valid_from"),
        timestamp_seconds("after.timestamp").alias("valid_to"),
        coalesce(col("old") != col("before.new"), lit(False)).alias("chain_break"),
    )


def size_reverts(events: DataFrame) -> DataFrame:
    """Return revisions that revert the previous revision, with the time to revert."""
    return _find_reverts(events).drop("timestamp")


def edit_wars(
    events: DataFrame, max_gap: int = HOUR, min_reverts: int = 3
) -> DataFrame:
    """Find sessions in which two users repeatedly revert each other on a page, each at least once."""
    is_by_user_a = col("reverter") < col("reverted_user")
    revert_intervals = _find_reverts(events).select(
        *PAGE_KEY,
        least("reverter", "reverted_user").alias("user_a"),
        greatest("reverter", "reverted_user").alias("user_b"),
        col("timestamp").alias("first"),
        col("timestamp").alias("last"),
        is_by_user_a.cast("int").alias("reverts_by_a"),
        (~is_by_user_a).cast("int").alias("reverts_by_b"),
    )
    group_keys = [*PAGE_KEY, "user_a", "user_b"]
    count_columns = ["reverts_by_a", "reverts_by_b"]
    return (
        merge_intervals(revert_intervals, group_keys, max_gap, count_columns)
        .filter(
            (least(*count_columns) > 0)
            & (col("reverts_by_a") + col("reverts_by_b") >= min_reverts)
        )
        .select(
            *group_keys,
            timestamp_seconds("first").alias("started"),
            timestamp_seconds("last").alias("ended"),
            *count_columns,
        )
    )


def first_save_outcomes(events: DataFrame, min_gap: int = 30 * MINUTE) -> DataFrame:
    """Compute human editor retention by the server of the first save and whether that save was reverted.

    An editor counts as returned if they save again more than ``min_gap`` seconds after their first save.
    """
    history = get_page_revisions(
        events, {"after": lead_struct(*REVISION_FIELDS)}, bot=col("bot")
    )
    is_reverted = is_revert(col("after"), current_revision())
    editors = (
        humans(history)
        .groupBy("user")
        .agg(
            F.min(
                struct(
                    "timestamp", *PAGE_KEY, "revision_no", is_reverted.alias("reverted")
                )
            ).alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    returned_count = count_if(col("last") - col("first.timestamp") > min_gap)
    return editors.groupBy("first.server_name", "first.reverted").agg(
        count("*").alias("editors"),
        returned_count.alias("returned"),
        (returned_count / count("*")).alias("return_rate"),
    )


def _find_reverts(events: DataFrame) -> DataFrame:
    previous_revision = col("before")
    return (
        get_page_revisions(events, {"before": lag_struct(*REVISION_FIELDS)})
        .filter(is_revert(current_revision(), previous_revision))
        .select(
            *PAGE_KEY,
            "revision_no",
            col("user").alias("reverter"),
            previous_revision.user.alias("reverted_user"),
            (col("timestamp") - previous_revision.timestamp).alias("seconds_to_revert"),
            (previous_revision.new.cast("bigint") - previous_revision.old).alias(
                "bytes_undone"
            ),
            "timestamp",
        )
    )
