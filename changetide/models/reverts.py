"""Predict which edits will be reverted, so patrollers can prioritize them for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log, log1p

from changetide.analytics.revisions import (
    REVISION_FIELDS,
    get_page_revisions,
    current_revision,
    is_revert,
)
from changetide.functions.text import comment_style_features, is_anonymous_user
from changetide.models.scoring import to_numeric_features, fit_score_column
from changetide.operators.percentiles import overall_percentile
from changetide.operators.sequences import lead_struct, lag_struct
from changetide.schema import PAGE_KEY
from changetide.storage.scratch import materialize


def score_revert_risk(events: DataFrame, training_percent: int = 75) -> DataFrame:
    """Train on earlier edits and return scores for later ones, along with their actual ``reverted`` label.

    Features come from the edit and the previous revision. To avoid label leakage, training ignores
    reverts after the cutoff, which would not yet be known in production.
    """
    edit_features = {
        "minor": col("minor"),
        "bot": col("bot"),
        "article": col("namespace") == 0,
        **comment_style_features(),
    }
    history = get_page_revisions(
        events,
        {
            "before": lag_struct(*REVISION_FIELDS),
            "after": lead_struct(*REVISION_FIELDS),
        },
        **edit_features,
    )
    features = {**{name: col(name) for name in edit_features}, **_history_features()}
    edits = history.filter(col("old").isNotNull()).select(
        *PAGE_KEY,
        "revision_no",
        "timestamp",
        is_revert(col("after"), current_revision()).alias("reverted"),
        col("after.timestamp").alias("replaced"),
        *to_numeric_features(features),
    )
    edits = materialize(edits, "labelled-edits")
    cutoff = lit(overall_percentile(edits, "timestamp", training_percent))
    reverted_by_cutoff = col("reverted") & (col("replaced") <= cutoff)
    score = fit_score_column(
        edits.filter(col("timestamp") <= cutoff), reverted_by_cutoff, features
    )
    return edits.filter(col("timestamp") > cutoff).select(
        *PAGE_KEY, "revision_no", "reverted", score.alias("score")
    )


def _history_features() -> dict[str, Column]:
    previous_revision = col("before")
    size_delta = col("new").cast("bigint") - col("old")
    removed_size = greatest(-size_delta, lit(0))
    return {
        "guest": is_anonymous_user(),
        "added": log1p(greatest(size_delta, lit(0))),
        "removed": log1p(removed_size),
        "removed_share": least(removed_size / greatest("old", lit(1)), lit(1)),
        "same_size": size_delta == 0,
        "is_revert": is_revert(current_revision(), previous_revision),
        "follows_other_user": previous_revision.user != col("user"),
        "page_heat": 1 / log(col("timestamp") - previous_revision.timestamp + 3),
    }
