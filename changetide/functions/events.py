"""Predicates and derived columns for change events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# Change types that store a new revision of a page's text.
SAVE_TYPES = ("edit", "new")

# Change types that the feed is known to send.
KNOWN_TYPES = ("edit", "new", "log", "categorize")

HASHTAG = r"(?<![^ \t\r\n])#([A-Za-z][A-Za-z0-9_]*)"


def is_human() -> Column:
    """Check whether the bot flag is false. A missing flag returns null (neither human nor bot)."""
    return ~col("bot")


def is_save() -> Column:
    """Check whether the event edits or creates a page."""
    return col("type").isin(*SAVE_TYPES)


def length_delta() -> Column:
    """Return the signed change in page size as a bigint to avoid overflow, or null if either length is missing."""
    return col("length.new").cast("bigint") - col("length.old")


def hashtags() -> Column:
    """Extract the comment's distinct hashtags, lowercased and without the ``#``."""
    return array_distinct(
        transform(regexp_extract_all("comment", lit(HASHTAG)), lambda tag: lower(tag))
    )
