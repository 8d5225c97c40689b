"""Tokenization and text features for change comments and user names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from changetide.functions.columns import ColumnOrName

LETTER_PATTERN = r"[\p{L}\p{M}]"

# Anonymous users are identified by a temporary name, or an IPv4 or IPv6 address.
ANONYMOUS_USER_PATTERN = (
    r"\A(?:~.*|\d{1,3}(?:\.\d{1,3}){3}|\p{XDigit}*:[\p{XDigit}:]*:\p{XDigit}*)\z"
)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase sequences of letters in any script."""
    return regexp_extract_all(lower(text), lit(f"{LETTER_PATTERN}+"), 0)


def shape(text: ColumnOrName) -> Column:
    """Reduce text to a template by replacing each phrase with ``a`` and each number with ``9``."""
    return regexp_replace(
        regexp_replace(text, rf"{LETTER_PATTERN}[ {LETTER_PATTERN}]*", "a"), r"\d+", "9"
    )


def is_anonymous_user() -> Column:
    return col("user").rlike(ANONYMOUS_USER_PATTERN)


def comment_style_features() -> dict[str, Column]:
    """Return features that distinguish human-written edit summaries from generated ones."""
    comment = col("comment")
    return {
        "empty_comment": comment == "",
        "names_section": comment.startswith("/*"),
        "has_link": comment.contains("[["),
        "has_tag": comment.contains("#"),
        "has_number": comment.rlike(r"\b\d+\b"),
        "comment_size": log1p(length(comment)),
    }
