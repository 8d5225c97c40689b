"""Many-to-one joins that tolerate key skew and avoid shuffling a large table where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from changetide.functions.columns import all_of

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on identically named keys using null-safe equality.

    Adaptive query execution (AQE) splits a join's skewed partitions only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A regular join adjacent
    to an aggregation on the same key breaks one of these conditions, leaving the hot key in one
    task. A null-safe join partitions by its own expressions, so it can always be split. Spark still
    broadcasts ``lookup_df`` instead when its measured size allows.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def prefilter_by_keys(
    lookup_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop records from ``lookup_df`` that cannot match any join key in ``rows``, before joining the two.

    A batch is usually much smaller than the history it is checked against, and the join would
    shuffle all of that history. If ``rows`` is small, its key hashes are broadcast to filter
    ``lookup_df`` during the scan. If it is large or streaming, ``lookup_df`` is returned unchanged.
    This triggers a count of ``rows``, so it should be materialized or cached.
    """
    if rows.isStreaming or rows.count() > MAX_BROADCAST_KEYS:
        return lookup_df
    key_hashes = rows.select(xxhash64(*keys).alias("_wanted"))
    return lookup_df.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
    )
