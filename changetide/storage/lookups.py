"""Lookup tables that a batch can query by key without a full scan.

Rows are sorted by key hash. The batch's hashes are pushed down to the scan, where Parquet
statistics skip every row group and page that contains none of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from changetide.operators.joins import prefilter_by_keys
from changetide.storage.folders import Folder
from changetide.storage.versions import stage

KEY_HASH = "key_hash"
MAX_PUSHED_KEYS = 10_000


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(KEY_HASH, xxhash64(*keys))


def load_or_create_lookup(
    rows: DataFrame, keys: Sequence[str], job_path: str
) -> DataFrame:
    """Return a snapshot of ``rows`` for ``prune_by_keys``, written next to the job's checkpoint on its first run."""
    rows = with_key_hash(rows, keys)
    root = Folder(rows.sparkSession, job_path)
    lookup_dir = root / "_lookup" / "rows"
    if not lookup_dir.exists():
        stage(rows.orderBy(KEY_HASH), root, "parquet").move_to(lookup_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(lookup_dir.path)


def prune_by_keys(
    lookup_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a table sorted by ``KEY_HASH`` like ``prefilter_by_keys``, pushing down up to ``MAX_PUSHED_KEYS`` keys."""
    if not rows.isStreaming:
        hashes = rows.select(xxhash64(*keys)).distinct().take(MAX_PUSHED_KEYS + 1)
        if len(hashes) > MAX_PUSHED_KEYS:
            lookup_df = prefilter_by_keys(lookup_df, rows, keys)
        else:
            lookup_df = lookup_df.filter(
                f"{KEY_HASH} IN ({', '.join(f'{row[0]}L' for row in hashes) or 'NULL'})"
            )
    return lookup_df.drop(KEY_HASH)
