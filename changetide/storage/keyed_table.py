"""A merge-on-read Parquet table with one current row per key, for clusters without a table format."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod
from pyspark.sql.types import StructType

from changetide.operators.joins import null_safe_join
from changetide.operators.ranking import first_per_key
from changetide.operators.repeats import RepeatedKeys
from changetide.storage.folders import Folder, OwnFolder
from changetide.storage.lookups import KEY_HASH, prune_by_keys, with_key_hash
from changetide.storage.scratch import cached, tidy_scratch
from changetide.storage.versions import empty_dataframe, stage

VERSION, BUCKET = "version", "bucket"
LAYOUT = "_layout.json"

# Compaction skips a segment while it has more than this many times the rows of the newer segments.
SEGMENT_RATIO = 4

# Segments with at least this many rows fill their own files, so compaction needs no shuffle to coalesce them.
LARGE_SEGMENT_ROWS = 50_000

# The segments of each bucket, oldest first, as [version, approximate input row count].
Layout = list[list[list[int]]]


class KeyedTable:
    """A table with atomic upserts that are idempotent by version number.

    Keys are hashed into buckets. The bucket count defaults to the cluster's core count at the first upsert.
    An upsert adds a segment to each affected bucket and compacts that bucket's latest segments into it
    as long as they are similar in size. The segment count per bucket is therefore logarithmic, and a
    bucket is fully rewritten only once its changes reach a quarter of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self.keys = list(keys)
        self._root = Folder(spark, path)
        self._schema = schema
        self._buckets = buckets
        self._written_here: dict[int, OwnFolder] = {}

    def version(self) -> int:
        """Return the version of the last non-empty upsert, or -1 for a new table."""
        return max(self._root.numbered(VERSION), default=-1)

    def has(self, version: int) -> bool:
        return version <= self.version()

    def read(self, for_keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key.

        Pass a materialized or cached DataFrame as ``for_keys_of`` to prune the scan by its keys.
        The result may still include other keys.
        """
        layout = self._layout()
        base_segments = [
            (version, bucket)
            for bucket, segments in enumerate(layout)
            for version, _ in segments[:1]
        ]
        delta_segments = [
            (version, bucket)
            for bucket, segments in enumerate(layout)
            for version, _ in segments[1:]
        ]
        df = self._segments(base_segments).drop(VERSION)
        if delta_segments:
            changes_df = self._newest(self._segments(delta_segments))
            df = null_safe_join(
                df, changes_df, [KEY_HASH, *self.keys], "left_anti"
            ).unionByName(changes_df)
        if base_segments and for_keys_of is not None:
            df = prune_by_keys(df, for_keys_of, self.keys)
        return df.drop(KEY_HASH)

    def upsert(
        self, changes_df: DataFrame, version: int, is_update: Column | None = None
    ) -> None:
        """Insert or replace rows. The input must have one row per key and is evaluated once.

        Replaying a version is a no-op. Callers that have already looked up the keys can avoid a second
        lookup by passing ``is_update``, which must be true for every row whose key exists in the table.
        """
        if self.has(version):
            return
        layout = self._layout()
        live_versions = {
            segment_version for segments in layout for segment_version, _ in segments
        }
        bucket = pmod(KEY_HASH, lit(len(layout))).alias(BUCKET)
        hashed_df = with_key_hash(changes_df, self.keys)
        if live_versions:
            staging_dir = self._stage_changes(
                hashed_df, version, layout, bucket, is_update
            )
        else:
            staging_dir = self._stage_first(hashed_df, version, layout, bucket)
        if staging_dir is None:
            return
        (staging_dir / LAYOUT).write_bytes(json.dumps(layout).encode())
        staging_dir.move_to(self._root / f"{VERSION}={version}")

        # Retain the files that the previous version references, since readers may still be using it.
        for expired_version in self._written_here.keys() - live_versions:
            self._written_here.pop(expired_version).delete()
        self._written_here[version] = staging_dir

    def _stage_first(
        self, rows: DataFrame, version: int, layout: Layout, bucket: Column
    ) -> OwnFolder | None:
        """Stage the initial load, if non-empty, and update ``layout``. With no compaction, one pass is enough."""
        staging_dir = self._stage(_rebalance_by_bucket(rows, bucket))
        bucket_ids = staging_dir.numbered(BUCKET)
        if not bucket_ids:
            staging_dir.delete()
            return None
        # Row counts only drive compaction and distinct keys hash evenly, so use one bucket's count for all.
        row_count = (
            rows.sparkSession.read.schema(rows.schema)
            .parquet((staging_dir / f"{BUCKET}={bucket_ids[0]}").path)
            .count()
        )
        for bucket_id in bucket_ids:
            layout[bucket_id].append([version, row_count])
        return staging_dir

    def _stage_changes(
        self,
        rows: DataFrame,
        version: int,
        layout: Layout,
        bucket: Column,
        is_update: Column | None,
    ) -> OwnFolder | None:
        """Stage any changes, compacting them with the segments that qualify by row count, and update ``layout``."""
        with tidy_scratch(), cached(rows):
            bucket_counts = rows.groupBy(bucket).count().collect()
            small_segments = []
            large_segments = []
            if not bucket_counts:
                return None
            for bucket_id, row_count in bucket_counts:
                segments = layout[bucket_id]
                while segments and segments[-1][1] <= SEGMENT_RATIO * row_count:
                    segment_version, segment_rows = segments.pop()
                    (
                        small_segments
                        if segment_rows < LARGE_SEGMENT_ROWS
                        else large_segments
                    ).append((segment_version, bucket_id))
                    row_count += segment_rows
                segments.append([version, row_count])
            return self._stage(
                self._fold(
                    rows.withColumn(VERSION, lit(version)),
                    small_segments,
                    large_segments,
                    bucket,
                    is_update,
                )
            )

    def _stage(self, rows: DataFrame) -> OwnFolder:
        return stage(
            rows.sortWithinPartitions(BUCKET, KEY_HASH), self._root, "parquet", [BUCKET]
        )

    def _fold(
        self,
        rows: DataFrame,
        small_segments: Sequence[tuple[int, int]],
        large_segments: Sequence[tuple[int, int]],
        bucket: Column,
        is_update: Column | None,
    ) -> DataFrame:
        """Compact ``rows`` and the given segments to the latest row per key, and add the bucket column.

        Each task holds only a few buckets. Large segments are already bucketed, so only their rows
        with duplicate keys are shuffled.
        """
        if small_segments:
            rows = self._segments(small_segments).unionByName(rows)
        if not large_segments:
            return _rebalance_by_bucket(
                self._newest(rows) if small_segments else rows, bucket
            )
        large_df = self._segments(large_segments)
        combined_df = large_df.unionByName(rows)
        bucket_ids = [bucket_id for _, bucket_id in (*small_segments, *large_segments)]
        if is_update is not None and len(set(bucket_ids)) == len(bucket_ids):
            # Each bucket compacts at most one segment, so only updated keys can be duplicated.
            duplicate_keys = RepeatedKeys(
                rows.filter(is_update), col(KEY_HASH), known=True
            )
        else:
            duplicate_keys = RepeatedKeys(combined_df, col(KEY_HASH))
        merged_df = self._newest(duplicate_keys.contested(combined_df)).unionByName(
            duplicate_keys.single(rows).drop(VERSION)
        )
        return _rebalance_by_bucket(merged_df, bucket).unionByName(
            duplicate_keys.single(large_df).select("*", bucket).drop(VERSION)
        )

    def _layout(self) -> Layout:
        if (version := self.version()) >= 0:
            return json.loads(
                (self._root / f"{VERSION}={version}" / LAYOUT).read_bytes()
            )
        return [
            []
            for _ in range(
                self._buckets or self._root.spark.sparkContext.defaultParallelism
            )
        ]

    def _segments(self, segments: Sequence[tuple[int, int]]) -> DataFrame:
        empty_df = with_key_hash(
            empty_dataframe(self._root.spark, self._schema), self.keys
        ).withColumn(VERSION, lit(0))
        if not segments:
            return empty_df
        paths = (
            f"{self._root.path}/{VERSION}={version}/{BUCKET}={bucket}"
            for version, bucket in segments
        )
        reader = self._root.spark.read.schema(empty_df.schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(*paths).drop(BUCKET)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, [KEY_HASH, *self.keys], [desc(VERSION)]).drop(
            VERSION
        )


def _rebalance_by_bucket(rows: DataFrame, bucket: Column) -> DataFrame:
    return rows.select("*", bucket).drop(VERSION).hint("rebalance", BUCKET)
