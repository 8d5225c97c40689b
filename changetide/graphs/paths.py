"""All-pairs shortest paths in a directed graph."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log2, zeroifnull

from changetide.operators.joins import null_safe_join, prefilter_by_keys
from changetide.storage.scratch import scratch_path

# Maximum candidates per known path that a stride of more than one hop may generate.
CANDIDATES_PER_PATH = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, steps)`` for all pairs reachable via distinct edges ``(source, target)``, including cycles.

    Once all shortest paths up to some length are known, each longer one has a prefix of exactly
    that length (the frontier). Extending the frontier by all known paths doubles the length, which
    covers a long chain in few iterations but produces many duplicates in a dense graph. Each
    iteration therefore first finds the longest stride within its candidate budget. It appends only
    new paths, and prefilters the known paths by join key before they are shuffled.
    """
    paths = edges.select("source", "target", lit(1).alias("steps"))
    scratch_dir = scratch_path(edges.sparkSession, "paths")
    reader = edges.sparkSession.read.schema(paths.schema)
    new_paths, length = paths, 1
    while True:
        new_paths.write.parquet(scratch_dir, mode="append")
        paths = reader.parquet(scratch_dir)
        frontier = paths.filter(col("steps") == length).select(
            "source", col("target").alias("via")
        )
        suffixes = prefilter_by_keys(
            paths.withColumnRenamed("source", "via"), frontier, ["via"]
        )
        stride = min(
            _max_stride_within_budget(
                frontier, suffixes, CANDIDATES_PER_PATH * paths.count()
            ),
            length,
        )
        if not stride:
            return paths
        candidates = null_safe_join(
            frontier, suffixes.filter(col("steps") <= stride), ["via"]
        )
        shortest = candidates.groupBy("source", "target").agg(
            (F.min("steps") + length).alias("steps")
        )
        new_paths = shortest.join(
            prefilter_by_keys(paths, frontier, ["source"]),
            ["source", "target"],
            "left_anti",
        )
        length += stride


def _max_stride_within_budget(
    frontier: DataFrame, suffixes: DataFrame, budget: int
) -> int:
    """Return the largest power-of-two stride whose join output fits ``budget`` (at least 1), or 0 if the join is empty."""
    buckets = (
        null_safe_join(suffixes, frontier.groupBy("via").count(), ["via"], "left")
        .groupBy(ceil(log2("steps")).alias("power"))
        .agg(zeroifnull(F.sum("count")).alias("candidates"))
        .collect()
    )
    buckets.sort()
    if not any(bucket.candidates for bucket in buckets):
        return 0
    costs = accumulate(bucket.candidates for bucket in buckets)
    return max(
        (2**bucket.power for bucket, cost in zip(buckets, costs) if cost <= budget),
        default=1,
    )
