"""Mergeable approximate distinct counts in bounded memory (HyperLogLog)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    xxhash64,
)

from changetide.functions.columns import ColumnOrName

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(*columns: ColumnOrName) -> Column:
    """Aggregate non-null columns into an HLL sketch. Values are hashed first because sketches skip empty strings."""
    return hll_sketch_agg(xxhash64(*columns), HLL_LG_CONFIG_K)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    itself makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
