"""Tests for the feed-to-archive transport audits, covering edge cases absent from the stored tables."""

from __future__ import annotations

import itertools

from changetide.analytics import transport
from tests.builders import event, create_events_df
from tests.compare import assert_same_rows


def test_detects_gaps_within_and_between_offset_blocks(spark):
    offsets_by_partition = [
        [-130, -65, -64, -1, 0, 2, 63, 64, 65, 127, 129, 1000, *range(1024, 1160)],
        [2**63 - 70, 2**63 - 3, 2**63 - 1],
        [-(2**63), -(2**63) + 2],
        [5],
    ]
    events = [
        event(meta={"topic": "t", "partition": partition, "offset": offset, "dt": dt})
        for partition, offsets in enumerate(offsets_by_partition)
        for offset in offsets
        for dt in (None, f"{offset}b", f"{offset}a")
    ]
    expected = [
        ("t", partition, lower + 1, upper - 1, upper - lower - 1, f"{upper}a")
        for partition, offsets in enumerate(offsets_by_partition)
        for lower, upper in itertools.pairwise(offsets)
        if upper - lower > 1
    ]
    assert_same_rows(
        transport.feed_offset_gaps(create_events_df(spark, events)), expected
    )
