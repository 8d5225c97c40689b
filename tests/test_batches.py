"""Check that streaming results are unchanged when the topic is replayed as several out-of-order micro-batches."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from changetide.plans import sql
from changetide.plans.catalog import build_catalog
from changetide.sources.tables import Tables
from changetide.sources.topic import FolderTopic
from tests.compare import assert_matches_sql, connect_duckdb

NUM_BATCHES = 3
QUERIES = build_catalog()
STREAM_QUERY_NAMES = [
    name for name, query in QUERIES.items() if name.endswith("_stream") and query.sql
]


def write_batches(data_dir: str, output_dir: Path) -> None:
    """Split the topic into one Parquet file per batch, each spanning the full event-time range."""
    conn = connect_duckdb(data_dir)
    order_expr = 'hash("partition", "offset")'
    conn.execute(f"""
        CREATE TABLE cut AS
        SELECT "partition", "offset", ntile({NUM_BATCHES}) OVER (ORDER BY {order_expr}) AS batch FROM {sql.TOPIC_EVENTS}
    """)
    for batch in range(1, NUM_BATCHES + 1):
        batch_path = output_dir / f"{batch}.parquet"
        records_sql = 'SELECT topic_records.* FROM topic_records JOIN cut USING ("partition", "offset")'
        conn.sql(f"{records_sql} WHERE batch = {batch}").write_parquet(str(batch_path))
        os.utime(batch_path, (batch, batch))


@pytest.mark.parametrize(
    "name",
    [*STREAM_QUERY_NAMES, "capture_all", "decode_quarantine", "event_time_validation"],
)
def test_results_are_independent_of_batch_boundaries(
    spark, data_dir, tmp_path, monkeypatch, name
):
    write_batches(data_dir, tmp_path)
    topic = FolderTopic(spark, str(tmp_path), max_per_batch=1)
    monkeypatch.setattr(Tables, "topic", lambda self, streaming: topic.stream())
    assert (
        assert_matches_sql(
            QUERIES[name].run(spark, data_dir), QUERIES[name].sql, data_dir
        )
        > 0
    )
