"""Publish events to the topic from the live feed or the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changetide.operators.codec import (
    encode_changes,
    encode_envelope,
    extract_feed_payloads,
)
from changetide.sources.topic import Topic
from changetide.streaming.jobs import StreamJob


def relay_job(
    captures: DataFrame, topic: Topic, checkpoint_path: str | None = None
) -> StreamJob:
    """Publish each feed payload as an envelope with no key. Kafka topics require a ``checkpoint_path``."""
    return topic.publisher(
        encode_envelope(extract_feed_payloads(captures)), checkpoint_path
    )


def republish(events: DataFrame, topic: Topic) -> None:
    """Publish archived events in the envelope format, so that consumers can replay history."""
    topic.publish(encode_envelope(encode_changes(events)))
