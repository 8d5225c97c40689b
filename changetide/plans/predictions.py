"""Models trained on the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.models import bots, forecast, reverts, segments, topics
from changetide.sources.tables import Tables
from changetide.storage.scratch import scratch_path


def bot_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for bot-like behavior to detect unflagged bots.

    Returns one row per account with at least three events: whether most of its events are flagged,
    a ``score`` from 0 to 1, and its ``split``. Evaluate the model on the held-out 'test' accounts.
    """
    return bots.classify_accounts(Tables(spark, data_dir).archive())


def bot_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on the archive, then score every topic event.

    Returns one row per record with an event id: its nullable ``bot`` flag and a ``score`` from 0 to
    1 that uses neither the flag nor the user. ``unseen`` marks events that are not in the archive.
    """
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "bot-scores")
    bots.train_event_scorer(tables.archive(), f"{path}/model")
    job = bots.event_scores_job(
        tables.topic(streaming=True),
        f"{path}/model",
        tables.archive(),
        f"{path}/scores",
    )
    return job.catch_up()


def revert_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revert risk for the latest 25% of edits, training on the earlier ones.

    Returns one row per scored edit: a ``score`` from 0 to 1 for prioritizing the patrol queue, and
    the actual ``reverted`` label.
    """
    return reverts.score_revert_risk(Tables(spark, data_dir).archive())


def editor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster human users into five segments by editing volume, breadth and behavior.

    Returns one row per user with the four features and the ``segment``, from 1 (least active) to 5
    (most active).
    """
    return segments.segment_editors(Tables(spark, data_dir).archive())


def edit_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five-minute forecasts of human activity per server on an hour near the end of the archive.

    Returns 12 rows per server, each with the ``forecast`` for an interval, based only on earlier
    intervals, and the ``actual`` count.
    """
    return forecast.backtest_forecast(Tables(spark, data_dir).archive())


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to edit comments and compute each server's topic distribution.

    Returns one row per server and topic: the topic's ``top_words``, the server's number of
    ``comments``, and the topic's ``share`` of them.
    """
    return topics.fit_comment_topics(Tables(spark, data_dir).archive())
