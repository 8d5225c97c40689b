"""Test models for label correctness, holdout accuracy and data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from changetide.models import bots, forecast, lda, reverts, segments, topics
from changetide.plans import content, predictions, sql
from changetide.session import session_settings
from changetide.sources.tables import Tables
from changetide.storage.scratch import materialize
from tests.builders import event, create_events_df, create_df
from tests.compare import assert_same_rows, connect_duckdb, rows


def area_under_roc(labelled_scores: list[tuple[bool, float]]) -> float:
    labels, scores = (pd.Series(column) for column in zip(*labelled_scores))
    assert scores.between(0, 1).all()
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_account_classifier_meets_auc_threshold_on_holdout(spark, data_dir):
    accounts = rows(predictions.bot_account_classifier(spark, data_dir))
    reference_sql = f"""
        SELECT "user", avg(bot::INTEGER) > 0.5, if(min("timestamp") % 4 = 0, 'test', 'train') FROM wiki_changes
        WHERE "user" IS NOT NULL AND bot IS NOT NULL AND {sql.HAS_VALID_TIMESTAMP} GROUP BY "user" HAVING count(*) >= 3
    """
    assert_same_rows(
        [account[:3] for account in accounts],
        connect_duckdb(data_dir).sql(reference_sql).fetchall(),
    )
    assert (
        area_under_roc(
            [(is_bot, score) for _, is_bot, split, score in accounts if split == "test"]
        )
        >= 0.8
    )


def test_account_scores_are_constant_when_training_set_has_no_bots(spark):
    events = [
        event(1, user="ann"),
        event(2, user="bob", minor=True),
        event(0, user="held out", bot=True),
    ] * 3
    assert {
        score
        for *_, score in rows(bots.classify_accounts(create_events_df(spark, events)))
    } == {0.5}


def test_event_scorer_meets_auc_threshold_on_unseen_events(spark, data_dir):
    scored_rows = rows(predictions.bot_score_stream(spark, data_dir))
    reference_sql = f"""
        SELECT "partition", "offset", bot, meta.id NOT IN (SELECT meta.id FROM wiki_changes WHERE meta.id IS NOT NULL)
        FROM {sql.TOPIC_EVENTS} WHERE meta.id IS NOT NULL
    """
    assert_same_rows(
        [row[:4] for row in scored_rows],
        connect_duckdb(data_dir).sql(reference_sql).fetchall(),
    )
    assert (
        area_under_roc(
            [
                (bot, score)
                for *_, bot, unseen, score in scored_rows
                if unseen and bot is not None
            ]
        )
        >= 0.7
    )


def test_event_scorer_ignores_bot_flag_and_user_and_handles_nulls(spark, inbox, out):
    archive_df = create_events_df(
        spark,
        [event(bot=True, comment="run 7: sync"), event(comment="fix a typo")] * 20,
    )
    bots.train_event_scorer(archive_df, f"{out}/model")
    inbox.send(
        event(uid="a", comment="run 9: sync", bot=False, user="ann"),
        event(uid="b", comment="run 9: sync", bot=None, user="SyncBot"),
        event(uid="c", comment="fix a link"),
        {"meta": {"id": "d"}},
    )
    job = bots.event_scores_job(
        inbox.stream(), f"{out}/model", archive_df, f"{out}/scores"
    )
    bot_score, same_comment_score, human_score, null_fields_score = (
        row[-1] for row in sorted(rows(job.catch_up()))
    )
    assert (
        bot_score == same_comment_score > 0.5 > human_score
        and 0 <= null_fields_score <= 1
    )


def test_revert_model_meets_auc_threshold_on_temporal_holdout(spark, data_dir):
    scored_rows = rows(predictions.revert_risk_model(spark, data_dir))
    reference_sql = f"""
        WITH edits AS (SELECT * FROM {content.REVISIONS_SQL} WHERE old_size IS NOT NULL)
        SELECT server_name, title, revision_no,
               (server_name, title, revision_no + 1)
               IN (SELECT (server_name, title, revision_no) FROM {content.REVERTS_SQL})
        FROM edits WHERE made > (SELECT {sql.percentile("list_sort(list(made))", 75)} FROM edits)
    """
    assert_same_rows(
        [row[:4] for row in scored_rows],
        connect_duckdb(data_dir).sql(reference_sql).fetchall(),
    )
    assert area_under_roc([row[3:] for row in scored_rows]) >= 0.65


def test_revert_risk_ignores_patrolled_flag_and_future_events(spark, data_dir):
    archive_df = Tables(spark, data_dir).archive()
    scores_before = {
        row[:3]: row[4] for row in rows(reverts.score_revert_risk(archive_df))
    }
    [(cutoff,)] = (
        connect_duckdb(data_dir)
        .sql('SELECT quantile_disc("timestamp", 0.9) FROM wiki_changes')
        .fetchall()
    )
    user_col = when(
        col("user").isNotNull() & (col("timestamp") > cutoff), "someone"
    ).otherwise(col("user"))
    modified_df = archive_df.withColumns(
        {"patrolled": ~col("patrolled"), "user": user_col}
    )
    scores_after = {
        row[:3]: row[4] for row in rows(reverts.score_revert_risk(modified_df))
    }
    pre_cutoff_sql = f"SELECT server_name, title, revision_no FROM {content.REVISIONS_SQL} WHERE made <= {cutoff}"
    pre_cutoff_keys = (
        scores_before.keys() & connect_duckdb(data_dir).sql(pre_cutoff_sql).fetchall()
    )
    assert pre_cutoff_keys and all(
        scores_after[key] == pytest.approx(scores_before[key])
        for key in pre_cutoff_keys
    )


def test_editor_clusters_are_compact_and_converged(spark, data_dir):
    users = rows(predictions.editor_segments(spark, data_dir))
    reference_sql = f"""
        SELECT "user", ln(1 + count(*)), ln(1 + count(DISTINCT (server_name, title)) FILTER ({sql.HAS_PAGE})),
               ln(1 + count(DISTINCT server_name)), count(*) FILTER (minor) / count(*)
        FROM wiki_changes WHERE {sql.IS_KNOWN_HUMAN} GROUP BY "user"
    """
    assert_same_rows(
        [user[:5] for user in users],
        connect_duckdb(data_dir).sql(reference_sql).fetchall(),
    )
    points = np.array([user[1:5] for user in users])
    labels = np.array([user[5] for user in users])
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    events_df = create_events_df(
        spark, [event(user="ann"), event(user="bob"), *[event(user="eve")] * 9]
    )
    assert {
        user: rest[-1] for user, *rest in rows(segments.segment_editors(events_df))
    } == {"ann": 1, "bob": 1, "eve": 2}


def test_forecast_outperforms_weaker_moving_average_baseline(spark, data_dir):
    events_sql = f"""
        SELECT "timestamp", server_name FROM wiki_changes WHERE NOT bot AND server_name IS NOT NULL AND {sql.HAS_VALID_TIMESTAMP}
    """
    events = sorted(connect_duckdb(data_dir).sql(events_sql).fetchall())
    holdout_start = events[math.ceil(0.9 * len(events)) - 1][0] // 3600 * 3600
    counts = Counter((server, timestamp // 300 * 300) for timestamp, server in events)
    servers = {server for timestamp, server in events if timestamp < holdout_start}
    forecast_rows = rows(predictions.edit_rate_forecast(spark, data_dir))
    expected = [
        (server, slot, counts[server, slot])
        for server in servers
        for slot in range(holdout_start, holdout_start + 3600, 300)
    ]
    assert_same_rows([row[:3] for row in forecast_rows], expected)

    def compute_moving_average_sse(window_size: int) -> float:
        lags = range(1, window_size + 1)
        means = (
            sum(counts[server, slot - 300 * lag] for lag in lags) / window_size
            for server, slot, _ in expected
        )
        return sum((mean - actual) ** 2 for mean, (*_, actual) in zip(means, expected))

    forecast_sse = sum(
        (predicted - actual) ** 2 for *_, actual, predicted in forecast_rows
    )
    assert forecast_sse <= 0.95 * max(
        compute_moving_average_sse(1), compute_moving_average_sse(12)
    )
    assert min(predicted for *_, predicted in forecast_rows) >= 0


def test_forecast_has_no_target_leakage(spark):
    steady_events = [event(300 * slot) for slot in range(120) for _ in range(3)]
    baseline_rows, spike_rows = (
        sorted(rows(forecast.backtest_forecast(create_events_df(spark, events))))
        for events in (
            steady_events + [event(300 * 119)] * 10,
            steady_events + [event(300 * 114)] * 10,
        )
    )
    assert [row[3] for row in spike_rows[:7]] == pytest.approx(
        [row[3] for row in baseline_rows[:7]]
    )
    assert spike_rows[7][3] > baseline_rows[7][3] == pytest.approx(3, rel=0.1)


def test_forecast_fits_on_short_history(spark):
    steady_events = [event(300 * slot) for slot in range(6, 18) for _ in range(50)]
    first_slot = min(
        rows(forecast.backtest_forecast(create_events_df(spark, steady_events)))
    )
    # Weighting the five moving averages equally would predict 37.5.
    assert first_slot[2:] == (50, pytest.approx(50, abs=3))


def test_topic_model_separates_servers_with_disjoint_vocabularies(spark):
    rng = random.Random(6)
    vocabularies = {
        "ball": "goal match league coach score team cup fans",
        "sky": "star orbit moon comet dust sun void light",
    }
    events = [
        event(
            server_name=server,
            comment=" ".join(rng.choices(words.split(), k=6)) + " [[Ignored link]]",
        )
        for server, words in vocabularies.items()
        for _ in range(300)
    ]
    topic_shares = rows(
        topics.fit_comment_topics(
            create_events_df(spark, events + [event(comment="123")]), topics=2
        )
    )
    dominant_topics = {
        server: (set(words.split()), comments)
        for server, _, words, comments, share in topic_shares
        if share > 0.8
    }
    assert dominant_topics == {
        server: (set(words.split()), 300) for server, words in vocabularies.items()
    }


def test_server_with_only_rare_words_has_topic_distribution(spark):
    words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=3), 12_000)
    ]
    events = [
        event(comment=" ".join(words[start : start + 200] * 2))
        for start in range(0, len(words), 200)
    ]
    events += [event(server_name="rare", comment="zebra")]
    shares_df = topics.fit_comment_topics(
        create_events_df(spark, events), topics=2, iterations=2
    )
    assert dict(rows(shares_df.groupBy("server_name").sum("share"))) == pytest.approx(
        {"en.wikipedia.org": 1, "rare": 1}
    )


@pytest.mark.parametrize(("count", "seed"), [(300, 7), (1, 0)])
def test_batched_lda_matches_mllib(spark, count, seed):
    rng = random.Random(seed)
    tokenized_docs = [
        (doc_id, rng.choices(ascii_lowercase, k=rng.choice([1, 3, 8, 200])))
        for doc_id in range(count)
    ]
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=64)
    features_df = hashing_tf.transform(
        create_df(spark, tokenized_docs, "id int, words array<string>")
    ).drop("words")
    documents_df = materialize(features_df.repartition(3), "documents")
    mllib_model = LDA(
        k=4, maxIter=6, subsamplingRate=1.0, learningOffset=1.0, seed=seed
    ).fit(documents_df)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        model = lda.fit(documents_df, topics=4, iterations=6, seed=seed)
        distributions = dict(model.transform(documents_df).collect())

    assert model.weights == pytest.approx(mllib_model.topicsMatrix().toArray())
    assert model.prior == pytest.approx(
        mllib_model.estimatedDocConcentration().toArray()
    )
    assert model.leading_features(5) == [
        topic.termIndices for topic in mllib_model.describeTopics(5).collect()
    ]
    assert len(distributions) == count
    for document in mllib_model.transform(documents_df).collect():
        assert distributions[document.id] == pytest.approx(
            document.topicDistribution.toArray()
        )


def test_topic_inference_uses_arrow_batches_instead_of_row_udf(spark, capsys):
    topics.fit_comment_topics(
        create_events_df(spark, [event(comment="fixed a typo")]), topics=2, iterations=1
    ).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "UDF(features" not in plan


def test_topic_shares_sum_to_one_per_server(spark, any_dir):
    totals = defaultdict(float)
    for server, *_, share in rows(predictions.comment_topics(spark, any_dir)):
        totals[server] += share
    assert totals and all(total == pytest.approx(1) for total in totals.values())


@pytest.mark.parametrize(
    "model",
    [
        predictions.bot_account_classifier,
        predictions.bot_score_stream,
        predictions.revert_risk_model,
        predictions.editor_segments,
        predictions.edit_rate_forecast,
        predictions.comment_topics,
    ],
)
def test_predictions_are_finite_for_edge_case_rows(spark, awkward_dir, model):
    # Observing a metric makes the session non-serializable, so models must not capture it in a task closure.
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("id")).collect()
    outputs = [row[-1] for row in rows(model(session, awkward_dir))]
    assert outputs and all(math.isfinite(output) and output >= 0 for output in outputs)
