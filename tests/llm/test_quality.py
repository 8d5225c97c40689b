from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from changetide.llm import byte_cnn, queries
from changetide.llm.byte_cnn import ByteCnn
from changetide.llm.labels import labelled_sample
from changetide.llm.quality import QualityClassifier
from tests.builders import create_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    compute_holdout_recall,
    generate_text,
)


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return generate_text(seed, 20).upper().replace(" ", "!! ")


def create_labels_df(spark, label_rows):
    return create_df(spark, label_rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    train_rows = [
        (
            n,
            generate_text(n, 10 + 7 * n)
            + (f" {generate_junk_text(n)}" if n % 2 else ""),
        )
        for n in range(80)
    ]
    labels_df = create_labels_df(spark, [(n, 1 - n % 2) for n in range(80)])
    return QualityClassifier.fit(
        create_documents_df(spark, train_rows), labels_df, steps=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCnn(
        *(array + rng.normal(0, 0.02, array.shape) for array in ByteCnn.initial(rng))
    )
    texts = pa.array([generate_text(1, 40), generate_junk_text(2), ""])
    labels = np.array([1, 0, 1])

    def compute_loss(model: ByteCnn) -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).sum()

    gradients, _ = network.gradients(texts, labels, np.ones(3))
    for name, weights in network._asdict().items():
        step = rng.normal(0, 1e-7, weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network._replace(**{name: weights - step}))
        assert (getattr(gradients, name) * step).sum() == pytest.approx(
            loss_delta / 2, rel=1e-2
        ), name


@pytest.mark.parametrize("chunks", [1, 3])
def test_scores_and_gradients_are_independent_of_chunk_batch_size(chunks, monkeypatch):
    rng = np.random.default_rng(2)
    network = ByteCnn(
        *(array + rng.normal(0, 0.02, array.shape) for array in ByteCnn.initial(rng))
    )
    batch = (
        pa.array([generate_text(1, 90), "", "ab" * 400, generate_junk_text(2)]),
        np.array([1, 1, 0, 0]),
        np.ones(4),
    )
    expected_gradients, expected_errors = network.gradients(*batch)
    monkeypatch.setattr(byte_cnn, "_CHUNKS_AT_ONCE", chunks)
    chunked_gradients, chunked_errors = network.gradients(*batch)
    for actual, expected in zip(
        [*chunked_gradients, chunked_errors], [*expected_gradients, expected_errors]
    ):
        assert actual == pytest.approx(expected, abs=1e-5)


def test_gradient_peak_memory_is_bounded_for_long_text():
    network = ByteCnn.initial(np.random.default_rng(3))
    texts = pa.array([LONG_TEXT * 4])
    tracemalloc.start()
    network.gradients(texts, np.ones(1), np.ones(1))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes


def test_batched_scores_match_individual_scores(classifier):
    texts = ["x" * 124, generate_junk_text(1), "", generate_text(2), "y" * 125, "é"]
    individual_scores = [
        classifier.network.probabilities(pa.array([text]))[0] for text in texts
    ]
    assert classifier.network.probabilities(pa.array(texts)) == pytest.approx(
        individual_scores, abs=1e-5
    )


def test_detects_junk_at_end_of_long_text(spark, classifier):
    docs_df = create_documents_df(
        spark,
        [
            (1, LONG_TEXT),
            (2, f"{LONG_TEXT} {generate_junk_text(1)}"),
            (3, generate_text(500)),
            (3, generate_text(500)),
        ],
    )
    assert_same_rows(
        classifier.keep_good(docs_df), [rows(docs_df)[i] for i in (0, 2, 3)]
    )


def test_reloaded_classifier_scores_every_edge_case_row(spark, classifier, out):
    classifier.save(spark, out)
    scores = classifier.network.probabilities(
        pa.array([text or "" for _, text in EDGE_CASE_ROWS])
    )
    actual = rows(
        QualityClassifier.load(spark, out).score(
            create_documents_df(spark, EDGE_CASE_ROWS)
        )
    )
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-5))
        for (doc_id, _), score in zip(EDGE_CASE_ROWS, scores)
    ]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(("pairs", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, pairs, score):
    docs_df = create_documents_df(spark, [(1, generate_text(1)), (2, None)])
    scores_df = QualityClassifier.fit(docs_df, create_labels_df(spark, pairs)).score(
        docs_df
    )
    assert rows(scores_df) == [(doc_id, pytest.approx(score)) for doc_id in (1, 2)]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        QualityClassifier.fit(docs_df, create_labels_df(spark, [(1, 0)]))
        .score(docs_df)
        .isEmpty()
    )


def test_sample_is_bounded_and_skips_invalid_or_conflicting_labels(spark):
    docs_df = create_documents_df(spark, [(n, f"text {n}") for n in [*range(200), 3]])
    noisy_labels_df = create_labels_df(
        spark, [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (3, 1), (3, 1), (999, 0)]
    )
    assert rows(labelled_sample(docs_df, noisy_labels_df, "quality", 10)) == [
        ("text 3", 1)
    ]
    valid_labels_df = create_labels_df(spark, [(n, n % 2) for n in range(200)])
    sample = rows(labelled_sample(docs_df, valid_labels_df, "quality", 10))
    assert len(sample) == 10
    assert_same_rows(
        labelled_sample(docs_df.repartition(3), valid_labels_df, "quality", 10), sample
    )


def test_fit_drops_longest_texts_when_max_bytes_is_exceeded(spark):
    docs_df = create_documents_df(spark, [(1, "a" * 10), (2, "b" * 20), (3, "c" * 30)])
    model = QualityClassifier.fit(
        docs_df, create_labels_df(spark, [(1, 1), (2, 1), (3, 0)]), max_bytes=59
    )
    assert [score for _, score in rows(model.score(docs_df))] == pytest.approx(
        [0.75] * 3
    )


def test_query_meets_holdout_recall_thresholds(spark, larger_dir):
    junk_recall, good_recall = compute_holdout_recall(
        queries.quality_scores(spark, larger_dir), larger_dir, "quality"
    )
    assert junk_recall >= 0.9 and good_recall >= 0.99
