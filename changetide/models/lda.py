"""Latent Dirichlet allocation for many short documents, using online variational Bayes.

MLlib's ``LDA`` runs inference one document at a time, so overhead dominates for short documents. Here each
task vectorizes it over thousands. Hyperparameters and random draws match ``LDA(subsamplingRate=1.0,
learningOffset=1.0)``, so the same seed produces the same model, up to rounding.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt
from pyspark.sql.types import StructType

from changetide.llm.tasks import ship_package, split_batches

LEARNING_OFFSET, LEARNING_DECAY = 1.0, 0.51
INIT_GAMMA_SHAPE = 100.0

# A fitted MLlib model uses this seed for inference, regardless of its training seed.
INFERENCE_SEED = 1_421_925_485

# A document has converged once the mean absolute change in its topic weights is at most this value.
TOLERANCE = 1e-3

# Prevents division by zero when a word has zero weight in every topic.
EPSILON = 1e-100

# Series coefficients for digamma(y + 1/2) - log(y), in ascending powers of 1 / y^2.
BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6, -3617 / 510)
DIGAMMA_SERIES = [
    (1 - 2 / 4**power) * number / (2 * power)
    for power, number in enumerate(BERNOULLI, 1)
]


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: the feature-by-topic ``weights`` matrix and the document-topic ``prior``."""

    weights: np.ndarray
    prior: np.ndarray

    def leading_features(self, top_n: int) -> list[list[int]]:
        """Return the indices of each topic's ``top_n`` features, by descending weight."""
        return np.argsort(-self.weights, axis=0, kind="stable")[:top_n].T.tolist()

    def affinities(self) -> np.ndarray:
        """Return the feature-by-topic affinity matrix, ``exp(E[log beta])``."""
        return np.exp(_dirichlet_expectation(self.weights.T)).T.copy()

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace each document's ``features`` with its topic distribution, ``shares``."""
        spark, prior = documents.sparkSession, self.prior
        ship_package(spark)
        affinities = spark.sparkContext.broadcast(self.affinities())
        (initial_weights,) = _init_topic_weights(spark, [INFERENCE_SEED], len(prior))

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "indices"):
                sizes, feature_indices, counts = _unpack_batch(batch)
                topic_weights = _infer_topic_weights(
                    sizes,
                    affinities.value[feature_indices],
                    counts,
                    prior,
                    initial_weights,
                )
                shares = (
                    topic_weights / topic_weights.sum(axis=1, keepdims=True)
                ).ravel()
                column = pa.FixedSizeListArray.from_arrays(shares, len(prior)).cast(
                    pa.list_(pa.float64())
                )
                yield batch.drop_columns(["indices", "values"]).append_column(
                    "shares", column
                )

        schema = StructType(
            [
                *documents.drop("features").schema,
                *StructType.fromDDL("shares array<double>"),
            ]
        )
        return _vectors_to_arrays(documents).mapInArrow(infer_partition, schema)


def fit(documents: DataFrame, topics: int, iterations: int, seed: int) -> TopicModel:
    """Fit a topic model on materialized ``features``, which must be non-empty sparse vectors of word counts.

    Each iteration scans all documents and samples about as many with replacement. Only model-sized
    aggregates are collected to the driver.
    """
    spark = documents.sparkSession
    ship_package(spark)
    initial_model = LDA(k=topics, maxIter=0, seed=seed).fit(documents.limit(1))
    model = TopicModel(
        initial_model.topicsMatrix().toArray(), np.full(topics, 1 / topics)
    )
    rng = spark._jvm.java.util.Random(seed)
    # Skip the first seed, which MLlib used to initialize the topics.
    _, *seeds = (rng.nextLong() for _ in range(1 + 2 * iterations))

    documents = _vectors_to_arrays(
        documents.select("features", monotonically_increasing_id().alias("document"))
    )
    num_partitions = documents.rdd.getNumPartitions()
    steps = 0
    for _ in range(iterations):
        sample = documents.sample(withReplacement=True, fraction=1.0, seed=seeds.pop(0))
        expected_counts, log_share_sums, num_docs = _compute_sufficient_stats(
            sample,
            model,
            _init_topic_weights(
                spark, range(seeds[0], seeds[0] + num_partitions), topics
            ),
        )
        if num_docs:
            seeds, steps = seeds[1:], steps + 1
            learning_rate = (LEARNING_OFFSET + steps) ** -LEARNING_DECAY
            weights = (1 - learning_rate) * model.weights + learning_rate * (
                expected_counts + 1 / topics
            )
            model = TopicModel(
                weights,
                _update_prior(model.prior, log_share_sums / num_docs, learning_rate),
            )
    return model


def _compute_sufficient_stats(
    documents: DataFrame, model: TopicModel, initial_weights_by_partition: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return expected word counts by feature and topic, summed expected log topic shares, and the document count."""
    affinities = documents.sparkSession.sparkContext.broadcast(model.affinities())
    prior = model.prior
    topic_columns = [f"topic_{topic}" for topic in range(len(prior))]
    # One row per feature, followed by one for the log shares and one for the document count.
    shape = (len(model.weights) + 2, len(prior))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        initial_weights = initial_weights_by_partition[TaskContext.get().partitionId()]
        for batch in split_batches(batches, "indices"):
            _, first_indices, sample_counts = np.unique(
                batch["document"].to_numpy(), return_index=True, return_counts=True
            )
            sizes, feature_indices, counts = _unpack_batch(batch.take(first_indices))
            word_affinities = affinities.value[feature_indices]
            topic_weights = _infer_topic_weights(
                sizes, word_affinities, counts, prior, initial_weights
            )
            word_topic_weights = (
                np.repeat(_exp_digamma(topic_weights), sizes, axis=0) * word_affinities
            )
            scale = (
                counts
                * np.repeat(sample_counts, sizes)
                / (word_topic_weights.sum(axis=1) + EPSILON)
            )
            np.add.at(totals, feature_indices, word_topic_weights * scale[:, None])
            totals[-2] += (
                _dirichlet_expectation(topic_weights) * sample_counts[:, None]
            ).sum(axis=0)
            totals[-1] += sample_counts.sum()
        row_indices = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [row_indices, *totals[row_indices].T], ["line", *topic_columns]
        )

    partial_sums = documents.mapInArrow(
        aggregate_partition,
        ", ".join(["line bigint", *(f"{name} double" for name in topic_columns)]),
    )
    row_indices, *columns = (
        partial_sums.groupBy("line").sum(*topic_columns).toArrow().columns
    )
    affinities.destroy()
    totals = np.zeros(shape)
    totals[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    return totals[:-2], totals[-2], totals[-1, 0]


def _infer_topic_weights(
    sizes: np.ndarray,
    word_affinities: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Infer topic weights per document. Each document converges independently of the others in its batch."""
    final_weights = np.empty((len(sizes), len(prior)))
    doc_indices = np.arange(len(sizes))
    # Use one row per topic so that each operation is vectorized along the longer axis.
    word_affinities = word_affinities.T.copy()
    weights = np.tile(initial_weights[:, None], len(sizes))
    while len(doc_indices):
        word_to_doc = np.repeat(np.arange(len(sizes)), sizes)
        offsets = np.cumsum(sizes) - sizes
        active = np.ones(len(sizes), dtype=bool)
        # Keep converged documents in the arrays until there are enough to justify the cost of a copy.
        while np.count_nonzero(active) > 0.8 * len(active):
            doc_affinities = _exp_digamma(weights)
            scale = counts / (
                np.einsum(
                    "tw,tw->w",
                    doc_affinities.take(word_to_doc, axis=1),
                    word_affinities,
                )
                + EPSILON
            )
            previous_weights = weights
            weights = (
                doc_affinities
                * np.add.reduceat(word_affinities * scale, offsets, axis=1)
                + prior[:, None]
            )
            converged = active & ~(
                np.abs(weights - previous_weights).mean(axis=0) > TOLERANCE
            )
            final_weights[doc_indices[converged]] = weights[:, converged].T
            active &= ~converged
        word_affinities = word_affinities.compress(active[word_to_doc], axis=1)
        counts = counts[active[word_to_doc]]
        doc_indices = doc_indices[active]
        sizes = sizes[active]
        weights = weights.compress(active, axis=1)
    return final_weights


def _update_prior(
    prior: np.ndarray, mean_log_shares: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, provided all components stay positive."""
    gradient = mean_log_shares - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    shift = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - learning_rate * (gradient - shift) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


def _init_topic_weights(
    spark: SparkSession, seeds: Sequence[int], topics: int
) -> np.ndarray:
    """Sample initial topic weights for each seed from a gamma distribution with mean 1."""
    jvm, initial_weights = spark._jvm, []
    mersenne_twister = jvm.org.apache.commons.math3.random.MersenneTwister
    distributions = jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    rand_basis = distributions.RandBasis
    # Pass the seed as two ints: Py4J would send a small seed as a 32-bit int, which yields a different sequence.
    seed_halves = spark.sparkContext._gateway.new_array(jvm.int, 2)
    for seed in seeds:
        seed_halves[0], seed_halves[1] = struct.unpack(
            ">ii", (seed % 2**64).to_bytes(8)
        )
        distribution = gamma(
            INIT_GAMMA_SHAPE,
            1 / INIT_GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed_halves)),
        )
        initial_weights.append([distribution.draw() for _ in range(topics)])
    return np.array(initial_weights)


def _vectors_to_arrays(documents: DataFrame) -> DataFrame:
    vector = unwrap_udt("features")
    return documents.withColumns(
        {name: vector[name] for name in ("indices", "values")}
    ).drop("features")


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of features per document, the flattened feature indices, and the flattened counts."""
    indices = batch["indices"]
    return (
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    return (
        np.log(
            _exp_digamma(alpha + 1) / _exp_digamma(alpha.sum(axis=-1, keepdims=True))
        )
        - 1 / alpha
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` for ``x > 0`` from the asymptotic series at ``x + 6`` and six recurrence steps, in pairs."""
    shifted_x, pair_product = x + 5.5, x * (x + 5)
    inverse_square = 1 / (shifted_x * shifted_x)
    series = np.zeros_like(x)
    for coefficient in reversed(DIGAMMA_SERIES):
        series += coefficient
        series *= inverse_square
    series -= (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Match MLlib's digamma, which is lower by up to 3e-9; documents split between two topics would amplify the gap.
    inverse_square = 1 / np.maximum(x, x - np.floor(x) + 49) ** 2
    series -= inverse_square * inverse_square * (1 / 60 - inverse_square / 126)
    return shifted_x * np.exp(series)


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute ``trigamma(x)`` for ``x > 0`` from the asymptotic series at ``x + 30`` and the recurrence relation."""
    series = np.polyval([1 / 42, 0, -1 / 30, 0, 1 / 6, 1 / 2, 1, 0], 1 / (x + 30))
    return series + sum((x + step) ** -2 for step in range(30))
