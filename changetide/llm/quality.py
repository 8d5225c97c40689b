"""A byte-level quality classifier whose only input is the full document text."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, struct, xxhash64

from changetide.llm import byte_cnn
from changetide.llm.corpus import sanitize_text
from changetide.llm.labels import labelled_sample
from changetide.llm.steps import stored
from changetide.llm.tasks import ship_package, split_array
from changetide.storage.folders import Folder
from changetide.storage.scratch import tidy_scratch

MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 32 * 2**20
TRAINING_STEPS = 600
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ``byte_cnn``. Its weights (a few kilobytes) ship in the task closure, and scoring needs no shuffle."""

    network: byte_cnn.ByteCnn

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
        steps: int = TRAINING_STEPS,
    ) -> QualityClassifier:
        """Train on a ``labelled_sample`` of full texts, limited to ``max_rows`` rows and ``max_bytes`` in total.

        If the sample exceeds ``max_bytes``, the longest texts are dropped. Training is deterministic. With
        fewer than two classes, every text scores the smoothed label mean, which is 0.5 with no labels.
        """
        with tidy_scratch():
            sort_key = struct(
                octet_length("text").alias("size"),
                xxhash64("text", "label").alias("lot"),
            )
            sample = stored(
                labelled_sample(docs, labels, label_col, max_rows).withColumn(
                    "place", sort_key
                ),
                "examples",
            )
            # Only sizes go through the single-partition window. Texts are collected once they are known to fit.
            running_totals = sample.select(
                "place",
                F.sum("place.size").over(Window.orderBy("place")).alias("bytes"),
            )
            within_budget = sample.join(
                running_totals.filter(col("bytes") <= max_bytes), "place", "left_semi"
            )
            table = within_budget.toArrow().sort_by("place")
        return cls(
            byte_cnn.train(
                table["text"].combine_chunks(), table["label"].to_numpy(), steps
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for every input row, where ``score`` is the probability of label 1.

        Null text is scored as empty text, which is one chunk of padding. Long texts are processed in
        full, a few kilobytes at a time. Rows are scored independently, regardless of id. Other columns
        are ignored, and empty input yields empty output.
        """
        return docs.select("doc_id", self._score(docs.sparkSession).alias("score"))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez(buffer, **self.network._asdict())
        Folder(spark, path).write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        return cls(
            byte_cnn.ByteCnn(**np.load(io.BytesIO(Folder(spark, path).read_bytes())))
        )

    def _score(self, spark: SparkSession) -> Column:
        ship_package(spark)
        network = self.network

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([[], *map(network.probabilities, split_array(texts))])
            )

        return probability(sanitize_text())
