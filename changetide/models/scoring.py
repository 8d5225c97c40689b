"""Logistic regression helpers that produce scores from 0 to 1.

If the training data lacks either class, no model is fitted and every row gets the same score. A
freshly fitted model is never applied directly: its training summary references the session, which
cannot be serialized to tasks once any of its queries has used an ``Observation``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit

from changetide.storage.scratch import cached

NEUTRAL_SCORE = 0.5


def fit_score_column(
    train_df: DataFrame, label: Column, features: Collection[str]
) -> Column:
    """Fit a classifier for a boolean ``label`` on numeric columns and return its score as a column expression."""
    model = _fit(build_assembler(features).transform(train_df), label)
    if model is None:
        return lit(NEUTRAL_SCORE)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def train_and_save_scorer(
    train_df: DataFrame, label: Column, featurizer: Transformer, path: str, **options
) -> None:
    """Fit a classifier for a boolean ``label`` on the ``features`` from ``featurizer``, and save both to a new folder."""
    model = _fit(featurizer.transform(train_df), label, **options)
    PipelineModel([featurizer, model] if model else [featurizer]).save(path)


def with_saved_score(df: DataFrame, path: str) -> DataFrame:
    """Add a ``score`` column to a batch or streaming DataFrame using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(df)
    score = (
        vector_to_array(col("probability"))[1]
        if "probability" in scored.columns
        else lit(NEUTRAL_SCORE)
    )
    return scored.select(*df.columns, score.alias("score"))


def to_numeric_features(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to named double columns, replacing nulls with 0."""
    return [
        coalesce(feature.cast("double"), lit(0.0)).alias(name)
        for name, feature in features.items()
    ]


def build_assembler(features: Collection[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _fit(
    train_df: DataFrame, label: Column, **options
) -> LogisticRegressionModel | None:
    with cached(
        train_df.select("features", label.cast("double").alias("label"))
    ) as examples:
        if examples.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(
            **{"regParam": 0.01, "maxIter": 30, "tol": 1e-4, **options}
        ).fit(examples)
