"""Forecast each server's human activity five minutes ahead."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    when,
    zeroifnull,
)

from changetide.functions.clock import HOUR, MINUTE, floor_to
from changetide.models.scoring import to_numeric_features
from changetide.operators.events import filter_not_null, humans, filter_valid_timestamps
from changetide.operators.percentiles import overall_percentile
from changetide.storage.scratch import materialize

SLOT_SECONDS = 5 * MINUTE

# The forecast is a weighted sum of moving averages over these lookback windows.
LOOKBACK_SLOTS = (1, 3, 6, 12, 24)
# Strength of the regularization towards equal weights, roughly equivalent to one event.
RIDGE_PENALTY = 1.0


def backtest_forecast(events: DataFrame, test_percent: int = 90) -> DataFrame:
    """Return forecast and actual counts for the hour containing the ``test_percent``-th percentile of event times.

    A single model for all servers is fitted on the slots before that hour, and each forecast uses
    only earlier slots.
    """
    events = filter_valid_timestamps(
        filter_not_null(humans(events), "server_name")
    ).withColumn("slot", floor_to(SLOT_SECONDS))
    test_hour = (overall_percentile(events, "slot", test_percent) or 0) // HOUR * HOUR
    moving_averages = {
        f"mean_of_{lookback}": F.sum(
            when(col("age").between(1, lookback), col("count"))
        )
        / lookback
        for lookback in LOOKBACK_SLOTS
    }
    # Explode each count into the slots whose lookback includes it; missing slots are treated as all zeros.
    slots = materialize(
        events.groupBy("server_name", "slot")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(max(LOOKBACK_SLOTS)))))
        .groupBy("server_name", (col("slot") + col("age") * SLOT_SECONDS).alias("slot"))
        .agg(
            F.sum(when(col("age") == 0, col("count")).otherwise(0)).alias("actual"),
            *to_numeric_features(moving_averages),
        ),
        "slots",
    )
    train_df = slots.filter(col("slot") < test_hour)
    test_slots = sequence(
        lit(test_hour).cast("bigint"),
        lit(test_hour + HOUR - SLOT_SECONDS),
        lit(SLOT_SECONDS),
    )
    test_df = (
        train_df.select("server_name")
        .distinct()
        .withColumn("slot", explode(test_slots))
    )
    test_df = test_df.join(slots, ["server_name", "slot"], "left").fillna(0)
    return test_df.select(
        "server_name",
        timestamp_seconds("slot").alias("slot_start"),
        "actual",
        greatest(_fit_ridge_blend(train_df, list(moving_averages)), lit(0.0)).alias(
            "forecast"
        ),
    )


def _fit_ridge_blend(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a ridge regression of ``actual`` on ``features``. Spark aggregates the normal equations, which are always solvable."""
    # The variance of a count is roughly its mean; weighting keeps the busiest server from dominating the fit.
    sample_weight = 1 / (1 + greatest(*features))
    sums = (
        zeroifnull(F.sum(sample_weight * col(row) * col(column)))
        for row in features
        for column in [*features, "actual"]
    )
    equations = np.reshape(train_df.agg(*sums).first(), (len(features), -1))
    coefficients = np.linalg.solve(
        equations[:, :-1] + RIDGE_PENALTY * np.eye(len(features)),
        equations[:, -1] + RIDGE_PENALTY / len(features),
    )
    return sum(
        col(name) * float(coefficient)
        for name, coefficient in zip(features, coefficients)
    )
