"""Cluster human users by event count, pages and servers edited, and share of minor edits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, lit, log1p, when

from changetide.models.scoring import to_numeric_features, build_assembler
from changetide.operators.events import filter_not_null, humans
from changetide.storage.scratch import materialize


def segment_editors(
    events: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each user's four features and k-means ``segment``, numbered from 1 in ascending order of activity."""
    per_server = (
        filter_not_null(humans(events), "user")
        .groupBy("user", "server_name")
        .agg(
            count("*").alias("rows"),
            count_if("minor").alias("minor"),
            countDistinct("title").alias("titles"),
        )
    )
    features = {
        "log_events": log1p(F.sum("rows")),
        "log_pages": log1p(F.sum(when(col("server_name").isNotNull(), col("titles")))),
        "log_servers": log1p(count("server_name")),
        "minor_share": F.sum("minor") / F.sum("rows"),
    }
    users = materialize(
        per_server.groupBy("user").agg(*to_numeric_features(features)),
        "editor-features",
    )

    # Most users share a feature vector with many others, so run k-means on distinct points weighted by count.
    assembler = build_assembler(features)
    points = materialize(users.groupBy(*features).count(), "editor-points")
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return users.withColumn("segment", lit(1))
    model = _fit_best_kmeans(assembler.transform(points), num_segments, num_runs)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])[
        col("prediction")
    ]
    return model.transform(assembler.transform(users)).select(
        *users.columns, segment.alias("segment")
    )


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    """Fit k-means with several seeds in parallel and return the lowest-cost model, as each run finds only a local optimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", maxIter=200, tol=1e-6, seed=seed
        ).fit(points)

    with ThreadPoolExecutor(num_runs) as pool:
        futures = [
            pool.submit(inheritable_thread_target(points.sparkSession)(fit), seed)
            for seed in range(num_runs)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
