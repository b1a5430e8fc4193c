"""K-means clustering of users by their features."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.values import all_not_null, sum_columns
from starmill.operators.ranking import global_top_k
from starmill.schemas import USER
from starmill.storage.scratch import materialize

_DISTANCE_TOLERANCE = 1e-9


class Segmentation(NamedTuple):
    """Per-user ``segment`` and centroid ``distance``, and per-segment size and centroid."""

    members: DataFrame
    segments: DataFrame


def segment_users(features: DataFrame, k: int = 8, seed: int = 7) -> Segmentation:
    """Cluster users with no null features into ``k`` segments, numbered by descending size.

    Returns fewer segments only if there are fewer distinct feature vectors. Centroids are z-scores.
    """
    points = materialize(_standardize_features(features))
    # Identical users all standardize to the origin, and MLlib fails on a single point.
    if points.filter(F.exists("point", lambda x: x != 0)).isEmpty():
        clustered = points.withColumn("cluster", F.lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector(F.col("point")))
        model = KMeans(
            k=k, seed=seed, maxIter=20, tol=0.01, predictionCol="cluster"
        ).fit(vectors)
        clustered = materialize(model.transform(vectors).drop("features"))

    assignments, segments = _summarize_clusters(clustered, k)
    # k-means can leave a cluster empty if most points coincide; reseed it with the farthest point.
    for i in range(k - segments.count()):
        farthest = (
            assignments.filter(F.col("distance") > _DISTANCE_TOLERANCE)
            .orderBy(F.desc("distance"))
            .head()
        )
        if farthest is None:
            break
        new_cluster = F.when(F.col("point") == F.lit(farthest.point), k + i)
        clustered = clustered.withColumn("cluster", F.coalesce(new_cluster, "cluster"))
        assignments, segments = _summarize_clusters(clustered, k)
    return Segmentation(
        assignments.select("user_id", "segment", "distance"), segments.drop("cluster")
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    complete_features = materialize(
        features.filter(all_not_null(*USER.columns)).withColumn(
            "total_ratings", F.log1p("total_ratings")
        )
    )
    stats = complete_features.agg(
        *(
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in USER.features
        )
    ).head()
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(USER.features, stats)
    )
    return complete_features.select("user_id", F.array(*z_scores).alias("point"))


def _summarize_clusters(clustered: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    def coordinates(name: str) -> list[Column]:
        return [F.col(name)[axis] for axis in range(len(USER.features))]

    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("n_users"),
        F.array(*map(F.avg, coordinates("point"))).alias("centre"),
    )
    segments = materialize(
        global_top_k(centroids, [F.desc("n_users"), "cluster"], k).select(
            (F.col("pos") - 1).alias("segment"), *centroids.columns
        )
    )
    squared_diffs = (
        F.pow(x - c, 2) for x, c in zip(coordinates("point"), coordinates("centre"))
    )
    assignments = clustered.join(F.broadcast(segments), "cluster")
    return (
        assignments.withColumn("distance", F.sqrt(sum_columns(squared_diffs))),
        segments,
    )
