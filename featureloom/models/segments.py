"""Behavioural segmentation using k-means on each entity's latest log-scaled numeric features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import is_finite
from featureloom.plans.history import get_latest_snapshots
from featureloom.schemas import NUMERIC_FEATURE_COLUMNS
from featureloom.sources.exports import write_parquet
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged

NUM_SEGMENTS = 5
FEATURE_COLUMNS = [f"log_{name}" for name in NUMERIC_FEATURE_COLUMNS]

_MAX_ITERATIONS = 200

Centroid = list[float]


def _log_scale(feature: str) -> Column:
    value = F.col(feature).cast("double")
    return F.when(is_finite(value) & (value > 0), F.log1p(value)).otherwise(0.0)


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the ``squared`` distance to the nearest centroid and that centroid's ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        squared_distance = " + ".join(
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(FEATURE_COLUMNS, centroid)
        )
        candidates.append(
            F.expr(f"struct({squared_distance} AS squared, {segment} AS segment)")
        )
    return F.array_min(F.array(*candidates))


def _fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Fit ``k`` centroids to distinct weighted ``points``, or return the points if there are at most ``k``."""
    sample = [
        list(point) for point in points.select(*FEATURE_COLUMNS).limit(k + 1).collect()
    ]
    if len(sample) <= k:
        return sorted(sample) or [[0.0] * len(FEATURE_COLUMNS)]
    kmeans = KMeans(k=k, weightCol="count", maxIter=_MAX_ITERATIONS, seed=1)
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    centroids = [centroid.tolist() for centroid, size in clusters if size]
    # K-means can leave empty clusters; reseed each with the point farthest from its nearest centroid.
    while len(centroids) < k:
        centroids.append(
            list(
                points.orderBy(_nearest_centroid(centroids).desc(), *FEATURE_COLUMNS)
                .select(*FEATURE_COLUMNS)
                .first()
            )
        )
    return sorted(centroids, key=sum)


def segment_entities(
    history: DataFrame, target: Location, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each entity's ``segment`` and its ``distance`` to that segment's mean.

    Segments are numbered from least to most active, and their means and sizes are written to ``target``.
    Most entities are inactive and have identical features, so duplicates are clustered as one weighted point.
    """
    log_features = (
        _log_scale(feature).alias(column)
        for feature, column in zip(NUMERIC_FEATURE_COLUMNS, FEATURE_COLUMNS)
    )
    entities = staged(
        get_latest_snapshots(history).select("entity_id", "as_of_ts", *log_features)
    )
    centroids = _fit_centroids(
        staged(entities.groupBy(*FEATURE_COLUMNS).count()), num_segments
    )
    assigned = entities.withColumn("segment", _nearest_centroid(centroids)["segment"])

    means = (F.avg(column).alias(f"mean_{column}") for column in FEATURE_COLUMNS)
    segments = write_parquet(
        assigned.groupBy("segment").agg(F.count("*").alias("entities"), *means), target
    )
    squared_distance = " + ".join(
        f"pow({column} - mean_{column}, 2)" for column in FEATURE_COLUMNS
    )
    # Safe to broadcast: the table has at most ``num_segments`` rows.
    with_means = assigned.join(F.broadcast(segments), "segment")
    return with_means.selectExpr(
        "entity_id", "as_of_ts", "segment", f"sqrt({squared_distance}) AS distance"
    )
