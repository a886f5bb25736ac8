"""User segmentation by k-means clustering of activity profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.actions import concurrently
from footfall.operators.counting import count_events
from footfall.reports.activities import filter_named_events
from footfall.scratch import materialize
from footfall.sources.extracts import read_events

NUM_SEGMENTS = 4
PROFILE_ACTIVITIES = 20
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def _build_activity_profiles(events: DataFrame, activities: list[str]) -> DataFrame:
    """Return each user's ``events`` count and ``profile``, an array with each activity's share of those events."""
    shares = [
        F.count_if(F.col("event") == name) / F.count("*") for name in activities
    ] or [F.lit(0.0)]
    return events.groupBy("distinct_id").agg(
        count_events(), F.array(*shares).alias("profile")
    )


def _with_segment(profiles: DataFrame, segments: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment")
        for seed in SEEDS
    ]
    models = concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, features) for estimator in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)


def user_segments(
    events: DataFrame,
    segments: int = NUM_SEGMENTS,
    activities: int = PROFILE_ACTIVITIES,
) -> DataFrame:
    """Cluster users on the top ``activities`` and return each user's ``segment`` and ``distance`` to its centroid."""
    top_events = (
        filter_named_events(events)
        .groupBy("event")
        .count()
        .orderBy(F.desc("count"), "event")
        .take(activities)
    )
    profiles = materialize(
        _build_activity_profiles(events, [row.event for row in top_events]), "profiles"
    )
    users = _with_segment(profiles, segments)

    centroid = F.array(
        *[F.avg(F.col("profile")[index]) for index in range(max(len(top_events), 1))]
    )
    centroids = F.broadcast(users.groupBy("segment").agg(centroid.alias("mean")))
    squared_diffs = F.zip_with("profile", "mean", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return users.join(centroids, "segment").select(
        "distinct_id", "events", "segment", distance.alias("distance")
    )


def run_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster an extract's users into four segments."""
    return user_segments(read_events(spark, data_dir))
