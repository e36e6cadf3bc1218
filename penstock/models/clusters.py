"""Cluster sites by the shape of their daily level cycle."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.operators.timeline import Timeline, total
from penstock.sources.tables import materialise

HOURS = 24

# Cycles with a smaller range are treated as flat and excluded, as they have no shape to compare.
_MIN_SPAN_M = 1e-6


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(_array_sum(F.transform(vector, lambda value: value * value)))


def hourly_medians(silver: DataFrame) -> DataFrame:
    """Compute the exact median level for each site and UTC hour of the day.

    Spark's ``median`` holds a group's distinct values in one task's memory. This uses cumulative
    counts instead, averaging the levels with at most half of the readings on either side.
    """
    histogram = silver.groupBy(
        "site_id", F.hour("timestamp").alias("hour"), "level_m"
    ).count()
    weight = F.col("count")
    cumulative = Timeline.of(
        materialise(histogram, "level-histogram"), order="level_m"
    ).running({"below": total(weight)}, {"above": total(weight)}, within=["hour"])
    imbalance = F.abs(F.coalesce("below", F.lit(0)) - F.coalesce("above", F.lit(0)))
    median_levels = cumulative.rows.where(imbalance <= weight)
    return median_levels.groupBy("site_id", "hour").agg(
        F.avg("level_m").alias("median")
    )


def daily_profiles(silver: DataFrame) -> DataFrame:
    """Return each site's 24 hourly medians, mean-centred and L2-normalised."""
    medians_by_hour = F.sort_array(F.collect_list(F.struct("hour", "median")))["median"]
    cycles = (
        hourly_medians(silver)
        .groupBy("site_id")
        .agg(medians_by_hour.alias("medians"), F.avg("median").alias("mean"))
        .where(F.size("medians") == HOURS)
        .where(F.array_max("medians") - F.array_min("medians") >= _MIN_SPAN_M)
        .withColumn(
            "centred", F.transform("medians", lambda median: median - F.col("mean"))
        )
        .withColumn("length", _l2_norm(F.col("centred")))
    )
    profile = F.transform("centred", lambda value: value / F.col("length"))
    return cycles.select("site_id", profile.alias("profile"))


def _with_distances(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Return the sites with their distance to the centroid, and the ids of non-empty clusters."""
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(HOURS)))
    centroids = dict(assignments.groupBy("cluster").agg(mean_profile).collect())
    centroid = F.map_from_arrays(
        F.lit(list(centroids)), F.lit(list(centroids.values()))
    )[F.col("cluster")]
    offset = F.zip_with("profile", centroid, lambda value, centre: value - centre)
    return assignments.withColumn("distance", _l2_norm(offset)), set(centroids)


def _find_farthest_profile(assignments: DataFrame) -> list[float] | None:
    """Return the profile farthest from its centroid, among clusters whose profiles differ."""
    clusters = assignments.groupBy("cluster").agg(
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
        F.max(F.struct("distance", "profile")).alias("remotest"),
    )
    farthest = clusters.where("is_mixed").agg(F.max("remotest")).first()[0]
    return farthest and farthest.profile


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster sites with k-means and return each site's cluster and distance to its centroid."""
    profiles = materialise(profiles, "site-profiles")
    if profiles.isEmpty():
        return profiles.select(
            "site_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        predictionCol="cluster", k=n_clusters, maxIter=100, tol=1e-6, seed=0
    )
    assignments, non_empty_clusters = _with_distances(
        kmeans.fit(features).transform(features)
    )
    # k-means can leave a cluster empty even when there are enough distinct profiles.
    for empty_cluster in sorted(set(range(n_clusters)) - non_empty_clusters):
        if (profile := _find_farthest_profile(assignments)) is None:
            break
        new_cluster = F.when(
            F.col("profile") == F.lit(profile), empty_cluster
        ).otherwise(F.col("cluster"))
        assignments, _ = _with_distances(assignments.withColumn("cluster", new_cluster))
    return assignments.select("site_id", "cluster", "distance")
