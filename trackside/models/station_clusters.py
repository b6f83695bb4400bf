"""Cluster stations by their delay distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    transform,
)

from trackside.operators.stops import final_arrivals
from trackside.schemas import LATE_THRESHOLD_S
from trackside.scratch import materialize

SHARE_COLUMNS = ("share_on_time", "share_slight", "share_late", "share_severe")
_CLASS_BOUNDS_S = (60, LATE_THRESHOLD_S, 900)

Centroids = list[list[float]]


def build_delay_profiles(history: DataFrame) -> DataFrame:
    """Return each station's shares of on-time, slightly late, late and severely late arrivals."""
    delay_class = sum(
        (col("delayarr") >= bound).cast("int") for bound in _CLASS_BOUNDS_S
    )
    shares = [
        (count_if(delay_class == class_idx) / count("*")).alias(name)
        for class_idx, name in enumerate(SHARE_COLUMNS)
    ]
    return final_arrivals(history).groupBy("id").agg(*shares)


def cluster_stations(
    history: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return the output of ``build_delay_profiles`` with a k-means ``cluster_no`` column.

    Clusters are numbered in order of their smallest station id, and none is empty. There are fewer
    than ``num_clusters`` only if there are fewer distinct profiles.
    """
    profiles = materialize(
        build_delay_profiles(history).withColumn("profile", array(*SHARE_COLUMNS))
    )
    centroids = [
        row[0] for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        features = profiles.select(array_to_vector(col("profile")).alias("features"))
        model = KMeans(k=num_clusters, seed=seed).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids = _reseed_empty_clusters(profiles, centroids, num_clusters)
    return profiles.select(
        "id", *SHARE_COLUMNS, _nearest_centroid(centroids)["number"].alias("cluster_no")
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    def build_distance_struct(centroid: Column, cluster_idx: Column) -> Column:
        squared_diffs = [
            F.pow(col(name) - centroid[axis], 2)
            for axis, name in enumerate(SHARE_COLUMNS)
        ]
        # Break ties on the centroid's coordinates so that renumbering never reassigns a station.
        return struct(
            sum(squared_diffs).alias("distance"),
            centroid.alias("centre"),
            cluster_idx.alias("number"),
        )

    return array_min(
        transform(lit(centroids).cast("array<array<double>>"), build_distance_struct)
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its assigned centroid.

    The returned centroids are sorted by their cluster's smallest station id.
    """
    while True:
        cluster_stats = (
            profiles.select(
                "id", "profile", inline(array(_nearest_centroid(centroids)))
            )
            .groupBy("centre")
            .agg(
                F.min("id").alias("first"),
                F.max(struct("distance", "profile")).alias("worst"),
            )
            .collect()
        )
        centroids = [
            row.centre for row in sorted(cluster_stats, key=lambda row: row.first)
        ]
        max_distance, farthest_profile = max(
            (row.worst for row in cluster_stats), default=(0, None)
        )
        if len(centroids) == num_clusters or max_distance == 0:
            return centroids
        centroids.append(farthest_profile)
