"""Clustering of pickup zones by their hourly demand profile."""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    expr,
    from_json,
    lit,
)

from tripmarts.session import checkpoint

_HOURS = range(24)

# Distances below this are treated as floating-point error from averaging.
_DISTANCE_TOLERANCE = 1e-12

Centroid = list[float]


def demand_profiles(trips: DataFrame) -> DataFrame:
    """Return each non-null pickup zone's ``trip_count`` and ``profile``, its share of trips in each of the 24 hours."""
    hourly_shares = [
        expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in _HOURS
    ]
    return (
        trips.filter(col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pickup_location_id")
        .agg(F.sum("count").alias("trip_count"), array(*hourly_shares).alias("profile"))
    )


def cluster_zones(trips: DataFrame, clusters: int = 4) -> DataFrame:
    """Run k-means on the demand profiles until convergence. Only the centroids are collected to the driver.

    Each cluster's id is its lowest zone id. Fewer clusters than requested are returned only if there
    are too few distinct profiles.

    MLlib's random initialization favours outliers, which here are zones with only one or two trips.
    Instead, initial centroids and replacements for empty clusters are taken from the zone with the
    largest trip-weighted squared distance to its nearest centroid. This is deterministic and gives
    tighter clusters.
    """
    profiles = checkpoint(demand_profiles(trips))
    mean_profile = array(*[expr(f"avg(profile[{hour}])") for hour in _HOURS])
    centroids: list[Centroid] = []
    while True:
        while len(centroids) < clusters and (
            next_centroid := _select_next_centroid(profiles, centroids)
        ):
            centroids.append(next_centroid)
        assigned = _with_nearest_centroid(profiles, centroids)
        summary = assigned.groupBy("cluster").agg(
            F.min("pickup_location_id").alias("cluster_id"),
            mean_profile.alias("centre"),
        )
        new_centroids = [row.centre for row in sorted(summary.collect())]
        if len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, rtol=0, atol=_DISTANCE_TOLERANCE
        ):
            break
        centroids = new_centroids
    return assigned.join(summary, "cluster").select(
        "pickup_location_id", "trip_count", "cluster_id", "centre_distance"
    )


def _with_nearest_centroid(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's 1-based index as ``cluster`` and its distance as ``centre_distance``."""
    distances = expr(
        """
        transform(centres, centre ->
            sqrt(aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)))"""
    )
    min_distance = array_min("distances")
    return (
        profiles.withColumn(
            "centres", from_json(lit(json.dumps(centroids)), "array<array<double>>")
        )
        .withColumn("distances", distances)
        .withColumns(
            {
                "cluster": array_position("distances", min_distance),
                "centre_distance": min_distance,
            }
        )
    )


def _select_next_centroid(
    profiles: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    """Return the profile with the largest trip-weighted squared distance to its nearest centroid.

    If there are no centroids yet, return the busiest zone's profile.
    """
    distance = coalesce("centre_distance", lit(1.0))
    candidate = (
        _with_nearest_centroid(profiles, centroids)
        .filter(distance > _DISTANCE_TOLERANCE)
        .orderBy((col("trip_count") * distance * distance).desc(), "pickup_location_id")
        .first()
    )
    return candidate.profile if candidate else None
