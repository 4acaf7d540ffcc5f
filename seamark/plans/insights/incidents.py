"""Spatiotemporal analysis of operations: duplicate incident detection and hotspot clustering."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seamark.domain.columns import ALERT_TIME, OPERATION_KEY
from seamark.domain.store import read_stored
from seamark.functions.sphere import with_unit_vector
from seamark.operators.kmeans import (
    fit_centroids,
    centroid_value_sql,
    with_nearest_centroid,
)
from seamark.operators.proximity import (
    ProximityThreshold,
    to_points,
    cluster_by_proximity,
    find_nearby_pairs,
)

SAME_INCIDENT = ProximityThreshold(km=2, seconds=30 * 60)


def duplicate_alert_pairs(
    spark: SparkSession, data_dir: str, reach: ProximityThreshold = SAME_INCIDENT
) -> DataFrame:
    """Return pairs of operations that are close enough in time and distance to be potential duplicates."""
    return find_nearby_pairs(
        to_points(read_stored(spark, data_dir), OPERATION_KEY, ALERT_TIME), reach
    )


def duplicate_alert_clusters(
    spark: SparkSession, data_dir: str, reach: ProximityThreshold = SAME_INCIDENT
) -> DataFrame:
    """Assign each operation to an incident: a connected component of nearby pairs, identified by its lowest id."""
    operations_df = read_stored(spark, data_dir)
    clusters_df = cluster_by_proximity(
        to_points(operations_df, OPERATION_KEY, ALERT_TIME), reach
    ).withColumnRenamed("id", OPERATION_KEY)
    return operations_df.join(clusters_df, OPERATION_KEY, "left").selectExpr(
        OPERATION_KEY,
        f"coalesce(group_id, {OPERATION_KEY}) as incident_id",
        "coalesce(group_size, 1) as n_operations",
    )


def incident_hotspots(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Find hotspots with k-means and assign each operation that has coordinates to the nearest one."""
    points_df = with_unit_vector(
        read_stored(spark, data_dir).select(OPERATION_KEY, "latitude", "longitude")
    )
    centroids = fit_centroids(points_df, count)
    x, y, z = centroids.T
    latitudes = np.degrees(np.arctan2(z, np.hypot(x, y)))
    longitudes = np.degrees(np.arctan2(y, x))
    return with_nearest_centroid(points_df, centroids, "hotspot_no").selectExpr(
        OPERATION_KEY,
        "hotspot_no",
        f"{centroid_value_sql(latitudes, 'hotspot_no')} as hotspot_latitude",
        f"{centroid_value_sql(longitudes, 'hotspot_no')} as hotspot_longitude",
    )
