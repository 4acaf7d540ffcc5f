"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import DataFrame

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
HAS_VALID_POSITION = "latitude between -90 and 90 and longitude between -180 and 180"


def with_unit_vector(df: DataFrame) -> DataFrame:
    """Filter to valid coordinates and add the unit vector `x`, `y`, `z`, which is continuous across the antimeridian.

    Longitudes -180 and 180 map to exactly the same vector, as do all longitudes at a pole.
    """
    lat_rad = "radians(latitude)"
    lon_rad = "radians(case when abs(latitude) = 90 then 0 when longitude = -180 then 180 else longitude end)"
    return df.filter(HAS_VALID_POSITION).selectExpr(
        "*",
        f"cos({lat_rad}) * cos({lon_rad}) as x",
        f"cos({lat_rad}) * sin({lon_rad}) as y",
        f"sin({lat_rad}) as z",
    )


def km_to_chord_length(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(km / EARTH_RADIUS_KM / 2)


def distance_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance between two structs or table aliases with `latitude` and `longitude`."""
    lat_term = f"pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)"
    lon_term = f"pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({left}.latitude)) * cos(radians({right}.latitude)) * {lon_term}"
    return f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))"
