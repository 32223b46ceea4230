"""Column expressions for coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(lat: Column, long: Column) -> Column:
    """Return true for coordinates in range, excluding the placeholder (0, 0)."""
    return lat.between(-90, 90) & long.between(-180, 180) & ((lat != 0) | (long != 0))


def haversine_km(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    """Return the great-circle distance in km between two points given in degrees."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    long_term = F.pow(F.sin(F.radians(long_b - long_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * long_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(lat: Column, long: Column) -> dict[str, Column]:
    """Convert a point to Earth-centered Cartesian coordinates ``x``, ``y`` and ``z`` in km.

    A grid over these has no discontinuity at the antimeridian and no distortion near the poles.
    """
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": xy_radius * F.cos(F.radians(long)),
        "y": xy_radius * F.sin(F.radians(long)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }
